-- The cross-validated errors of each run's models, the usual blend included.
-- uses: held_out_errors
WITH folds AS (
    SELECT run_id, model, count(*) AS n, avg(percent_error) AS mape,
        if(min(log_price) < max(log_price), 1 - avg((prediction - log_price) ** 2) / var_pop(log_price), NULL) AS r2
    FROM held_out_errors
    GROUP BY run_id, model, fold
)
SELECT run_id, model, sum(n)::BIGINT AS n_rows, count(*)::INTEGER AS n_folds, avg(mape) AS cv_mape, avg(r2) AS cv_r2
FROM folds
GROUP BY ALL
