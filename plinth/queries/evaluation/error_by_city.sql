-- uses: held_out_errors
WITH folds AS (
    SELECT run_id, city, count(*) AS n, half_even(avg(percent_error), 2) AS error
    FROM held_out_errors
    WHERE model = 'blend' AND city IS NOT NULL
    GROUP BY run_id, city, fold
)
SELECT run_id, city, count(*)::INTEGER AS n_folds, sum(n)::BIGINT AS n_rows, avg(error) AS mape
FROM folds
WHERE n >= 5
GROUP BY ALL
