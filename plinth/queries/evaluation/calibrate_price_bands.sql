WITH blended AS (
    SELECT run_id, city, fold, log_price,
        exp(0.48 * pred_a + 0.16 * pred_b + 0.36 * coalesce(finite(pred_c), pred_b)) - 1 AS quote
    FROM holdout_scores
    WHERE city IS NOT NULL AND isfinite(pred_a) AND isfinite(pred_b) AND finite(log_price) > 0
),
misses AS (
    SELECT run_id, city, fold, abs(exp(log_price) - 1 - quote) / quote AS miss FROM blended WHERE quote > 0 AND isfinite(miss)
),
of_other_folds AS (
    SELECT run_id, city, own.fold, list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS fold_band
    FROM (SELECT DISTINCT run_id, city, fold FROM misses) own JOIN misses USING (run_id, city)
    WHERE misses.fold <> own.fold
    GROUP BY run_id, city, own.fold
)
SELECT run_id, city, count(*) AS n_rows, coalesce(rules.band, 0.22) AS band,
    avg((miss <= coalesce(rules.band, 0.22) + 1e-9)::INTEGER) AS coverage,
    list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS calibrated_band,
    count(fold_band) AS n_checked, avg((miss <= fold_band + 1e-9)::INTEGER) AS checked_coverage
FROM misses LEFT JOIN of_other_folds USING (run_id, city, fold) LEFT JOIN city_rules rules USING (city)
GROUP BY run_id, city, rules.band
