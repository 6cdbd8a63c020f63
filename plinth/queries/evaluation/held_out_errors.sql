-- One row per held-out score and model that can be judged, the usual blend included.
WITH models AS (
    SELECT run_id, fold, city, log_price, pred_ridge AS ridge, pred_a AS a, pred_b AS b, pred_c AS c,
        0.48 * pred_a + 0.16 * pred_b + 0.36 * coalesce(finite(pred_c), pred_b) AS blend
    FROM holdout_scores
    WHERE isfinite(log_price) AND log_price > 0
)
SELECT *, 100 * abs(exp(prediction) - exp(log_price)) / (exp(log_price) - 1) AS percent_error
FROM (UNPIVOT models ON ridge, a, b, c, blend INTO NAME model VALUE prediction)
WHERE isfinite(prediction)
