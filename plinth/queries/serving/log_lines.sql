-- Each served prediction once.
SELECT DISTINCT log_id, served_at, coalesce(model_version, 'unknown') AS version, finite(latency_ms) AS latency
FROM prediction_log
