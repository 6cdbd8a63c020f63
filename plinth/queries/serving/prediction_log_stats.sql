-- uses: log_lines
SELECT coalesce(version, 'ALL') AS model_version, count(*) AS served, max(served_at) AS last_served_at,
    coalesce(list_avg(list(latency ORDER BY served_at DESC, log_id DESC)[:100]), 0) AS recent_latency_ms
FROM log_lines
GROUP BY ROLLUP (version)
