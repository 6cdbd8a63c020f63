-- uses: feature_values
SELECT feature, position, count(x) AS n, count(*) - n AS n_invalid, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min, max(x) AS max, n >= 2 AND min(x) = max(x) AS is_constant
FROM (SELECT *, finite(value) AS x FROM feature_values)
GROUP BY feature, position
