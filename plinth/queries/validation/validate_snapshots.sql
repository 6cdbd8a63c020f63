-- uses: newest_rows, check_completeness, check_value_ranges, check_consistency, check_coverage
WITH results AS (
    FROM check_completeness UNION ALL FROM check_value_ranges
    UNION ALL FROM check_consistency UNION ALL FROM check_coverage
), newest AS (
    SELECT folder_city AS city, snapshot_date, count(*) AS n FROM newest_rows GROUP BY folder_city, snapshot_date
)
SELECT city, snapshot_date, coalesce(n, 0) AS n_rows,
    count(*) FILTER (status = 'PASS')::INTEGER AS passed,
    count(*) FILTER (status = 'WARNING')::INTEGER AS warnings,
    count(*) FILTER (status = 'CRITICAL')::INTEGER AS failures,
    coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (status != 'PASS'), '') AS problems,
    CASE WHEN n IS NULL THEN 'SKIP' WHEN failures > 0 THEN 'FAIL' ELSE 'PASS' END AS overall
FROM city_rules LEFT JOIN (newest JOIN results USING (city, snapshot_date)) USING (city)
GROUP BY city, snapshot_date, n
