-- Judges all snapshots, and keeps those that no newer one of their city passes before.
-- uses: check_completeness, check_value_ranges, check_consistency, check_coverage
WITH results AS (
    FROM check_completeness UNION ALL FROM check_value_ranges
    UNION ALL FROM check_consistency UNION ALL FROM check_coverage
), verdicts AS (
    SELECT city, snapshot_date, (max(observed) FILTER (check_name = 'row_count'))::BIGINT AS n_rows,
        count(*) FILTER (status = 'PASS')::INTEGER AS passed,
        count(*) FILTER (status = 'WARNING')::INTEGER AS warnings,
        count(*) FILTER (status = 'CRITICAL')::INTEGER AS failures,
        coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (status != 'PASS'), '') AS problems,
        if(failures > 0, 'FAIL', 'PASS') AS overall
    FROM results SEMI JOIN city_rules USING (city)
    GROUP BY city, snapshot_date
)
SELECT *, (row_number() OVER (PARTITION BY city ORDER BY snapshot_date DESC) - 1)::INTEGER AS steps_back,
    overall = 'PASS' AS is_chosen
FROM verdicts
WHERE NOT EXISTS (
    FROM verdicts newer
    WHERE newer.city = verdicts.city AND newer.snapshot_date > verdicts.snapshot_date AND newer.overall = 'PASS'
)
