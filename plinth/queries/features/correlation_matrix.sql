-- uses: feature_values, target_correlations
WITH top AS (FROM feature_values JOIN target_correlations USING (feature) WHERE rank <= 15 AND r NOTNULL)
SELECT a.feature AS feature_a, b.feature AS feature_b, finite(corr(a.value, b.value)) AS r
FROM top a JOIN top b ON a.row_id = b.row_id AND a.rank < b.rank
GROUP BY ALL
