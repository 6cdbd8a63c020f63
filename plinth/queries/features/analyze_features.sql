-- uses: feature_stats, target_correlations
SELECT max(n + n_invalid) AS n_rows, count(*)::INTEGER AS n_features, sum(n_invalid)::BIGINT AS null_cells,
    count(*) FILTER (is_constant)::INTEGER AS n_constant, count(*) FILTER (leakage)::INTEGER AS n_leaking,
    arg_min(feature, rank) FILTER (r NOTNULL) AS top_feature, max(abs(r)) AS max_abs_r, min(abs(r)) AS min_abs_r
FROM feature_stats JOIN target_correlations USING (feature)
