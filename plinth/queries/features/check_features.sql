-- uses: feature_stats
SELECT feature, if(n_invalid > 0, 'invalid_values', NULL) AS fault FROM feature_stats
