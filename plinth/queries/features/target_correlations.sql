-- uses: feature_values
SELECT feature, finite(corr(value, log_price)) AS r,
    row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature)::INTEGER AS rank,
    (abs(r) >= 0.99) IS TRUE AS leakage
FROM feature_values
GROUP BY feature
