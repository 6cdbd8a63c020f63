-- uses: clean_listings
WITH counts AS (
    SELECT count(*) - count(price) AS null_price,
        count(*) - count(area) AS null_area,
        count(*) - count(log_price) AS null_log_price,
        count(*) FILTER (price < 0.01) AS price_too_low,
        count(*) FILTER (price > 150) AS price_too_high,
        count(*) - count(*) FILTER (property_type IN ('flat', 'house', 'independent_floor', 'plot')) AS unknown_type,
        count(*) FILTER (property_type = 'plot' AND bhk != 0) AS plot_bhk,
        count(*) - count(*) FILTER (rera_approved IN (0, 1)) AS rera_binary,
        0::BIGINT AS missing_columns
    FROM clean_listings
)
SELECT rule_name, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE violations)
