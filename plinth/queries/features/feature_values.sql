-- One row per row of the feature table and feature, with the feature's position from 1.
-- uses: build_features
WITH numbers AS (SELECT * EXCLUDE (property_id, price, city, property_type, city_tier) FROM build_features)
SELECT row_id, log_price, feature, value,
    list_position((SELECT json_keys(to_json(numbers)) FROM numbers LIMIT 1), feature) - 1 AS position
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, log_price))))
