-- uses: validate_search_requests, encoded_homes, build_features
WITH wishes AS (
    SELECT *, (SELECT max(prior) FROM encoded_homes) AS prior,
        (coalesce(nullif(area_min, 0), 1000) + coalesce(nullif(area_max, 0), 1000)) / 2 AS area
    FROM validate_search_requests JOIN city_rules USING (city)
    LEFT JOIN (SELECT DISTINCT city, city_encoded AS encoded FROM encoded_homes) USING (city)
    WHERE accepted
), features AS (
    (SELECT * EXCLUDE (row_id, property_id, log_price, price, city, property_type, city_tier) FROM build_features LIMIT 0)
    UNION ALL BY NAME
    SELECT request_id, static_tier AS city_tier_num, coalesce(encoded, prior) AS city_encoded, prior AS locality_encoded,
        area, area * city_encoded AS area_x_city_encoded, area * static_tier AS area_x_city_tier,
        area * prior AS area_x_locality, bhk, bhk AS bathroom, area / bhk AS area_per_bhk,
        bhk * city_encoded AS bhk_x_city, ln(1 + greatest(area, 0)) AS log_area,
        coalesce(nullif(amenity_score, 0), 1) AS amenity_score,
        if(property_type = 'flat', 1, 0) AS is_flat, if(property_type = 'house', 1, 0) AS is_house,
        if(property_type = 'independent_floor', 1, 0) AS is_independent_floor, if(property_type = 'plot', 1, 0) AS is_plot,
        4 AS avg_rating, 1 AS bath_per_bed, 3 AS floor_pos, 10 AS total_floors, 0.3 AS relative_floor,
        0.5 AS furnish_score, 1 AS balcony, 1 AS parking
    FROM wishes
)
SELECT request_id, coalesce(COLUMNS(* EXCLUDE (request_id)), 0) AS '\0' FROM features
