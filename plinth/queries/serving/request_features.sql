-- uses: validate_price_requests, encoded_homes
WITH described AS (
    SELECT r.*, area_sqft AS area, static_tier AS city_tier_num,
        (SELECT coalesce(max(city_encoded) FILTER (h.city = r.city), max(prior)) FROM (
            SELECT DISTINCT city, city_encoded, prior FROM encoded_homes
        ) h) AS city_encoded,
        coalesce(l.locality_encoded, (SELECT max(prior) FROM encoded_homes)) AS locality_encoded,
        property_type = 'house' AS is_house, property_type = 'flat' AS is_flat,
        property_type = 'independent_floor' AS is_independent_floor, property_type = 'plot' AS is_plot,
        ln(1 + area) AS log_area, area / greatest(bhk, 1) AS area_per_bhk, bathroom / greatest(bhk, 1) AS bath_per_bed,
        least(floor_pos / total_floors, 1) AS relative_floor, relative_floor >= 0.75 AS is_high_floor,
        has_pool + has_gym + has_lift + has_security + has_power_backup AS amenity_count,
        CASE lower(strip(furnish)) WHEN 'unfurnished' THEN 0 WHEN 'furnished' THEN 1 ELSE 0.5 END AS furnish_score,
        3 * has_metro_nearby + 2 * has_hospital_nearby + 1.5 * has_school_nearby + has_market_nearby
            + has_park_nearby + 0.5 * has_police_nearby AS nearby_score,
        nearby_score >= 5 AS is_well_served,
        CASE lower(strip(age)) WHEN 'under construction' THEN 0 WHEN '0-1 years' THEN 1 WHEN '5-10 years' THEN 3
            WHEN 'more than 5 years' THEN 3 WHEN '10+ years' THEN 4 ELSE 2 END AS age_bucket,
        0 AS has_clubhouse, 0 AS is_near_coaching, 0 AS rera_approved
    FROM validate_price_requests r JOIN city_rules USING (city)
    LEFT JOIN (SELECT DISTINCT locality_key, locality_encoded FROM encoded_homes) l
        ON locality_key = replace(lower(coalesce(locality, '')), ' ', '_')
    WHERE accepted
), features AS (
    SELECT request_id,
        city_tier_num, city_encoded, area * city_encoded AS area_x_city_encoded, locality_encoded,
        area * city_tier_num AS area_x_city_tier, is_house, is_flat, is_independent_floor, is_plot,
        area, log_area, area * locality_encoded AS area_x_locality, area_per_bhk, bhk, bathroom, bath_per_bed,
        floor_pos, total_floors, relative_floor, is_high_floor,
        amenity_score, amenity_count, avg_rating, furnish_score, amenity_score * city_tier_num AS amenity_x_city,
        has_pool, has_gym, has_lift, has_security, has_power_backup, has_clubhouse,
        COLUMNS('^has_.*_nearby$'), nearby_score, is_well_served,
        COLUMNS('^dist_.*'),
        age_bucket, balcony, parking, is_near_coaching, rera_approved, bhk * city_encoded AS bhk_x_city
    FROM described
)
SELECT request_id, COLUMNS(* EXCLUDE (request_id))::DOUBLE AS '\0' FROM features
