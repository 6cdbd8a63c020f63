-- uses: encoded_homes
WITH features AS (
    SELECT row_id,
        city_tier_num, city_encoded, area * city_encoded AS area_x_city_encoded, locality_encoded,
        area * city_tier_num AS area_x_city_tier, is_house, is_flat, is_independent_floor, is_plot,
        area, log_area, area * locality_encoded AS area_x_locality, area_per_bhk, bhk, bathroom, bath_per_bed,
        floor_pos, total_floors, relative_floor, is_high_floor,
        amenity_score, amenity_count, avg_rating, furnish_score, amenity_score * city_tier_num AS amenity_x_city,
        has_pool, has_gym, has_lift, has_security, has_power_backup, has_clubhouse,
        COLUMNS('^has_.*_nearby$'), nearby_score, is_well_served,
        -1 AS dist_hospital_km, -1 AS dist_school_km, -1 AS dist_metro_km, -1 AS dist_market_km, -1 AS dist_park_km,
        age_bucket, balcony, parking, is_near_coaching, rera_approved, bhk * city_encoded AS bhk_x_city
    FROM encoded_homes
)
SELECT row_id, property_id, COLUMNS(features.* EXCLUDE (row_id))::DOUBLE AS '\0',
    log_price, price, city, property_type, city_tier
FROM features JOIN encoded_homes USING (row_id)
