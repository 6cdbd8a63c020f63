-- The features of single homes, for the 'stored' snapshot rows and for the 'cleaned' ones.
-- uses: listings, clean_listings
WITH homes AS (
    SELECT *,
        clip(coalesce(bhk, 0), 1, 10) AS beds,
        if(rating > 5, rating / 10, rating) AS scaled_rating,
        if(scaled_rating BETWEEN 0 AND 5, scaled_rating, NULL) AS valid_rating,
        coalesce(lower(nearbylocations), '') AS landmarks
    FROM (SELECT 'stored' AS row_set, * FROM listings UNION ALL BY NAME SELECT 'cleaned' AS row_set, * FROM clean_listings)
), matches AS (
    SELECT amenities, list(flag ORDER BY flag) AS found, round(sum(weight::DECIMAL(18, 9)), 2)::DOUBLE AS score
    FROM (SELECT DISTINCT amenities FROM homes)
    JOIN amenity_rules ON len(list_filter(keywords, lambda word: contains(lower(amenities), word))) > 0
    GROUP BY amenities
)
SELECT homes.*,
    if(property_type = 'flat', 1, 0) AS is_flat,
    if(property_type = 'house', 1, 0) AS is_house,
    if(property_type = 'independent_floor', 1, 0) AS is_independent_floor,
    if(property_type = 'plot', 1, 0) AS is_plot,
    least(clip(coalesce(bathroom, 0), 1, 10) / beds, 4) AS bath_per_bed,
    if(area >= 0, least(area / beds, 5000), NULL) AS area_per_bhk,
    if(area >= 0, ln(1 + area), NULL) AS log_area,
    least(clip(coalesce(floor_pos, 0), 0, 60) / clip(coalesce(total_floors, 5), 1, 60), 1) AS relative_floor,
    if(relative_floor >= 0.75, 1, 0) AS is_high_floor,
    lower(strip(age)) AS age_label,
    CASE WHEN age_label IN ('under construction', 'land') THEN 0 WHEN age_label IN ('0-1 years', '0-1') THEN 1
         WHEN age_label IN ('5-10 years', '5-10', 'more than 5 years') THEN 3
         WHEN age_label IN ('10+ years', '10+') THEN 4 ELSE 2 END AS age_bucket,
    CASE WHEN furnish ILIKE '%semi%' THEN 0.5 WHEN furnish ILIKE '%furnished%' AND furnish NOT ILIKE '%un%' THEN 1
         ELSE 0 END::DOUBLE AS furnish_score,
    coalesce(valid_rating, median(valid_rating) OVER (PARTITION BY row_set)) AS avg_rating,
    coalesce(array_to_string(found, ','), '') AS flags,
    coalesce(len(found), 0)::INTEGER AS amenity_count,
    coalesce(score, 0) AS amenity_score,
    CASE WHEN amenity_score = 0 THEN 'none' WHEN amenity_score < 2 THEN 'basic' WHEN amenity_score < 5 THEN 'standard'
         WHEN amenity_score < 8 THEN 'premium' ELSE 'luxury' END AS amenity_tier,
    if('has_pool' IN found, 1, 0) AS has_pool,
    if('has_gym' IN found, 1, 0) AS has_gym,
    if('has_lift' IN found, 1, 0) AS has_lift,
    if('has_security' IN found, 1, 0) AS has_security,
    if('has_power_backup' IN found, 1, 0) AS has_power_backup,
    if('has_clubhouse' IN found, 1, 0) AS has_clubhouse,
    regexp_matches(landmarks, 'metro|subway|tube')::INTEGER AS has_metro_nearby,
    regexp_matches(landmarks, 'hospital|clinic|medical')::INTEGER AS has_hospital_nearby,
    regexp_matches(landmarks, 'school|college|university')::INTEGER AS has_school_nearby,
    regexp_matches(landmarks, 'mall|market|shopping')::INTEGER AS has_mall_nearby,
    regexp_matches(landmarks, 'market|mall|shopping|bazaar')::INTEGER AS has_market_nearby,
    regexp_matches(landmarks, 'park|garden|ground')::INTEGER AS has_park_nearby,
    regexp_matches(landmarks, 'police|thana')::INTEGER AS has_police_nearby,
    (3 * has_metro_nearby + 2 * has_hospital_nearby + 1.5 * has_school_nearby + has_market_nearby
        + has_park_nearby + 0.5 * has_police_nearby)::DOUBLE AS nearby_score,
    if(nearby_score >= 5, 1, 0) AS is_well_served
FROM homes LEFT JOIN matches USING (amenities)
