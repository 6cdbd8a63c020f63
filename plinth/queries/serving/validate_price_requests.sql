WITH filled AS (
    SELECT request_id, lower(strip(city)) AS city, lower(strip(coalesce(property_type, 'flat'))) AS property_type,
        area_sqft, bhk, coalesce(bathroom, 2) AS bathroom, coalesce(balcony, 1) AS balcony,
        coalesce(floor_pos, 3) AS floor_pos, coalesce(total_floors, 10) AS total_floors,
        coalesce(age, '1-5 years') AS age, coalesce(furnish, 'semi-furnished') AS furnish,
        coalesce(amenity_score, 2) AS amenity_score, coalesce(avg_rating, 4) AS avg_rating,
        coalesce(parking, 1) AS parking, locality, coalesce(COLUMNS('^has_.*'), 0) AS '\0',
        coalesce(finite(COLUMNS('^dist_.*')), -1) AS '\0'
    FROM price_requests
), tests AS (
    SELECT request_id, city IN (SELECT city FROM city_rules) AS city,
        property_type IN ('flat', 'house', 'independent_floor', 'plot') AS property_type,
        area_sqft BETWEEN 100 AND 50000 AS area_sqft, bhk BETWEEN 0 AND 10 AS bhk, bathroom BETWEEN 0 AND 8 AS bathroom,
        balcony BETWEEN 0 AND 5 AS balcony, parking BETWEEN 0 AND 5 AS parking, floor_pos BETWEEN 0 AND 60 AS floor_pos,
        total_floors BETWEEN 1 AND 60 AS total_floors, amenity_score BETWEEN 0 AND 15 AS amenity_score,
        avg_rating BETWEEN 1 AND 5 AS avg_rating, COLUMNS('^has_.*') IN (0, 1) AS '\0'
    FROM filled
), faults AS (
    SELECT request_id, coalesce(string_agg(field, ',' ORDER BY field) FILTER (ok IS NOT TRUE), '') AS errors
    FROM tests UNPIVOT INCLUDE NULLS (ok FOR field IN (COLUMNS(* EXCLUDE (request_id))))
    GROUP BY request_id
)
SELECT request_id, errors = '' AS accepted, errors, filled.* EXCLUDE (request_id)
FROM filled JOIN faults USING (request_id)
