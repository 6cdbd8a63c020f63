WITH filled AS (
    SELECT request_id, lower(strip(city)) AS city, finite(budget_cr) AS budget_cr, bhk,
        lower(strip(coalesce(property_type, 'flat'))) AS property_type, finite(area_min) AS area_min,
        finite(area_max) AS area_max, finite(amenity_score) AS amenity_score, coalesce(top_n, 5) AS top_n
    FROM search_requests
), judged AS (
    SELECT *, concat_ws(',',
        if(bhk BETWEEN 1 AND 10, NULL, 'bhk'), if(budget_cr > 0, NULL, 'budget_cr'),
        if(city IN (SELECT city FROM city_rules), NULL, 'city'), if(top_n BETWEEN 1 AND 20, NULL, 'top_n')
    ) AS errors
    FROM filled
)
SELECT request_id, errors = '' AS accepted, errors, * EXCLUDE (request_id, errors) FROM judged
