-- Each test is null for the rows that it does not judge.
-- uses: listings
WITH tests AS (
    SELECT city, snapshot_date, unnest([
        {check_name: 'lat_lng_fill_rate', least: 0.5, ok: (lat != 0 AND lng != 0) IS TRUE},
        {check_name: 'lat_lng_in_city_bbox', least: 0.8,
            ok: if(lat != 0 AND lng != 0, lat BETWEEN lat_min AND lat_max AND lng BETWEEN lng_min AND lng_max, NULL)},
        {check_name: 'amenity_fill_rate', least: 0.1, ok: (strip(amenities) != '') IS TRUE},
        {check_name: 'nearby_fill_rate', least: 0.2, ok: (strip(nearbylocations) != '') IS TRUE}
    ], recursive := true)
    FROM listings LEFT JOIN city_rules USING (city)
)
SELECT city, snapshot_date, check_name, avg(ok::INTEGER) AS observed,
    if(sum(ok::INTEGER) >= least * count(ok), 'PASS', 'WARNING') AS status
FROM tests
GROUP BY city, snapshot_date, check_name, least
HAVING check_name != 'lat_lng_in_city_bbox' OR count(ok) >= 5
