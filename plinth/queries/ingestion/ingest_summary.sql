-- uses: scan_latest_snapshot
SELECT coalesce(c.city, 'ALL') AS city,
    if(bool_or(row_id IS NULL), 'failed', 'success') AS status,
    count(row_id) AS records,
    count(*) FILTER (property_type = 'flat') AS flats,
    count(*) FILTER (property_type = 'house') AS houses,
    count(*) FILTER (property_type = 'independent_floor') AS independent_floors,
    count(*) FILTER (property_type = 'plot') AS plots,
    records - flats - houses - independent_floors - plots AS other_types,
    count(*) FILTER (amenities != '') AS amenity_filled,
    count(*) FILTER (nearbylocations != '') AS nearby_filled,
    count(*) FILTER (lat != 0) AS lat_filled
FROM city_rules c LEFT JOIN scan_latest_snapshot s ON s.city = c.city
GROUP BY ROLLUP (c.city)
