-- The facilities within each city's extent, for each set of sites.
-- uses: sites, labelled_points
SELECT DISTINCT row_set, city, kind, element_type, point_id, lat, lon
FROM (
    SELECT row_set, city, min(lat) AS south, max(lat) AS north, min(lng) AS west, max(lng) AS east
    FROM sites WHERE located GROUP BY ALL
)
JOIN labelled_points ON lat BETWEEN south - 0.1 AND north + 0.1 AND lon BETWEEN west - 0.1 AND east + 0.1
