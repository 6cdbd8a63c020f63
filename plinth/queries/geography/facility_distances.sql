-- The least distance from each site to its city's facilities, by trying them all.
-- uses: sites, city_facilities
WITH pairs AS (
    SELECT s.row_set, row_id, kind, if(located, great_circle_km(s.lat, s.lng, f.lat, f.lon), NULL) AS km
    FROM sites s LEFT JOIN city_facilities f USING (row_set, city)
)
SELECT row_set, row_id,
    coalesce(round(min(km) FILTER (kind = 'hospital'), 3), -1) AS dist_hospital_km,
    coalesce(round(min(km) FILTER (kind = 'school'), 3), -1) AS dist_school_km,
    coalesce(round(min(km) FILTER (kind = 'metro'), 3), -1) AS dist_metro_km,
    coalesce(round(min(km) FILTER (kind = 'market'), 3), -1) AS dist_market_km,
    coalesce(round(min(km) FILTER (kind = 'park'), 3), -1) AS dist_park_km
FROM pairs
GROUP BY ALL
