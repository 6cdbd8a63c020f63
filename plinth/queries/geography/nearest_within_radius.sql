-- uses: labelled_points
WITH pairs AS (
    SELECT row_id, kind, point_id, name, great_circle_km(l.lat, l.lng, p.lat, p.lon) AS km
    FROM raw_listings l JOIN labelled_points p ON p.lat BETWEEN l.lat - 0.05 AND l.lat + 0.05
    WHERE l.lat BETWEEN 8 AND 37 AND l.lng BETWEEN 68 AND 97
)
SELECT row_id, kind, point_id, name, round(km, 3) AS dist_km
FROM pairs
WHERE km <= CASE kind WHEN 'metro' THEN 5 WHEN 'market' THEN 1.5 WHEN 'school' THEN 2 WHEN 'park' THEN 2 ELSE 3 END
QUALIFY row_number() OVER (PARTITION BY row_id, kind ORDER BY km, point_id, name) = 1
