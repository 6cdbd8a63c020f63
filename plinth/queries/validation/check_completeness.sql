-- uses: listings
WITH filled AS (
    UNPIVOT (
        SELECT city, snapshot_date, count(*) AS n, count(COLUMNS(* EXCLUDE (city, snapshot_date)))
        FROM listings GROUP BY city, snapshot_date
    ) ON COLUMNS(* EXCLUDE (city, snapshot_date, n)) INTO NAME name VALUE filled
), limits (name, most) AS (
    VALUES ('price', 0.01), ('area', 0.02), ('bhk', 0.05), ('locality', 0.05), ('bathroom', 0.1),
        ('floor_pos', 0.15), ('furnish', 0.2), ('rating', 0.25), ('facing', 0.4)
)
SELECT city, snapshot_date, 'row_count' AS check_name, n::DOUBLE AS observed, if(n >= 10, 'PASS', 'CRITICAL') AS status
FROM filled WHERE name = 'row_id'
UNION ALL
SELECT city, snapshot_date, 'required_columns', 14 - count(*), if(count(*) = 14, 'PASS', 'CRITICAL')
FROM filled
WHERE name IN ('property_type', 'price', 'area', 'bhk', 'bathroom', 'floor_pos', 'total_floors', 'age', 'furnish',
    'locality', 'sector', 'amenities', 'scraped_at', 'source')
GROUP BY city, snapshot_date
UNION ALL
SELECT city, snapshot_date, 'numeric_' || name, filled / n, if(filled >= 0.8 * n, 'PASS', 'WARNING')
FROM filled
WHERE name IN ('price', 'area', 'bhk', 'bathroom', 'floor_pos', 'total_floors', 'rating', 'balcony', 'parking')
UNION ALL
SELECT city, snapshot_date, 'null_rate_' || name, (n - filled) / n,
    CASE WHEN n - filled <= most * n THEN 'PASS' WHEN name IN ('price', 'area') THEN 'CRITICAL' ELSE 'WARNING' END
FROM filled JOIN limits USING (name)
