-- The first broken business rule of each row with a price and an area, in three sets of rows:
-- 'stored' (all snapshots as they are), 'newest' (the cleaning job's) and 'market' (with the exports).
-- uses: listings, parsed_listings, newest_rows, parse_listing_columns
WITH sets AS (
    SELECT 'stored' AS row_set, false AS is_text, * FROM listings
    UNION ALL BY NAME
    SELECT 'newest' AS row_set, false AS is_text, * FROM parsed_listings SEMI JOIN newest_rows USING (row_id)
    UNION ALL BY NAME SELECT 'market' AS row_set, false AS is_text, * FROM parsed_listings
    UNION ALL BY NAME SELECT 'market' AS row_set, true AS is_text, * FROM parse_listing_columns
), sizes (property_type, smallest, largest) AS (
    VALUES ('flat', 200, 8000), ('house', 500, 20000), ('independent_floor', 300, 5000), ('plot', 50, 50000)
)
SELECT row_set, is_text, row_id, city, property_type, price, area, coalesce(smallest, 200) AS least_area,
    price * 1e7 / greatest(area, 1) AS unit_price,
    CASE WHEN (bhk BETWEEN 0 AND 10) IS NOT TRUE THEN 'bhk'
         WHEN area NOT BETWEEN smallest AND largest THEN 'area'
         WHEN smallest NOTNULL AND property_type != 'plot' AND unit_price NOT BETWEEN clean_min_rate AND max_rate
         THEN 'unit_price' END AS reject_reason
FROM sets LEFT JOIN sizes USING (property_type) LEFT JOIN city_rules USING (city)
WHERE price > 0 AND area > 0
