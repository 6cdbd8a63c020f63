-- Where the 'stored' snapshot rows and the 'cleaned' ones lie.
-- uses: listings, clean_listings
SELECT *, lat BETWEEN 8 AND 37 AND lng BETWEEN 68 AND 97 AS located
FROM (
    SELECT 'stored' AS row_set, row_id, city, lat, lng FROM listings
    UNION ALL SELECT 'cleaned', row_id, city, lat, lng FROM clean_listings
)
