-- uses: price_tiers
WITH labels AS (
    SELECT folder_city AS city, property_type, city_tier, bhk::VARCHAR AS bhk
    FROM raw_listings JOIN price_tiers USING (row_id)
)
SELECT dimension, category, count(*) AS n
FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME dimension VALUE category)
GROUP BY ALL
