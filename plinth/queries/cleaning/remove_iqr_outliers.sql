-- uses: screened_listings
SELECT row_id, city, property_type, city_tier, price, area
FROM screened_listings
WHERE row_set = 'stored' AND NOT is_outlier
