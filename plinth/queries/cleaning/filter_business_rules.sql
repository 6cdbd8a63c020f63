-- uses: ruled_listings
SELECT row_id, city, property_type, unit_price, reject_reason, reject_reason IS NULL AS kept
FROM ruled_listings
WHERE row_set = 'stored'
