-- The adverts whose listing is in no snapshot of their city.
-- uses: typed_adverts
SELECT a.*
FROM typed_adverts a ANTI JOIN raw_listings r ON r.folder_city = a.city AND r.property_id = a.property_id
