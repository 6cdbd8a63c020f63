-- uses: typed_adverts
SELECT record_id, city, property_id, built
FROM typed_adverts
WHERE record_id IS NOT NULL
