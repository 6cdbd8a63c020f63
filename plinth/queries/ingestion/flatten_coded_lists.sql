-- uses: typed_adverts
SELECT record_id, amenities, nearbylocations
FROM typed_adverts
WHERE record_id IS NOT NULL
