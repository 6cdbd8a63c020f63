-- uses: typed_adverts
SELECT record_id, lat, lng, is_near_coaching
FROM typed_adverts
WHERE record_id IS NOT NULL
