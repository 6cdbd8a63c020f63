-- uses: unseen_adverts
SELECT record_id, city, property_id
FROM unseen_adverts
WHERE record_id IS NOT NULL
