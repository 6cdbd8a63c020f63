-- uses: typed_adverts
SELECT record_id, area
FROM typed_adverts
WHERE record_id IS NOT NULL
