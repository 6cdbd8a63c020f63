-- uses: typed_adverts
SELECT record_id, price
FROM typed_adverts
WHERE record_id IS NOT NULL
