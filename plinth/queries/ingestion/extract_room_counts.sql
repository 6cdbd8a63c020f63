-- uses: typed_adverts
SELECT record_id, bhk, bathroom, balcony
FROM typed_adverts
WHERE record_id IS NOT NULL
