-- uses: typed_adverts
SELECT record_id, property_type, decided_by
FROM typed_adverts
WHERE record_id IS NOT NULL
