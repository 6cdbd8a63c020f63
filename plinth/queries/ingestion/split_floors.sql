-- uses: typed_adverts
SELECT record_id, floor, floor_pos, total_floors
FROM typed_adverts
WHERE record_id IS NOT NULL
