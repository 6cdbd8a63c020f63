-- uses: typed_adverts
SELECT * EXCLUDE (page_id, fetched_at, page_num, pos, snapshot_date, built, decided_by)
FROM typed_adverts
WHERE record_id IS NOT NULL AND price IS NOT NULL AND area IS NOT NULL
