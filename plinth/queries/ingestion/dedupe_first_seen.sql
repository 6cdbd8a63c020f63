-- uses: typed_adverts
SELECT city, property_id, record_id, fetched_at, count(*) OVER (PARTITION BY city, property_id) AS copies
FROM typed_adverts
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, property_id ORDER BY fetched_at, page_num, pos, record_id) = 1
