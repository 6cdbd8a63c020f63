-- uses: unseen_adverts
SELECT * EXCLUDE (record_id, page_id, fetched_at, page_num, pos, built, decided_by)
FROM unseen_adverts SEMI JOIN city_rules USING (city)
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, property_id ORDER BY fetched_at, page_num, page_id, pos) = 1
    AND price IS NOT NULL AND area IS NOT NULL
