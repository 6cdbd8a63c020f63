-- Every advert as a JSON object: those sent singly have a record_id, those on pages a page_id.
-- uses: page_scripts, embedded_records, extract_listing_cards
SELECT record_id, NULL::BIGINT AS page_id, city, fetched_at, page_num, pos, try_cast(body AS JSON) AS record
FROM portal_records
WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
UNION ALL
SELECT NULL, page_id, city, fetched_at, page_num, pos, record
FROM page_scripts JOIN (
    SELECT page_id, pos, record FROM embedded_records
    UNION ALL
    SELECT page_id, pos, json_merge_patch('{}', json_object(
        'title', title, 'priceD', price_text, 'carpetArea', carpet_area, 'bathD', bathroom, 'balconiesD', balcony,
        'furnishedD', furnishing, 'prjname', society, 'acD', status, 'bedroomD', bedrooms, 'ty', type_code,
        'lmtDName', locality
    ))
    FROM extract_listing_cards
) USING (page_id)
