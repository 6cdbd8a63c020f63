-- Every advert in the listing columns, whether or not it has a price and an area.
-- uses: adverts
WITH clues AS (
    SELECT *,
        CASE strip(json_text(record->'ty'))
            WHEN '10000' THEN 'plot' WHEN '10001' THEN 'house' WHEN '10003' THEN 'independent_floor'
            WHEN '10002' THEN 'flat' WHEN '10004' THEN 'flat' WHEN '10005' THEN 'flat' END AS by_code,
        lower(json_text(record->'propTypeD')) AS type_name,
        lower(json_text(record->'title')) AS title,
        CASE WHEN regexp_matches(type_name, 'plot|land|agricultural') THEN 'plot'
             WHEN regexp_matches(type_name, 'house|villa|bungalow|kothi') THEN 'house'
             WHEN regexp_matches(type_name, 'builder floor|floor apartment|independent floor')
             THEN 'independent_floor' END AS by_name,
        CASE WHEN title LIKE '%plot%' AND title NOT LIKE '%bhk%' THEN 'plot'
             WHEN regexp_matches(title, 'villa|bungalow|kothi') THEN 'house'
             WHEN title LIKE '%builder floor%' THEN 'independent_floor' END AS by_title,
        coalesce(by_code, by_name, by_title, 'flat') AS property_type
    FROM adverts
), picked AS (
    SELECT *,
        nullif(json_text(coalesce(record->'id', record->'encId')), '') AS sent_id,
        coalesce(stated(record->'priceD'), record->'price') AS price_value,
        CASE WHEN property_type = 'plot'
             THEN coalesce(stated(record->'la'), stated(record->'caSqFt'), stated(record->'ca'))
             ELSE coalesce(stated(record->'caSqFt'), stated(record->'ca'), stated(record->'carpetArea'))
        END AS area_value,
        coalesce(json_text(coalesce(record->'floorNum', record->'floor')), '') AS storey,
        json_text(coalesce(record->'totalFloor', record->'totalFloors')) AS storeys,
        list_transform(
            [coalesce(record->'bedroomD', record->'bedrooms', record->'bedroom'),
             coalesce(record->'bathD', record->'bathroom', record->'bathrooms'),
             coalesce(record->'balconiesD', record->'balcony', record->'balconies')],
            lambda v: CASE
                WHEN json_type(v) != 'VARCHAR' OR regexp_full_match(strip(v->>'$'), '[+-]?\d+')
                THEN try_cast(trunc(plain_number(json_text(v))) AS INTEGER)
                ELSE first_int(v->>'$') END
        ) AS rooms,
        coalesce(record->'psmAmenDesc', record->'amenities', record->'features') AS amenity_value,
        coalesce(record->'landmarkDetails', record->'nearbyLocations', record->'nearby') AS landmark_value,
        list_transform(string_split(json_text(record->'ltcoordGeo'), ','), lambda x: plain_number(x)) AS degrees
    FROM clues
), texts AS (
    SELECT *,
        regexp_replace(lower(json_text(price_value)), '[,₹rs]|<space>', '', 'g') AS price_text,
        try_cast(regexp_extract(price_text, '\d+(\.\d+)?') AS DOUBLE) AS amount,
        replace(lower(json_text(area_value)), ',', '') AS area_text,
        regexp_extract(area_text, '(\d+(?:\.\d+)?)<space>*[-to]+<space>*(\d+(?:\.\d+)?)', ['a', 'b']) AS span,
        CASE WHEN property_type = 'plot' THEN 'Ground' WHEN storey = '' THEN '0'
             WHEN regexp_full_match(storeys, '\d+') THEN storey || ' out of ' || storeys ELSE storey END AS floor
    FROM picked
), numbers AS (
    SELECT *,
        CASE WHEN json_type(area_value) != 'VARCHAR' THEN try_cast(area_text AS DECIMAL(24, 8))
             WHEN span['a'] != '' THEN (try_cast(span['a'] AS DECIMAL(24, 8)) + try_cast(span['b'] AS DECIMAL(24, 8))) * 0.5
             ELSE try_cast(regexp_extract(area_text, '\d+(\.\d+)?') AS DECIMAL(24, 8)) END AS extent,
        CASE WHEN regexp_matches(area_text, 'sq\.m|sqm') THEN 10.7639
             WHEN regexp_matches(area_text, 'sq\.yd|sqyd|sq-yrd|yard') THEN 9
             WHEN area_text LIKE '%bigha%' THEN 27225 WHEN area_text LIKE '%biswa%' THEN 1361.25
             WHEN area_text LIKE '%acre%' THEN 43560 WHEN area_text LIKE '%marla%' THEN 272.25
             WHEN area_text LIKE '%kanal%' THEN 5445 WHEN property_type = 'plot' THEN 9 ELSE 1 END AS factor,
        replace(lower(strip(floor)), chr(160), ' ') AS floor_text,
        regexp_extract(floor_text, '(ground|\d+)<space>*(?:out of|of|/)<space>*(\d+)', ['a', 'b']) AS pair,
        if(pair['a'] = 'ground', 0, first_int(pair['a'])) AS pair_floor,
        if(property_type = 'plot', 0, coalesce(rooms[1], 2)) AS bedrooms,
        CASE WHEN json_type(landmark_value) = 'VARCHAR' THEN landmark_value->>'$'
             ELSE coalesce(array_to_string(list_transform(json_extract(landmark_value, '$[*]'),
                 lambda item: nullif(strip(split_part(json_text(item), '|', 2)), '')), ','), '')
        END AS nearbylocations
    FROM texts
)
SELECT record_id, page_id, fetched_at, page_num, pos,
    (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
    sent_id IS NULL AS built,
    CASE WHEN by_code NOTNULL THEN 'code' WHEN by_name NOTNULL THEN 'name' WHEN by_title NOTNULL THEN 'title'
         ELSE 'default' END AS decided_by,
    coalesce(sent_id, concat(
        city,
        '_', regexp_replace(json_text(coalesce(record->'priceD', '0')), '[^\d.]', '', 'g')[:8],
        '_', regexp_replace(json_text(coalesce(record->'caSqFt', record->'la', '0')), '[^\d.]', '', 'g')[:6],
        '_', regexp_replace(json_text(coalesce(record->'lmtDName', '"x"')), '[^A-Za-z\d]', '', 'g')[:10]
    )) AS property_id,
    city,
    property_type,
    CASE WHEN json_type(price_value) != 'VARCHAR'
         THEN if(try_cast(price_value AS DOUBLE) > 0, half_even(amount / 1e7, 3), NULL)
         WHEN regexp_matches(lower(price_value->>'$'), 'request|contact|call|price on') THEN NULL
         WHEN regexp_matches(price_text, 'lac|lakh|\dl([^\pL\d_]|$)') THEN round(half_even(amount, 1) / 100, 3)
         WHEN amount >= 100000 THEN half_even(amount / 1e7, 3)
         WHEN amount < 1000 THEN half_even(amount, 3) END AS price,
    if(extent > 0, half_even((extent * factor)::VARCHAR::DOUBLE, 1), NULL) AS area,
    clip(bedrooms, 0, 10) AS bhk,
    coalesce(rooms[2], greatest(bedrooms, 1)) AS bathroom,
    coalesce(rooms[3], 0) AS balcony,
    floor,
    coalesce(pair_floor, first_int(floor_text), 0) AS floor_pos,
    CASE WHEN pair_floor NOTNULL THEN greatest(first_int(pair['b']), pair_floor + 1)
         WHEN floor_text IN ('ground', 'g', 'gf', 'gr', 'ground floor') THEN 1
         WHEN first_int(floor_text) IS NULL THEN 5
         WHEN floor_text LIKE '%+%' THEN 10 ELSE floor_pos + 2 END AS total_floors,
    json_text(coalesce(record->'acD', record->'possessionStatus', '"1-5 years"')) AS age,
    lower(json_text(
        coalesce(record->'furnishedD', record->'furnishStatus', record->'furnishing', '"unfurnished"')
    )) AS furnish,
    json_text(coalesce(record->'lmtDName', record->'localityName', '"Unknown"')) AS locality,
    json_text(coalesce(record->'prjname', record->'societyName', '"Unknown"')) AS sector,
    CASE WHEN json_type(amenity_value) = 'VARCHAR' THEN amenity_value->>'$'
         ELSE coalesce(array_to_string(list_transform(json_extract(amenity_value, '$[*]'), lambda item: coalesce(
             nullif(strip(split_part(json_text(item), '|', 3)), ''),
             nullif(strip(split_part(json_text(item), '|', 2)), '')
         )), ','), '')
    END AS amenities,
    nearbylocations,
    coalesce(try_cast(trunc(plain_number(json_text(record->'parking'))) AS INTEGER), 0) AS parking,
    json_text(coalesce(record->'facing', '""')) AS facing,
    coalesce(nullif(plain_number(json_text(coalesce(record->'rating', record->'projectRating'))), 0), 4) AS rating,
    if(len(degrees) > 1, coalesce(degrees[1], 0), 0) AS lat,
    if(degrees[1] NOTNULL, coalesce(degrees[2], 0), 0) AS lng,
    (city = 'kota' AND regexp_matches(
        lower(concat(nearbylocations, ' ', json_text(record->'lmtDName'))), 'allen|resonance|vedanta|aakash|coaching'
    ))::INTEGER AS is_near_coaching,
    (coalesce(stated(record->'reraApproved'), stated(record->'isReraApproved')) NOTNULL)::INTEGER AS rera_approved,
    'portal' AS source,
    strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS scraped_at
FROM numbers
