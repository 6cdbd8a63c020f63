-- uses: fit_target_encoding
SELECT row_id, locality_key,
    coalesce(c.encoded, (SELECT max(prior) FROM fit_target_encoding)) AS city_encoded,
    coalesce(l.encoded, (SELECT max(prior) FROM fit_target_encoding)) AS locality_encoded,
    c.encoded NOTNULL AS city_seen, l.encoded NOTNULL AS locality_seen
FROM (SELECT *, place_key(localityname, societyname, folder_city) AS locality_key FROM text_listings)
LEFT JOIN fit_target_encoding c ON c.feature = 'city' AND c.category = folder_city
LEFT JOIN fit_target_encoding l ON l.feature = 'locality' AND l.category = locality_key
