-- uses: parse_text_prices, parse_text_areas, floor_readings
SELECT row_id, folder_city AS city, property_id, property_type, price, area,
    if(property_type = 'plot', 0, coalesce(first_int(bedrooms), 2)) AS bhk,
    storey AS floor_pos,
    coalesce(try_cast(trunc(plain_number(total_floors)) AS INTEGER), height) AS total_floors
FROM text_listings
JOIN parse_text_prices USING (row_id)
JOIN parse_text_areas USING (row_id)
JOIN floor_readings ON floor_text IS NOT DISTINCT FROM floor
WHERE price > 0 AND area > 0
