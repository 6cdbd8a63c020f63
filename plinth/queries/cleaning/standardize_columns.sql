SELECT row_id, folder_city AS city, property_id, property_type, total_price AS price, carpet_area AS area,
    bedrooms AS bhk, baths AS bathroom, washrooms, floor, total_floors, possession AS age, furnishing AS furnish,
    localityname AS locality, societyname AS sector, nearby AS nearbylocations, rating, latitude AS lat,
    longitude AS lng, NULL::VARCHAR AS balcony, NULL::VARCHAR AS amenities, NULL::VARCHAR AS parking,
    NULL::VARCHAR AS facing, NULL::VARCHAR AS is_near_coaching, 0 AS rera_approved
FROM text_listings
