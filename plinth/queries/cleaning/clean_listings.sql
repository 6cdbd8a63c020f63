-- uses: parsed_listings, screened_listings
SELECT parsed_listings.* REPLACE (
    tidy(floor) AS floor, tidy(age) AS age, tidy(furnish) AS furnish, tidy(sector) AS sector,
    tidy(amenities) AS amenities, tidy(nearbylocations) AS nearbylocations, tidy(facing) AS facing,
    tidy(locality) AS locality,
    clip(coalesce(bathroom, bhk), 0, 8) AS bathroom,
    clip(coalesce(balcony, 0), 0, 5) AS balcony,
    clip(coalesce(parking, 0), 0, 5) AS parking,
    clip(coalesce(floor_pos, 0), 0, 60) AS floor_pos,
    clip(coalesce(total_floors, 5), 1, 60) AS total_floors,
    clip(coalesce(rera_approved, 0), 0, 1) AS rera_approved,
    coalesce(is_near_coaching, 0) AS is_near_coaching,
    if(lat BETWEEN 8 AND 37, lat, 0) AS lat,
    if(lng BETWEEN 68 AND 97, lng, 0) AS lng
), city_tier, ln(1 + price) AS log_price
FROM parsed_listings
JOIN (SELECT row_id, city_tier FROM screened_listings WHERE row_set = 'newest' AND NOT is_outlier) USING (row_id)
