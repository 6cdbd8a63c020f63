-- All snapshot rows under their folder's city, with null for NaN and infinities.
SELECT * EXCLUDE (folder_city) REPLACE (
    folder_city AS city, finite(price) AS price, finite(area) AS area, finite(rating) AS rating,
    finite(lat) AS lat, finite(lng) AS lng
)
FROM raw_listings
