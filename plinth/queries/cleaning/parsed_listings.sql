-- All snapshot rows with their core numbers as cleaning reads them.
-- uses: listings, floor_readings
SELECT listings.* REPLACE (
    half_even(if(price >= 100000, price / 1e7, price), 4) AS price,
    half_even(area, 2) AS area,
    if(property_type = 'plot', 0, abs(greatest(coalesce(bhk, 2), -2147483647))) AS bhk,
    storey AS floor_pos,
    coalesce(total_floors, height) AS total_floors
)
FROM listings JOIN floor_readings ON floor_text IS NOT DISTINCT FROM floor
