-- The snapshot rows with a plausible price, with their target and locality key.
-- uses: listings
SELECT *, ln(1 + price) AS log_price, place_key(locality, sector, city) AS locality_key
FROM listings
WHERE price BETWEEN 0.05 AND 100
