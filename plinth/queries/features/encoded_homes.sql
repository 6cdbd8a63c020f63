-- The cleaned listings with their features and the encodings of their places.
-- uses: described_homes
SELECT *, avg(log_price) OVER () AS prior,
    (sum(log_price) OVER in_city + 10 * prior) / (count(*) OVER in_city + 10) AS city_encoded,
    (sum(log_price) OVER in_locality + 10 * prior) / (count(*) OVER in_locality + 10) AS locality_encoded,
    4 - city_tier[6]::INTEGER AS city_tier_num
FROM (SELECT *, place_key(locality, sector, city) AS locality_key FROM described_homes WHERE row_set = 'cleaned')
WINDOW in_city AS (PARTITION BY city), in_locality AS (PARTITION BY locality_key)
