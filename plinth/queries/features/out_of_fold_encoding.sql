-- uses: plausible_listings
WITH others AS (
    SELECT row_id, fold, locality_key, avg(log_price) OVER everywhere AS prior,
        count(*) OVER in_city AS city_n, coalesce(sum(log_price) OVER in_city, 0) AS city_sum,
        count(*) OVER in_locality AS locality_n, coalesce(sum(log_price) OVER in_locality, 0) AS locality_sum
    FROM (SELECT *, ((row_id % 5 + 5) % 5)::INTEGER AS fold FROM plausible_listings)
    WINDOW everywhere AS (ORDER BY fold RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE GROUP),
        in_city AS (PARTITION BY city ORDER BY fold RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE GROUP),
        in_locality AS (PARTITION BY locality_key ORDER BY fold RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE GROUP)
)
SELECT row_id, fold, locality_key,
    (city_sum + 10 * prior) / (city_n + 10) AS city_encoded,
    (locality_sum + 10 * prior) / (locality_n + 10) AS locality_encoded
FROM others
