-- uses: plausible_listings
WITH places AS (
    SELECT city, locality_key AS locality, log_price, avg(log_price) OVER () AS prior FROM plausible_listings
)
SELECT feature, category, count(*) AS n, (sum(log_price) + 10 * prior) / (count(*) + 10) AS encoded, prior
FROM (UNPIVOT places ON city, locality INTO NAME feature VALUE category)
GROUP BY feature, category, prior
