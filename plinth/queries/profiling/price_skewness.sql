-- uses: plausible_listings
SELECT 'price' AS measure, count(*) AS n, skewness(price) AS skewness FROM plausible_listings
UNION ALL
SELECT 'log_price', count(*), skewness(log_price) FROM plausible_listings
