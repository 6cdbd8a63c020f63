-- uses: screened_listings
SELECT city, city_tier, count(*) AS listings, count(*) FILTER (is_text) AS from_text,
    median(price) AS median_price, median(price * 1e7 / area) AS median_price_per_sqft
FROM screened_listings
WHERE row_set = 'market' AND NOT is_outlier
GROUP BY ALL
