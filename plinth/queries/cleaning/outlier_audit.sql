-- uses: screened_listings
SELECT city, property_type, city_tier, n_rows, price_low, price_high, area_low, area_high,
    count(*) FILTER (is_outlier) AS removed
FROM screened_listings
WHERE row_set = 'stored' AND fenced
GROUP BY ALL
