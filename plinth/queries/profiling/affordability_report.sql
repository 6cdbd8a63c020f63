-- uses: clean_listings
WITH incomes (city, annual_income) AS (
    VALUES ('mumbai', 1500000), ('gurgaon', 1200000), ('bangalore', 1200000), ('delhi', 1000000), ('noida', 900000),
        ('chennai', 900000), ('pune', 900000), ('hyderabad', 900000), ('chandigarh', 700000), ('ahmedabad', 700000),
        ('jaipur', 600000), ('indore', 500000), ('kota', 400000)
),
homes AS (
    SELECT city, unnest([city_tier, 'ALL']) AS city_tier, price, annual_income::BIGINT AS annual_income,
        0.8 * price * 1e7 * (9.25 / 1200) / (1 - pow(1 + 9.25 / 1200, -240)) AS instalment
    FROM clean_listings LEFT JOIN incomes USING (city)
)
SELECT city, city_tier, count(*) AS listings, annual_income,
    median(price) AS median_price, median(instalment) AS median_instalment,
    median_price * 1e7 / annual_income AS price_to_income, 12 * median_instalment / annual_income AS income_share,
    if(annual_income IS NULL, NULL, count(*) FILTER (12 * instalment <= 0.4 * annual_income)) AS affordable
FROM homes
GROUP BY city, city_tier, annual_income
