-- uses: price_tiers
SELECT folder_city AS city,
    count(*) FILTER (city_tier = 'Tier-1') AS tier_1, count(*) FILTER (city_tier = 'Tier-2') AS tier_2,
    count(*) FILTER (city_tier = 'Tier-3') AS tier_3,
    count(*) FILTER (bhk = 1) AS bhk_1, count(*) FILTER (bhk = 2) AS bhk_2, count(*) FILTER (bhk = 3) AS bhk_3,
    count(*) FILTER (bhk = 4) AS bhk_4, count(*) FILTER (bhk = 5) AS bhk_5
FROM raw_listings JOIN price_tiers USING (row_id)
GROUP BY folder_city
