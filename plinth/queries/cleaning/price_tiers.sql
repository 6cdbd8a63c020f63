-- The tiny addend keeps a price that equals a cut point below it, whatever the interpolation rounds to.
-- uses: listings
SELECT row_id, city, price,
    quantile_cont(price, 0.33) OVER (PARTITION BY city) AS cut_low,
    quantile_cont(price, 0.67) OVER (PARTITION BY city) AS cut_high,
    CASE WHEN price <= cut_low + 1e-12 THEN 'Tier-3' WHEN price > cut_high + 1e-12 THEN 'Tier-1'
         ELSE 'Tier-2' END AS city_tier
FROM listings
