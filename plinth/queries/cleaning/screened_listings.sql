-- Tiers and fences within each set of rows. Business rules do not apply to the set 'stored'.
-- uses: ruled_listings
WITH tiered AS (
    SELECT *,
        list_transform(quantile_cont(price, [0.33, 0.67]) OVER (PARTITION BY row_set, city), lambda q: q + 1e-12) AS cuts,
        CASE WHEN price <= cuts[1] THEN 'Tier-3' WHEN price <= cuts[2] THEN 'Tier-2' ELSE 'Tier-1' END AS city_tier
    FROM ruled_listings
    WHERE row_set = 'stored' OR reject_reason IS NULL
), quartiles AS (
    SELECT *, count(*) OVER segment AS n_rows,
        quantile_cont(price, [0.25, 0.75]) OVER segment AS p, quantile_cont(area, [0.25, 0.75]) OVER segment AS a
    FROM tiered
    WINDOW segment AS (PARTITION BY row_set, city, property_type, city_tier)
)
SELECT *, n_rows >= 10 AND property_type NOTNULL AS fenced,
    greatest(p[1] - 1.5 * (p[2] - p[1]), 0.01) AS price_low, p[2] + 1.5 * (p[2] - p[1]) AS price_high,
    greatest(a[1] - 1.5 * (a[2] - a[1]), least_area) AS area_low, a[2] + 1.5 * (a[2] - a[1]) AS area_high,
    fenced AND NOT (price BETWEEN price_low - 1e-9 AND price_high + 1e-9
        AND area BETWEEN area_low - 1e-9 AND area_high + 1e-9) AS is_outlier
FROM quartiles
