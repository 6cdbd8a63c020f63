-- uses: price_tiers
SELECT row_id, city_tier, base / avg(base) OVER () AS weight
FROM (SELECT *, CASE city_tier WHEN 'Tier-1' THEN 2.5 WHEN 'Tier-2' THEN 1.5 ELSE 0.8 END AS base FROM price_tiers)
