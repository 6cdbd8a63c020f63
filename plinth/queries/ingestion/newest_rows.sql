-- The newest snapshot of each supported city, as stored.
SELECT *
FROM raw_listings
WHERE folder_city IN (SELECT city FROM city_rules)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY folder_city)
