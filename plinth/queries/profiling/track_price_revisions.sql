-- uses: listings
WITH daily AS (
    SELECT city, property_id, snapshot_date, arg_min(price, row_id) AS price
    FROM listings SEMI JOIN city_rules USING (city)
    WHERE property_id IS NOT NULL AND price > 0
    GROUP BY ALL
)
SELECT later.city, later.property_id, earlier.snapshot_date AS old_date, later.snapshot_date AS new_date,
    earlier.price AS old_price, later.price AS new_price, (new_date - old_date)::INTEGER AS days,
    new_price / old_price - 1 AS change,
    CASE WHEN new_price NOT BETWEEN old_price / 2 AND old_price * 2 THEN 'suspect'
         WHEN new_price < old_price THEN 'cut' WHEN new_price > old_price THEN 'rise' ELSE 'same' END AS kind
FROM daily later ASOF JOIN daily earlier
    ON later.city = earlier.city AND later.property_id = earlier.property_id
    AND later.snapshot_date > earlier.snapshot_date
