WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)) AS '\0'
    FROM (
        SELECT * REPLACE (
            finite(price) AS price, finite(area) AS area, finite(rating) AS rating, finite(lat) AS lat, finite(lng) AS lng
        )
        FROM raw_listings
    )
)
SELECT column_name, n AS nulls, 100 * n / (SELECT count(*) FROM raw_listings) AS null_pct,
    row_number() OVER (ORDER BY n DESC, column_name)::INTEGER AS rank
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n)
WHERE n > 0
