WITH texts AS (
    SELECT row_id,
        regexp_replace(replace(lower(total_price), ',', ''), '[₹rs]|<space>', ' ', 'g') AS text,
        try_cast(regexp_extract(text, '\d+(\.\d+)?') AS DOUBLE) AS n
    FROM text_listings
)
SELECT row_id,
    CASE WHEN regexp_matches(text, 'call|contact') THEN NULL
         WHEN regexp_matches(text, 'lac|lak|\d *l([^\pL\d_]|$)') THEN round(half_even(n, 2) * 100) / 1e4
         WHEN text LIKE '%k%' THEN half_even(n, 0) / 1e4
         WHEN n >= 100000 THEN half_even(n / 1e7, 4)
         WHEN n < 1000 THEN half_even(n, 4) END AS price
FROM texts
