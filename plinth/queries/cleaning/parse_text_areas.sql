WITH texts AS (
    SELECT row_id, replace(lower(carpet_area), ',', '') AS text,
        regexp_extract(text, '(\d+(?:\.\d+)?)<space>*[-–to]+<space>*(\d+(?:\.\d+)?)', ['a', 'b']) AS span,
        coalesce(
            (try_cast(span['a'] AS DECIMAL(24, 8)) + try_cast(span['b'] AS DECIMAL(24, 8))) * 0.5,
            try_cast(regexp_extract(text, '\d+(\.\d+)?') AS DECIMAL(24, 8))
        ) AS n,
        CASE WHEN text LIKE '%bigha%' THEN 27225 WHEN text LIKE '%biswa%' THEN 1361.25
             WHEN regexp_matches(text, 'sq[. ]?m') THEN 10.7639
             WHEN regexp_matches(text, 'sq[. ]?yd|yard|sq-yrd') THEN 9
             WHEN text LIKE '%acre%' THEN 43560 WHEN text LIKE '%marla%' THEN 272.25
             WHEN text LIKE '%kanal%' THEN 5445 ELSE 1 END AS factor
    FROM text_listings
)
SELECT row_id, if(n > 0, half_even((n * factor)::VARCHAR::DOUBLE, 2), NULL) AS area
FROM texts
