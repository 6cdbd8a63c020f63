-- The position and height that cleaning reads from each floor text that occurs.
WITH texts AS (
    SELECT floor, replace(lower(strip(floor)), chr(160), ' ') AS text,
        regexp_extract(text, '(ground|\d+)<space>*(?:out of|of|/)<space>*(\d+)', ['a', 'b']) AS pair,
        if(pair['a'] = 'ground', 0, first_int(pair['a'])) AS pair_floor,
        first_int(text) AS n
    FROM (SELECT floor FROM raw_listings UNION SELECT floor FROM text_listings)
)
SELECT floor AS floor_text, coalesce(pair_floor, n, 0) AS storey,
    CASE WHEN pair_floor NOTNULL THEN greatest(first_int(pair['b']), pair_floor + 1)
         WHEN text IN ('ground', 'g', 'gf', 'gr', 'ground floor') THEN 1
         WHEN n IS NULL THEN 5
         WHEN text LIKE '%+%' THEN greatest(n + 4, 10) ELSE greatest(n + 2, 5) END AS height
FROM texts
