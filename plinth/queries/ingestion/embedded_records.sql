-- The JSON objects embedded in each page.
-- uses: page_scripts
SELECT * FROM (
    SELECT page_id, (generate_subscripts(records, 1) - 1)::INTEGER AS pos, city, origin, unnest(records) AS record
    FROM page_scripts
)
WHERE json_type(record) = 'OBJECT'
