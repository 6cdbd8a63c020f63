WITH figures AS (
    SELECT folder_city, snapshot_date,
        count(*) FILTER (city IS DISTINCT FROM folder_city) AS city_consistency,
        count(*) FILTER (source IS DISTINCT FROM 'portal') AS source_consistency,
        count(*) - count(*) FILTER (property_type IN ('flat', 'house', 'independent_floor', 'plot'))
            AS property_type_values,
        count(*) FILTER (rera_approved NOT IN (0, 1)) AS rera_approved_binary,
        count(*) - count(DISTINCT [property_id]) AS duplicates,
        count(*) FILTER (
            regexp_full_match(scraped_at, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
            AND try_cast(scraped_at[:10] AS DATE) IS NOT NULL
        ) / count(*) AS scraped_at_parseable
    FROM raw_listings
    GROUP BY ALL
)
SELECT folder_city AS city, snapshot_date, check_name, observed,
    if(if(check_name = 'scraped_at_parseable', observed >= 0.95, observed = 0), 'PASS', 'WARNING') AS status
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (folder_city, snapshot_date)) INTO NAME check_name VALUE observed)
