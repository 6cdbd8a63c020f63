-- Relies on the portal's usual markup and character references, where the job parses any HTML.
-- uses: page_scripts, embedded_records
WITH split AS (
    SELECT page_id, city, regexp_split_to_array(html, '<div class="srp__card( [^"]*)?">')[2:] AS cards
    FROM page_scripts ANTI JOIN embedded_records USING (page_id)
), cards AS (
    SELECT page_id, (generate_subscripts(cards, 1) - 1)::INTEGER AS pos, city, unnest(cards) AS card FROM split
), markup AS (
    SELECT page_id, pos, city, list_transform(
        ['--title', '__price--amount'] || list_transform(
            ['super-area', 'carpet-area', 'bathroom', 'balcony', 'furnishing', 'society', 'status', 'parking'],
            lambda name: 'data-summary="' || name || '".*?--value'
        ),
        lambda mark: regexp_extract_all(card, '(?s)' || mark || '">(.*?)</(?:div|h2)>', 1)[1]
    ) AS inner_html
    FROM cards
), texts AS (
    SELECT page_id, pos, city, list_transform(inner_html, lambda html: strip(
        regexp_replace(html, '<[^>]*>', '', 'g').replace('&#8377;', '₹').replace('&nbsp;', chr(160)).replace('&amp;', '&')
    )) AS v
    FROM markup
)
SELECT page_id, pos, city, v[1] AS title, v[2] AS price_text, v[3] AS super_area, v[4] AS carpet_area,
    v[5] AS bathroom, v[6] AS balcony, v[7] AS furnishing, v[8] AS society, v[9] AS status, v[10] AS parking,
    try_cast(regexp_extract(title, '(?i)(\d)<space>*bhk', 1) AS INTEGER) AS bedrooms,
    CASE WHEN regexp_matches(title, '(?i)plot|land') THEN '10000'
         WHEN regexp_matches(title, '(?i)villa|bungalow|kothi') THEN '10001'
         WHEN regexp_matches(title, '(?i)builder floor') THEN '10003'
         WHEN title IS NOT NULL THEN '10002' END AS type_code,
    'Sector ' || nullif(regexp_extract(title, '(?i)sector(?:<space>|-)*([\pL\d_]+)', 1), '') AS locality
FROM texts
WHERE list_count(v) > 0
