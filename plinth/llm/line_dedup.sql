-- Documents without the lines that lie on over 2% of their source's distinct texts, and on three at least.
-- A page that would lose half its characters, and 500 at least, keeps the article of which it is the first copy.
WITH sites AS (SELECT source, count(DISTINCT text) AS site_pages FROM documents GROUP BY source),
page_lines AS (
    SELECT doc_id, source, md5(text) AS page, length(text) AS n_chars, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS place, trim(unnest(lines), e' \t\r') AS trimmed
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents)
),
frequent AS (
    SELECT l.source, trimmed, count(DISTINCT page) AS pages, min(doc_id) AS first_id
    FROM page_lines l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
    WHERE trimmed <> ''
    GROUP BY l.source, trimmed, site_pages
    HAVING pages >= 3 AND pages / site_pages > 0.02
),
judged AS (
    SELECT doc_id, line, place,
        n_chars - coalesce(sum(length(line) + 1) FILTER (pages IS NULL) OVER page - 1, 0) AS lost,
        max([length(line), pages]) FILTER (first_id = doc_id) OVER page AS longest,
        pages IS NULL OR (lost >= greatest(500, n_chars / 2) AND first_id = doc_id AND pages <= 2 * longest[2]) AS stays
    FROM page_lines l LEFT JOIN frequent f ON l.source IS NOT DISTINCT FROM f.source AND l.trimmed = f.trimmed
    WINDOW page AS (PARTITION BY doc_id)
)
SELECT doc_id, source,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS text,
    count(line)::INTEGER AS n_lines, (count(line) FILTER (NOT stays))::INTEGER AS n_lines_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
