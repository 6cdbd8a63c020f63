-- Each distinct page with its first non-empty array of embedded records.
WITH texts AS (
    SELECT DISTINCT *,
        rtrim(regexp_extract(html, '(?s)window\.SERVER_PRELOADED_STATE_\s*=(.*?)</script', 1), E'; \n\t') AS state,
        regexp_extract(html, '(?s)<script[^>]* id="__NEXT_DATA__"[^>]*>(.*?)</script', 1) AS next_data
    FROM result_pages
), arrays AS (
    SELECT *,
        json_extract(try_cast(state AS JSON), '$.searchResult[*]') AS from_state,
        json_extract(try_cast(next_data AS JSON), '$.props.pageProps.searchResults.results[*]') AS from_search,
        json_extract(try_cast(next_data AS JSON), '$.props.pageProps.data.results[*]') AS from_data
    FROM texts
)
SELECT page_id, city, page_num, fetched_at, html,
    CASE WHEN len(from_state) > 0 THEN 'state' WHEN len(from_search) > 0 THEN 'search' ELSE 'data' END AS origin,
    CASE origin WHEN 'state' THEN from_state WHEN 'search' THEN from_search ELSE from_data END AS records
FROM arrays
