-- uses: clean_listings
SELECT count(*) AS n_rows, count(DISTINCT city) AS n_cities,
    min(price) AS price_min, median(price) AS price_median, max(price) AS price_max,
    min(area) AS area_min, max(area) AS area_max, min(log_price) AS log_price_min, max(log_price) AS log_price_max,
    skewness(price) AS price_skewness, skewness(log_price) AS log_price_skewness,
    (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM clean_listings))::BIGINT AS null_cells
FROM clean_listings
