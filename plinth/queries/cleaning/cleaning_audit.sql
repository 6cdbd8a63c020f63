-- uses: newest_rows, ruled_listings, screened_listings
SELECT folder_city AS city, count(*) AS loaded,
    count(*) FILTER (r.row_id IS NULL) AS unparseable,
    count(*) FILTER (r.reject_reason = 'bhk') AS bad_bhk,
    count(*) FILTER (r.reject_reason = 'area') AS bad_area,
    count(*) FILTER (r.reject_reason = 'unit_price') AS bad_unit_price,
    count(*) FILTER (is_outlier) AS outliers,
    count(*) FILTER (NOT is_outlier) AS kept
FROM newest_rows n
LEFT JOIN ruled_listings r ON r.row_id = n.row_id AND r.row_set = 'newest'
LEFT JOIN screened_listings s ON s.row_id = n.row_id AND s.row_set = 'newest'
GROUP BY folder_city
