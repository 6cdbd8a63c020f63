SELECT folder_city AS city, column_name, count(*) AS n_rows, count(plain_number(text)) AS parseable,
    parseable / n_rows AS share, if(parseable >= 0.8 * n_rows, 'PASS', 'WARNING') AS status
FROM text_listings
UNPIVOT INCLUDE NULLS (text FOR column_name IN (total_price, carpet_area, bedrooms, baths, total_floors, rating))
GROUP BY folder_city, column_name
