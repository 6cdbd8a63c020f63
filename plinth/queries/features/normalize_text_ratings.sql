WITH ratings AS (
    SELECT row_id, plain_number(rating) AS whole,
        coalesce(whole, try_cast(regexp_extract(rating, '\d+(\.\d+)?') AS DOUBLE)) AS number,
        if(number > 5, number / 10, number) AS scaled,
        if(whole IS NULL OR scaled BETWEEN 0 AND 5, scaled, NULL) AS result
    FROM text_listings
)
SELECT row_id, coalesce(result, median(result) OVER ()) AS avg_rating, result IS NULL AS imputed
FROM ratings
