-- uses: listings
SELECT row_id,
    clip(coalesce(COLUMNS('^(bhk|bathroom|balcony|parking)$'), 0), 0, 10)::DOUBLE AS '\0',
    coalesce(area, median(area) OVER ()) AS area,
    coalesce(floor_pos, median(floor_pos) OVER ()) AS floor_pos,
    coalesce(total_floors, median(total_floors) OVER ()) AS total_floors,
    coalesce(rating, median(rating) OVER ()) AS rating,
    (4 - list_count([area, floor_pos, total_floors, rating]))::INTEGER AS n_imputed
FROM listings
