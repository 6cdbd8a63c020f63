-- uses: described_homes, fit_target_encoding
WITH homes AS (
    SELECT *, coalesce(valid_rating, median(valid_rating) OVER ()) AS filled_rating
    FROM described_homes WHERE row_set = 'stored' AND price BETWEEN 0.05 AND 100
)
SELECT city, count(*) AS listings, median(price) AS median_price, exp(max(encoded)) - 1 AS price_index,
    avg(amenity_score) AS mean_amenity_score, avg(filled_rating) AS mean_rating,
    row_number() OVER (ORDER BY round(median_price, 9), city)::INTEGER AS price_rank,
    row_number() OVER (ORDER BY round(price_index, 9), city)::INTEGER AS index_rank,
    row_number() OVER (ORDER BY round(mean_amenity_score, 9), city)::INTEGER AS amenity_rank,
    row_number() OVER (ORDER BY round(mean_rating, 9), city)::INTEGER AS rating_rank
FROM homes JOIN fit_target_encoding ON feature = 'city' AND category = city
GROUP BY city
