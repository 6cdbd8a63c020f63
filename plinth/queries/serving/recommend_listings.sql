-- Scores every candidate of every search.
-- uses: validate_search_requests, preference_vectors, build_features
WITH wishes AS (
    SELECT request_id, [*COLUMNS(* EXCLUDE (request_id))] AS wish FROM preference_vectors
), offers AS (
    SELECT *, [*COLUMNS(* EXCLUDE (row_id, property_id, log_price, price, city, property_type, city_tier))] AS offer
    FROM build_features
), scored AS (
    SELECT request_id, top_n, o.*, list_cosine_similarity(wish, [coalesce(x, 0) FOR x IN offer]) AS similarity
    FROM validate_search_requests s JOIN wishes USING (request_id)
    JOIN offers o ON o.city = s.city AND o.bhk = s.bhk AND price BETWEEN budget_cr * 0.5 AND budget_cr * 1.5
    WHERE area BETWEEN coalesce(nullif(area_min, 0), area) AND coalesce(nullif(area_max, 0), area)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, row_id)::INTEGER AS rank,
    row_id, property_id, similarity, price, area, bhk::INTEGER AS bhk, city, property_type, amenity_score, nearby_score
FROM scored
WHERE similarity >= 0.01
QUALIFY rank <= top_n
