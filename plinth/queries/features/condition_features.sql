-- uses: described_homes
SELECT row_id, age_bucket, furnish_score, avg_rating
FROM described_homes
WHERE row_set = 'stored'
