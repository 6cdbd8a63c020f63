-- uses: described_homes
SELECT row_id, COLUMNS('^has_.*_nearby$'), nearby_score, is_well_served
FROM described_homes
WHERE row_set = 'stored'
