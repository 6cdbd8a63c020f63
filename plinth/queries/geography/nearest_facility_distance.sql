-- uses: facility_distances
SELECT * EXCLUDE (row_set) FROM facility_distances WHERE row_set = 'stored'
