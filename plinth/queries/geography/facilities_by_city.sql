-- uses: city_facilities
SELECT * EXCLUDE (row_set) FROM city_facilities WHERE row_set = 'stored'
