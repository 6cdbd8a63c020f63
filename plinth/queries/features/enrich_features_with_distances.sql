-- uses: build_features, facility_distances
SELECT f.* REPLACE (
    d.dist_hospital_km AS dist_hospital_km, d.dist_school_km AS dist_school_km, d.dist_metro_km AS dist_metro_km,
    d.dist_market_km AS dist_market_km, d.dist_park_km AS dist_park_km
)
FROM build_features f JOIN facility_distances d ON d.row_id = f.row_id AND row_set = 'cleaned'
