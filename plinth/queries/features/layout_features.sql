-- uses: described_homes
SELECT row_id, is_flat, is_house, is_independent_floor, is_plot, bath_per_bed, area_per_bhk, log_area,
    relative_floor, is_high_floor
FROM described_homes
WHERE row_set = 'stored'
