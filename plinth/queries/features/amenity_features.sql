-- uses: described_homes
SELECT row_id, flags, amenity_count, amenity_score, amenity_tier, has_pool, has_gym, has_lift, has_security,
    has_power_backup, has_clubhouse
FROM described_homes
WHERE row_set = 'stored'
