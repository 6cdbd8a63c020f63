-- uses: listing_profile, category_counts, null_profile
SELECT report, (SELECT max(snapshot_date) FROM raw_listings) AS run_date, entry, n
FROM (
    SELECT 'listing_profile' AS report, city AS entry, n_rows AS n FROM listing_profile
    UNION ALL SELECT 'category_counts', dimension || '=' || category, n FROM category_counts
    UNION ALL SELECT 'null_profile', column_name, "nulls" FROM null_profile
)
