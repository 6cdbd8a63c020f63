-- Each test is null for the rows that it does not judge.
-- uses: listings
WITH tests AS (
    SELECT city, snapshot_date, unnest([
        {check_name: 'price_range', least: 0.8, ok: price BETWEEN 0.05 AND 100},
        {check_name: 'area_range', least: 0.8, ok: area BETWEEN 100 AND 50000},
        {check_name: 'bhk_range', least: 0.95, ok: bhk BETWEEN 0 AND 10},
        {check_name: 'price_per_sqft', least: 0.7, ok: if(area > 0,
            price * 1e7 / area BETWEEN coalesce(check_min_rate, 500) AND coalesce(max_rate, 150000), NULL)},
        {check_name: 'plot_bhk_zero', least: 0.9, ok: if(property_type = 'plot', bhk IS NOT DISTINCT FROM 0, NULL)}
    ], recursive := true)
    FROM listings LEFT JOIN city_rules USING (city)
)
SELECT city, snapshot_date, check_name, avg(ok::INTEGER) AS observed,
    CASE WHEN sum(ok::INTEGER) >= least * count(ok) THEN 'PASS'
         WHEN count(ok) = 0 AND check_name != 'bhk_range' THEN 'CRITICAL' ELSE 'WARNING' END AS status
FROM tests
GROUP BY city, snapshot_date, check_name, least
HAVING count(ok) >= CASE check_name WHEN 'price_per_sqft' THEN 5 WHEN 'plot_bhk_zero' THEN 1 ELSE 0 END
