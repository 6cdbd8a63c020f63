-- uses: listings
SELECT coalesce(l.city, 'ALL') AS city, count(*) AS n_rows, count(DISTINCT l.city) AS n_cities,
    min(price) AS price_min, median(price) AS price_median, max(price) AS price_max,
    min(area) AS area_min, median(area) AS area_median, max(area) AS area_max,
    avg(if(strip(amenities) != '', 1, 0)) AS amenity_share,
    avg(if(strip(nearbylocations) != '', 1, 0)) AS nearby_share,
    avg(if(lat != 0, 1, 0)) AS coords_share,
    avg(coalesce(rera_approved, 0)) AS rera_share
FROM listings l
GROUP BY ROLLUP (l.city)
