-- Each placed map point, once per kind of facility that it is.
WITH placed AS (
    SELECT element_type, point_id, tags,
        coalesce(nullif(finite(lat), 0), nullif(finite(center.lat), 0)) AS lat,
        coalesce(nullif(finite(lon), 0), nullif(finite(center.lon), 0)) AS lon,
        unnest([
            if(regexp_matches(tags.amenity, 'hospital|clinic|doctors'), 'hospital', NULL),
            if(regexp_matches(tags.amenity, 'school|college|university'), 'school', NULL),
            if(tags.amenity = 'police', 'police', NULL),
            if(regexp_matches(tags.shop, 'market|mall|convenience'), 'market', NULL),
            if(regexp_matches(tags.leisure, 'park|garden|playground|recreation_ground'), 'park', NULL),
            if(regexp_matches(tags.station, 'subway|metro') AND tags.railway = 'station', 'metro', NULL)
        ]) AS kind
    FROM map_points
)
SELECT kind, element_type, point_id, lat, lon,
    coalesce(nullif(tags.name, ''), nullif(tags.name_en, ''), upper(kind[1]) || kind[2:]) AS name
FROM placed
WHERE kind NOTNULL AND lat NOTNULL AND lon NOTNULL
