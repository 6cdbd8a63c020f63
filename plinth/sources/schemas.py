"""Declared schemas of the input tables."""

_LISTING_FIELDS = """
    property_id string, city string, property_type string, price double, area double,
    bhk int, bathroom int, balcony int, floor string, floor_pos int, total_floors int,
    age string, furnish string, locality string, sector string, amenities string,
    nearbylocations string, parking int, facing string, rating double, lat double, lng double,
    is_near_coaching int, rera_approved int, source string, scraped_at string
"""

# Maps each of the 26 columns of a typed listing to its data type.
LISTING_TYPES = dict(field.split() for field in _LISTING_FIELDS.split(","))
LISTING_COLUMNS = tuple(LISTING_TYPES)

SCHEMAS = {
    "raw_listings": f"row_id bigint, folder_city string, snapshot_date date, {_LISTING_FIELDS}",
    "result_pages": "page_id bigint, city string, page_num int, fetched_at timestamp, html string",
    "portal_records": """
        record_id bigint, city string, fetched_at timestamp, page_num int, pos int, body string
    """,
    "map_points": """
        point_id bigint, element_type string, lat double, lon double,
        center struct<lat: double, lon: double>,
        tags struct<amenity: string, shop: string, leisure: string, station: string,
                    railway: string, name: string, name_en: string>
    """,
    "price_requests": """
        request_id bigint, received_at timestamp, city string, property_type string,
        area_sqft double, bhk int, bathroom int, balcony int, floor_pos int, total_floors int,
        age string, furnish string, amenity_score double, avg_rating double, parking int,
        locality string, has_metro_nearby int, has_hospital_nearby int, has_school_nearby int,
        has_mall_nearby int, has_market_nearby int, has_park_nearby int, has_police_nearby int,
        has_pool int, has_gym int, has_lift int, has_security int, has_power_backup int,
        dist_hospital_km double, dist_school_km double, dist_metro_km double,
        dist_market_km double, dist_park_km double, want_drivers boolean
    """,
    "search_requests": """
        request_id bigint, received_at timestamp, city string, budget_cr double, bhk int,
        property_type string, area_min double, area_max double, amenity_score double, top_n int
    """,
    "prediction_log": """
        log_id bigint, served_at timestamp, model_version string, city string,
        property_type string, latency_ms double
    """,
    "holdout_scores": """
        score_id bigint, run_id bigint, fold int, city string, area double, log_price double,
        pred_ridge double, pred_a double, pred_b double, pred_c double
    """,
    "city_rules": """
        city string, static_tier int, band double,
        clean_min_rate double, check_min_rate double, max_rate double,
        lat_min double, lat_max double, lng_min double, lng_max double
    """,
    "amenity_rules": "flag string, weight double, keywords array<string>",
}
