"""Domain constants shared by all stages. Prices are in crore and areas in square feet."""

RUPEES_PER_CRORE = 1e7

# A price with no unit at or above this threshold is interpreted as rupees rather than crore.
MIN_RUPEE_AMOUNT = 100_000

SOURCE = "portal"

PROPERTY_TYPES = ("flat", "house", "independent_floor", "plot")

# Valid (min, max) area for each property type.
AREA_RANGES = {
    "flat": (200, 8_000),
    "house": (500, 20_000),
    "independent_floor": (300, 5_000),
    "plot": (50, 50_000),
}

# Prices outside this range are nearly always typos or unit errors.
VALID_PRICE_RANGE = (0.05, 100.0)

# Price tiers within a city, from most to least expensive.
LUXURY = "Tier-1"
MIDDLE = "Tier-2"
BUDGET = "Tier-3"
TIERS = (LUXURY, MIDDLE, BUDGET)

# Label of the grand-total row in reports.
TOTAL_LABEL = "ALL"

# Composite key of a listing: portal ids are unique only within a city.
LISTING_KEY = ("city", "property_id")

# Sort columns that order listings as they were crawled.
CRAWL_ORDER_COLUMNS = ("fetched_at", "page_num", "page_id", "pos")

# Model target: ln(1 + price).
TARGET = "log_price"

# Model features, in feature vector order.
FEATURES = tuple("""
    city_tier_num city_encoded area_x_city_encoded locality_encoded area_x_city_tier
    is_house is_flat is_independent_floor is_plot
    area log_area area_x_locality area_per_bhk bhk bathroom bath_per_bed
    floor_pos total_floors relative_floor is_high_floor
    amenity_score amenity_count avg_rating furnish_score amenity_x_city
    has_pool has_gym has_lift has_security has_power_backup has_clubhouse
    has_metro_nearby has_hospital_nearby has_school_nearby has_mall_nearby
    has_market_nearby has_park_nearby has_police_nearby nearby_score is_well_served
    dist_hospital_km dist_school_km dist_metro_km dist_market_km dist_park_km
    age_bucket balcony parking is_near_coaching rera_approved bhk_x_city
    """.split())

# Maps each facility type to its distance feature column.
DISTANCE_FEATURES = {
    facility_type: f"dist_{facility_type}_km"
    for facility_type in ("hospital", "school", "metro", "market", "park")
}
UNKNOWN_DISTANCE = -1.0

SEED = 42
NUM_FOLDS = 5
