"""Per-property feature expressions shared by training, scoring and recommendation.

Feature builders return a mapping of column name to expression for `derive_columns`.
"""

from collections.abc import Collection, Mapping, Sequence

from plinth.domain import PROPERTY_TYPES
from plinth.functions.numbers import (
    clip,
    extract_first_number,
    is_finite,
    plain_number,
    within,
)
from plinth.functions.sql import (
    Sql,
    case_when,
    flag,
    lit,
    concat_matching_names,
    translate,
)
from plinth.functions.text import contains_any, normalize_text
from plinth.sources.rules import AmenityRule

HIGH_FLOOR_THRESHOLD = 0.75
MAX_BATHS_PER_BED = 4.0
MAX_AREA_PER_BED = 5000.0

# Ordinal encoding of age labels, from newest to oldest. Other labels default to the 1-5 years bucket.
AGE_BUCKETS = {
    "under construction": 0,
    "land": 0,
    "0-1 years": 1,
    "0-1": 1,
    "5-10 years": 3,
    "5-10": 3,
    "more than 5 years": 3,
    "10+ years": 4,
    "10+": 4,
}
DEFAULT_AGE_BUCKET = 2

# Amenities that get their own feature column.
KEY_AMENITIES = (
    "has_pool",
    "has_gym",
    "has_lift",
    "has_security",
    "has_power_backup",
    "has_clubhouse",
)

# Exclusive upper bound on the amenity score for each tier.
AMENITY_TIERS = {"basic": 2, "standard": 5, "premium": 8}

# Maps each nearby place type to its (score weight, keywords).
NEARBY_PLACES = {
    "metro": (3.0, ("metro", "subway", "tube")),
    "hospital": (2.0, ("hospital", "clinic", "medical")),
    "school": (1.5, ("school", "college", "university")),
    "mall": (0.0, ("mall", "market", "shopping")),
    "market": (1.0, ("market", "mall", "shopping", "bazaar")),
    "park": (1.0, ("park", "garden", "ground")),
    "police": (0.5, ("police", "thana")),
}
NEARBY_FLAGS = {place_type: f"has_{place_type}_nearby" for place_type in NEARBY_PLACES}
WELL_SERVED_THRESHOLD = 5

# These flags may be precomputed from map data, which is more reliable than the listing text.
_PRECOMPUTED_PLACE_TYPES = ("market", "park", "police")

# Interaction terms that let a linear model or shallow tree learn location-specific pricing.
INTERACTION_FEATURES = {
    "area_x_city_encoded": "area * city_encoded",
    "area_x_city_tier": "area * city_tier_num",
    "area_x_locality": "area * locality_encoded",
    "amenity_x_city": "amenity_score * city_tier_num",
    "bhk_x_city": "bhk * city_encoded",
}


def property_type_flags() -> dict[str, Sql]:
    return {
        f"is_{property_type}": flag(f"property_type = {lit(property_type)}")
        for property_type in PROPERTY_TYPES
    }


def room_ratio_features() -> dict[str, Sql]:
    beds = clip("bhk", 1, 10)
    baths = clip("bathroom", 1, 10)
    has_area = f"area >= 0 AND {is_finite('area')}"
    return {
        "bath_per_bed": f"least({baths} / {beds}, {lit(MAX_BATHS_PER_BED)})",
        "area_per_bhk": f"if({has_area}, least(area / {beds}, {lit(MAX_AREA_PER_BED)}), NULL)",
        "log_area": f"if({has_area}, log1p(area), NULL)",
    }


def floor_position_features() -> dict[str, Sql]:
    floor_ratio = f"least({clip('floor_pos', 0, 60)} / {clip('coalesce(total_floors, 5)', 1, 60)}, 1D)"
    return {
        "relative_floor": floor_ratio,
        "is_high_floor": flag(f"{floor_ratio} >= {lit(HIGH_FLOOR_THRESHOLD)}"),
    }


def layout() -> dict[str, Sql]:
    return property_type_flags() | room_ratio_features() | floor_position_features()


def age_bucket(buckets: Mapping[str, int] = AGE_BUCKETS) -> Sql:
    return translate(normalize_text("age"), buckets, DEFAULT_AGE_BUCKET)


def condition_features(rating: Sql, default_rating: float | None) -> dict[str, Sql]:
    """Encode age, furnishing and rating as ordinal features."""
    is_furnished = "contains(furnish_, 'furnished') AND NOT contains(furnish_, 'un')"
    return {
        "furnish_": "lower(furnish)",
        "age_bucket": age_bucket(),
        "furnish_score": case_when(
            [("contains(furnish_, 'semi')", "0.5D"), (is_furnished, "1D")], "0D"
        ),
        "avg_rating": f"coalesce({rating}, {lit(default_rating)})",
    }


def normalize_rating(number: Sql) -> Sql:
    """Normalize a rating to a 0-5 scale. Values above 5 are assumed to be out of 50."""
    return f"if({within(number, 0, 50)}, {_rescale_rating(number)}, NULL)"


def parse_rating(text: Sql) -> Sql:
    """Parse and rescale a rating like `normalize_rating`. Free text such as '4.5 out of 5' uses its first number."""
    number = plain_number(text)
    return f"if({number} IS NULL, {_rescale_rating(extract_first_number(text))}, {normalize_rating(number)})"


def amenities(rules: Sequence[AmenityRule]) -> dict[str, Sql]:
    """Match the amenity text against the rules. Keywords match as substrings, so 'park' matches 'parking'."""
    match_columns = {rule.flag: f"amenity_{index}_" for index, rule in enumerate(rules)}
    # Sum the weights as integers scaled by 1e9 to avoid floating-point error before rounding.
    scaled_sum = " + ".join(
        f"if({match_columns[rule.flag]}, {round(rule.weight * 1e9)}L, 0L)"
        for rule in rules
    )
    tier_branches = (
        (f"amenity_score < {limit}", lit(tier)) for tier, limit in AMENITY_TIERS.items()
    )
    return {
        "amenities_": "coalesce(lower(amenities), '')",
        **{
            match_columns[rule.flag]: _has_amenity_keyword(rule.keywords)
            for rule in rules
        },
        "flags": concat_matching_names(match_columns),
        "amenity_count": " + ".join(map(flag, match_columns.values())),
        "amenity_score": f"rint(({scaled_sum}) / 1e7) / 100",
        "amenity_tier": case_when(
            [("amenity_score = 0", "'none'"), *tier_branches], "'luxury'"
        ),
        **{name: flag(match_columns.get(name, "false")) for name in KEY_AMENITIES},
    }


def nearby_flags(columns: Collection[str]) -> dict[str, Sql]:
    """Derive nearby flags from the landmark text. Market, park and police flags in `columns` take precedence."""
    flags = {"landmarks_": "coalesce(lower(nearbylocations), '')"}
    for place_type, (_, keywords) in NEARBY_PLACES.items():
        name = NEARBY_FLAGS[place_type]
        is_precomputed = place_type in _PRECOMPUTED_PLACE_TYPES and name in columns
        flags[name] = flag(
            f"try_cast({name} AS DOUBLE) != 0"
            if is_precomputed
            else contains_any("landmarks_", keywords)
        )
    return flags


def nearby_score() -> dict[str, Sql]:
    """Compute the weighted sum of the nearby flags and whether it meets the well-served threshold."""
    score = " + ".join(
        f"{lit(weight)} * {NEARBY_FLAGS[place_type]}"
        for place_type, (weight, _) in NEARBY_PLACES.items()
    )
    return {
        "nearby_score": score,
        "is_well_served": flag(f"{score} >= {WELL_SERVED_THRESHOLD}"),
    }


def _has_amenity_keyword(keywords: Sequence[str]) -> Sql:
    return (
        "amenities IS NOT NULL"
        if "" in keywords
        else contains_any("amenities_", keywords)
    )


def _rescale_rating(number: Sql) -> Sql:
    return f"if({number} > 5, {number} / 10, {number})"
