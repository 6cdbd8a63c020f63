"""Listing recommendations for buyer search requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plinth.domain import FEATURES
from plinth.functions.sql import (
    Sql,
    array,
    derive_columns,
    ident,
    lit,
    project,
    aggregate_by,
)
from plinth.operators.encoding import TargetEncodings
from plinth.operators.requests import MAX_TOP_N, describe_wishes
from plinth.operators.similarity import ListingIndex
from plinth.sources.rules import CityRules

# Allowed price range, as multiples of the budget.
BUDGET_RANGE = (0.5, 1.5)
MIN_SIMILARITY = 0.01

# Request fields that determine which listings match and how they are ranked.
_PREFERENCES_STRUCT = (
    "struct(city, bhk, budget_cr, property_type, area_min, area_max, amenity_score)"
)

# Listing columns included in each recommendation.
_DETAIL_COLUMNS = (
    "price",
    "area",
    "bhk",
    "city",
    "property_type",
    "amenity_score",
    "nearby_score",
)

# Partition key: a search only matches listings with the same city and bedroom count.
_MARKET_KEY = "concat_ws(':', int(bhk), city)"


def index_listings(
    listings: DataFrame, features: Sequence[str] = FEATURES
) -> ListingIndex:
    """Build the similarity index used by `recommend` from the feature table."""
    output_columns = ("row_id", "property_id", *_DETAIL_COLUMNS)
    vectorized = derive_columns(
        listings, market=_MARKET_KEY, vector=_feature_vector(features), bhk="int(bhk)"
    )
    return ListingIndex.build(project(vectorized, *output_columns, "market", "vector"))


def get_requested_markets(valid_requests: DataFrame) -> list[str]:
    """Collect the distinct requested markets. The result is bounded by supported cities times allowed bedroom counts."""
    return [
        row.market
        for row in project(valid_requests, market=_MARKET_KEY).distinct().collect()
    ]


def recommend(
    valid_requests: DataFrame,
    index: ListingIndex,
    rules: CityRules,
    encodings: TargetEncodings,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the listings most similar to each request's preferences. `index` must be built from the same features.

    A listing must match the requested city and bedroom count, and fit the budget and any area limits.
    Buyers enter round numbers, so identical searches are common and are deduplicated before searching.
    """
    requests = project(valid_requests, "request_id", "top_n", wish=_PREFERENCES_STRUCT)
    unique_searches = aggregate_by(
        requests, ["wish"], search_id="min(request_id)", most_wanted="max(top_n)"
    )
    search_features = describe_wishes(
        unique_searches.selectExpr("*", "wish.*"),
        rules,
        encodings,
        features,
        unique_searches.columns,
    )

    def bound_or_default(name: str, default: float) -> Sql:
        return f"if(wish.{name} != 0, wish.{name}, {lit(default)})"

    searches = project(
        search_features,
        "search_id",
        market="concat_ws(':', wish.bhk, wish.city)",
        price_from=f"wish.budget_cr * {lit(BUDGET_RANGE[0])}",
        price_to=f"wish.budget_cr * {lit(BUDGET_RANGE[1])}",
        area_from=bound_or_default("area_min", float("-inf")),
        area_to=bound_or_default("area_max", float("inf")),
        top_n="most_wanted",
        vector=_feature_vector(features),
    )
    matches = index.search(searches, MAX_TOP_N, MIN_SIMILARITY).drop("top_n")

    enriched_matches = matches.join(
        index.listings.select("row_id", "property_id", *_DETAIL_COLUMNS), "row_id"
    )
    recommendations = (
        requests.join(unique_searches, "wish")
        .join(enriched_matches, "search_id")
        .filter("rank <= top_n")
    )
    return project(
        recommendations,
        "request_id",
        "rank",
        "row_id",
        "property_id",
        "similarity",
        *_DETAIL_COLUMNS,
    )


def _feature_vector(features: Sequence[str]) -> Sql:
    return array(f"coalesce(double({ident(name)}), 0D)" for name in features)
