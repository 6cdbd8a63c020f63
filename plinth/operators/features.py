"""Build the feature table: 51 numeric features per cleaned listing, plus its ID, target and labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from plinth.domain import (
    BUDGET,
    DISTANCE_FEATURES,
    FEATURES,
    LUXURY,
    MIDDLE,
    TARGET,
    UNKNOWN_DISTANCE,
)
from plinth.functions import homes
from plinth.functions.numbers import clip, is_string_column, column_as_number
from plinth.functions.sql import Sql, derive_columns, flag, lit, project, translate
from plinth.operators.encoding import SMOOTHING, TargetEncodings, with_locality_key
from plinth.operators.quantiles import medians, global_quantiles
from plinth.session import run_concurrently
from plinth.sources.rules import AmenityRule

TIER_NUMBERS = {LUXURY: 3.0, MIDDLE: 2.0, BUDGET: 1.0}
PRICE_TIER = translate("city_tier", TIER_NUMBERS, TIER_NUMBERS[MIDDLE])

ROOM_COUNTS = ("bhk", "bathroom", "balcony", "parking")
MAX_ROOM_COUNT = 10

ID_COLUMNS = ("row_id", "property_id")
LABEL_COLUMNS = (TARGET, "price", "city", "property_type", "city_tier")


def valid_rating(listings: DataFrame) -> Sql:
    """Build an expression for `rating` on a five-point scale. Missing or out-of-range values become null."""
    if "rating" not in listings.columns:
        return "4D"
    if is_string_column(listings, "rating"):
        return homes.parse_rating("rating")
    return homes.normalize_rating("double(rating)")


def with_condition_features(listings: DataFrame) -> DataFrame:
    """Add `age_bucket`, `furnish_score` and `avg_rating`, imputing missing ratings with the median."""
    rating = valid_rating(listings)
    return derive_columns(
        listings,
        **homes.condition_features(rating, medians(listings, rating=rating)["rating"]),
    )


def with_filled_rating(listings: DataFrame) -> DataFrame:
    """Add a median-imputed `avg_rating` and an `imputed` flag for rows where it was missing."""
    rated_df = derive_columns(listings, avg_rating=valid_rating(listings))
    return fill_with_medians(
        derive_columns(rated_df, imputed="avg_rating IS NULL"), ["avg_rating"]
    ).drop("n_imputed")


def fill_room_counts(listings: DataFrame) -> DataFrame:
    """Clip room counts to [0, 10] and cast them to double. Missing counts become 0 rather than a typical value."""
    counts = {
        name: f"double({clip(column_as_number(listings, name), 0, MAX_ROOM_COUNT)})"
        for name in ROOM_COUNTS
    }
    return derive_columns(listings, **counts)


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with each column's exact median and count the imputed values per row in `n_imputed`."""
    numeric_exprs = {name: f"double({column_as_number(df, name)})" for name in columns}
    column_medians = medians(df, **numeric_exprs)
    return derive_columns(
        df,
        n_imputed=" + ".join(
            flag(f"{value} IS NULL") for value in numeric_exprs.values()
        ),
        **{
            name: f"coalesce({value}, {lit(column_medians[name])})"
            for name, value in numeric_exprs.items()
        },
    )


@dataclass(frozen=True)
class FeaturizerConfig:
    """The rules and fitted statistics needed to compute a listing's features."""

    amenity_rules: Sequence[AmenityRule]
    encodings: TargetEncodings
    usual_rating: float | None
    has_gaps: bool
    """Whether any listing is missing its area. Area-derived features are the only ones with no default."""

    @classmethod
    def fit(
        cls,
        cleaned_df: DataFrame,
        amenity_rules: Sequence[AmenityRule],
        smoothing: float = SMOOTHING,
    ) -> Self:
        """Fit the target encodings and median rating, reading only a few narrow columns."""
        # The flag's maximum (quantile 1.0) detects missing areas in the same pass that computes the median.
        is_area_missing = flag(f"{homes.room_ratio_features()['log_area']} IS NULL")
        encodings, stats = run_concurrently(
            cleaned_df.sparkSession,
            lambda: TargetEncodings.fit(with_locality_key(cleaned_df), smoothing),
            lambda: global_quantiles(
                cleaned_df,
                {
                    "rating": (valid_rating(cleaned_df), 0.5),
                    "gaps": (is_area_missing, 1.0),
                },
            ),
        )
        return cls(amenity_rules, encodings, stats["rating"], bool(stats["gaps"]))

    def apply(self, cleaned_df: DataFrame, tier: Sql = PRICE_TIER) -> DataFrame:
        """Build the feature table as a projection over a single scan joined to the encodings.

        Distances missing from the input default to -1.
        """
        distances = dict.fromkeys(DISTANCE_FEATURES.values(), lit(UNKNOWN_DISTANCE))
        for name in distances.keys() & cleaned_df.columns:
            distances[name] = (
                f"coalesce({column_as_number(cleaned_df, name)}, {lit(UNKNOWN_DISTANCE)})"
            )
        enriched_df = derive_columns(
            fill_room_counts(self.encodings.apply(with_locality_key(cleaned_df))),
            city_tier_num=tier,
            **homes.layout(),
            **homes.condition_features(valid_rating(cleaned_df), self.usual_rating),
            **homes.amenities(self.amenity_rules),
            **homes.nearby_flags(cleaned_df.columns),
            **distances,
        )
        derived_exprs = homes.nearby_score() | homes.INTERACTION_FEATURES
        features_df = project(
            enriched_df,
            *(name for name in ID_COLUMNS if name in cleaned_df.columns),
            **{name: f"double({derived_exprs.get(name, name)})" for name in FEATURES},
            **{name: name for name in (*LABEL_COLUMNS, "locality_key")},
        )
        return (
            fill_with_medians(features_df, FEATURES).drop("n_imputed")
            if self.has_gaps
            else features_df
        )
