"""Sample weights and stratified fold assignment for cross-validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from plinth.domain import BUDGET, NUM_FOLDS, LUXURY, MIDDLE, SEED, TARGET
from plinth.functions.sql import (
    derive_columns,
    flag,
    lit,
    project,
    aggregate_by,
    translate,
)
from plinth.operators.ordering import number_rows

# Expensive homes are rarer and harder to price, so they get a higher weight. Unlisted tiers default to 1.
TIER_WEIGHTS = {LUXURY: 2.5, MIDDLE: 1.5, BUDGET: 0.8}

PRICE_BINS = 4
STRATUM_COLUMNS = ("city", "property_type", "price_bin")


def with_weights(
    tiered_df: DataFrame, tier_weights: Mapping[str, float] = TIER_WEIGHTS
) -> DataFrame:
    """Add a `weight` column: the tier weight, normalized to a mean of 1 over the whole table."""
    base_weight = translate(
        "city_tier", {tier: float(weight) for tier, weight in tier_weights.items()}, 1.0
    )
    # Compute the mean from counts rather than a running sum, so that it does not depend on row order.
    counts = sorted(
        aggregate_by(
            derive_columns(tiered_df, base=base_weight), ["base"], n="count(*)"
        ).collect()
    )
    mean_weight = (
        sum(weight * n for weight, n in counts) / sum(n for _, n in counts)
        if counts
        else 1.0
    )
    return derive_columns(tiered_df, weight=f"{base_weight} / {lit(mean_weight)}")


def assign_stratified_folds(
    listings: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return each row_id with its stratum columns and a zero-based `fold`.

    Rows are sorted by stratum, then by a seeded hash, and assigned to folds round-robin. Fold sizes
    therefore differ by at most one, both per stratum and overall, and the assignment does not depend on
    the table's physical layout. The sort is range-partitioned, so a large stratum spans many tasks.
    """
    low, high = aggregate_by(
        listings, [], low=f"min({TARGET})", high=f"max({TARGET})"
    ).first()
    if low == high:
        price_bin = lit(PRICE_BINS // 2)
    else:
        bin_edges = (low + i * (high - low) / PRICE_BINS for i in range(1, PRICE_BINS))
        price_bin = " + ".join(
            ["1", *(flag(f"{TARGET} > {lit(edge)}") for edge in bin_edges)]
        )
    keys_df = project(
        listings,
        "row_id",
        "city",
        "property_type",
        price_bin=price_bin,
        draw=f"xxhash64(row_id, {seed}L)",
    )
    numbered_df = number_rows(
        keys_df, [*STRATUM_COLUMNS, "draw", "row_id"], into="place"
    )
    return project(
        numbered_df, "row_id", *STRATUM_COLUMNS, fold=f"int(place % {num_folds})"
    )
