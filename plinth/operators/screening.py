"""Feature screening before training: missing values, constant features, target leakage and collinearity.

Features are unpivoted into (feature, value) rows and aggregated per feature. This takes a single scan,
keeps the generated code small regardless of the number of features, and shuffles one row per
feature and task.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from plinth.domain import TARGET
from plinth.functions.numbers import finite, is_positive
from plinth.functions.sql import (
    Sql,
    array,
    derive_columns,
    ident,
    lit,
    project,
    aggregate_by,
)
from plinth.operators.comoments import pairwise_correlations
from plinth.sources.scratch import create_small_table

# A feature this strongly correlated with the target was almost certainly derived from it.
LEAKAGE_THRESHOLD = 0.99

TOP_FEATURES = 15

# Pearson correlation of x and y. Null if either is constant (where Spark's built-in `corr` raises an
# error) or if the squared terms overflow.
_PEARSON = f"""
    if(min(x) < max(x) AND min(y) < max(y) AND {is_positive("stddev_pop(x) * stddev_pop(y)")},
       greatest(-1D, least(1D, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))),
       NULL)
"""


def describe_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Profile each feature: position, finite and invalid counts, mean, standard deviation, range and `is_constant`."""
    stats = aggregate_by(
        _unpivot_features(df, features),
        ["place"],
        n="count(x)",
        n_invalid="count_if(x IS NULL)",
        mean="avg(x)",
        std="stddev_samp(x)",
        min="min(x)",
        max="max(x)",
    )
    is_constant = "coalesce(n >= 2 AND min = max, false)"
    return project(
        _join_feature_names(stats, features),
        "feature",
        position="place + 1",
        n="coalesce(n, 0)",
        n_invalid="coalesce(n_invalid, 0)",
        mean="mean",
        std=f"if({is_constant}, 0D, std)",
        min="min",
        max="max",
        is_constant=is_constant,
    )


def validate_features(
    df: DataFrame, features: Sequence[str], feature_stats: DataFrame | None = None
) -> DataFrame:
    """Return each feature's `fault`: 'absent', 'not_numeric', 'invalid_values' (null or non-finite), or null.

    Pass the result of `describe_features` as `feature_stats` to avoid a scan.
    """
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    unusable_features = (name for name in features if name not in numeric_columns)
    schema_errors = [
        (name, "not_numeric" if name in df.columns else "absent")
        for name in unusable_features
    ]
    if feature_stats is None:
        feature_stats = describe_features(
            df, [name for name in features if name in numeric_columns]
        )
    value_checks = project(
        feature_stats, "feature", fault="if(n_invalid > 0, 'invalid_values', NULL)"
    )
    return create_small_table(
        df.sparkSession, schema_errors, "feature string, fault string"
    ).unionByName(value_checks)


def correlate_with_target(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's correlation `r` with the target, its `rank` by absolute correlation, and a `leakage` flag."""
    pairs = _unpivot_features(
        derive_columns(df, y=finite(TARGET)), features, "y"
    ).filter("x IS NOT NULL AND y IS NOT NULL")
    return project(
        _join_feature_names(aggregate_by(pairs, ["place"], r=_PEARSON), features),
        "feature",
        "r",
        rank="row_number() OVER (ORDER BY bround(abs(r), 9) DESC NULLS LAST, feature)",
        leakage=f"coalesce(abs(r) >= {lit(LEAKAGE_THRESHOLD)}, false)",
    )


def top_correlated_features(
    correlations: DataFrame, top_n: int = TOP_FEATURES
) -> list[str]:
    """Return the top-ranked features from `correlate_with_target`, excluding those with a null correlation."""
    top_rows = correlations.filter(f"rank <= {top_n} AND r IS NOT NULL").collect()
    return [row.feature for row in sorted(top_rows, key=lambda row: row.rank)]


def correlate_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise feature correlations. `feature_a` is the one listed first in `features`."""
    pairs = [
        (a, b, features[a], features[b])
        for a, b in combinations(range(len(features)), 2)
    ]
    pairs_df = create_small_table(
        df.sparkSession, pairs, "a bigint, b bigint, feature_a string, feature_b string"
    )
    if not pairs:
        return project(pairs_df, "feature_a", "feature_b", r="double(NULL)")
    return pairs_df.join(pairwise_correlations(df, features), ["a", "b"], "left").drop(
        "a", "b"
    )


def _feature_array(features: Sequence[str]) -> Sql:
    return f"cast({array(map(ident, features))} AS ARRAY<DOUBLE>)"


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the feature index `place` and value `x` (null if non-finite)."""
    return derive_columns(
        df.selectExpr(
            *passthrough_columns,
            f"posexplode({_feature_array(features)}) AS (place, x)",
        ),
        x=finite("x"),
    )


def _join_feature_names(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_names = create_small_table(
        stats.sparkSession, enumerate(features), "place int, feature string"
    )
    return feature_names.join(stats, "place", "left")
