"""Target encoding: encode each location as the smoothed mean log price of its listings.

Smoothing shrinks locations with few listings toward the global mean (the prior). Sums use decimal
arithmetic, so encodings are bit-identical regardless of row order and model training is reproducible.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from plinth.domain import NUM_FOLDS, VALID_PRICE_RANGE, TARGET
from plinth.functions.numbers import within
from plinth.functions.sql import (
    Sql,
    array,
    derive_columns,
    lit,
    project,
    aggregate_by,
    explode_rows,
)
from plinth.functions.text import WHITESPACE_PATTERN, normalize_text, regex_replace
from plinth.sources.scratch import (
    broadcast_if_small,
    cached,
    materialize_for_join,
    stash,
)

SMOOTHING = 10.0

# The locality, falling back to the housing project (`sector`), with case and whitespace normalized.
LOCALITY_KEY = regex_replace(
    normalize_text("coalesce(locality, sector, concat('unknown_', city))"),
    f"{WHITESPACE_PATTERN}+",
    "_",
)

# Encoded feature -> category column.
LOCATION_COLUMNS = {"city": "city", "locality": "locality_key"}

# A locality is common if it has at least 1 in N listings, which caps the number of common localities at N.
COMMON_ONE_IN = 50_000

# Sentinel feature with one category covering all rows, so the prior is computed in the same pass.
_GLOBAL_KEY = ""


def with_plausible_target(listings: DataFrame) -> DataFrame:
    """Filter to listings within the valid price range and add the target column."""
    return derive_columns(
        listings.filter(within("price", *VALID_PRICE_RANGE)), **{TARGET: "log1p(price)"}
    )


def with_locality_key(listings: DataFrame) -> DataFrame:
    return derive_columns(listings, locality_key=LOCALITY_KEY)


@dataclass(frozen=True)
class LocationLookup:
    """A lookup table keyed by feature and category, whose joins handle large tables and skewed keys.

    A small table is broadcast in full. The number of localities grows with the data, so for a large table
    only cities and common localities are broadcast, and rare localities use a shuffle join.
    """

    common: DataFrame
    rare: DataFrame | None

    @classmethod
    def of(cls, lookup_df: DataFrame) -> Self:
        """Build a lookup from a table with a listing count `n` per category. Its size is measured regardless of source."""
        with cached(lookup_df):
            if (broadcast_df := broadcast_if_small(lookup_df)) is not None:
                return cls(broadcast_df, None)
            listing_count = (
                aggregate_by(
                    lookup_df.filter("feature = 'locality'"),
                    [],
                    n="coalesce(sum(n), 0)",
                )
                .first()
                .n
            )
            is_rare = (
                f"feature = 'locality' AND n < {lit(listing_count / COMMON_ONE_IN)}"
            )
            return cls(
                materialize_for_join(lookup_df.filter(f"NOT ({is_rare})")),
                lookup_df.filter(is_rare),
            )

    def join(
        self, df: DataFrame, feature: str, column: str, value: Sql, into: str
    ) -> DataFrame:
        """Left join on the category in `column` and add `value` as column `into`. Unmatched rows get null."""
        common_df = self.common.filter(f"feature = {lit(feature)}")
        joined_df = df.join(
            project(common_df, **{column: "category", into: value}), column, "left"
        )
        if self.rare is None or feature != "locality":
            return joined_df
        # Salt the join key of already matched rows so that a hot locality does not skew the shuffle.
        salted_df = derive_columns(
            joined_df,
            probe=f"if({into} IS NULL, {column}, string(spark_partition_id()))",
        )
        rare_joined_df = salted_df.join(
            project(self.rare, probe="category", rare_value=value), "probe", "left"
        )
        return derive_columns(
            rare_joined_df, **{into: f"coalesce({into}, rare_value)"}
        ).drop("probe", "rare_value")


@dataclass(frozen=True)
class TargetEncodings:
    """Fitted encodings. `table` has the columns feature, category, n, encoded and prior."""

    table: DataFrame

    @classmethod
    def fit(cls, keyed_df: DataFrame, smoothing: float = SMOOTHING) -> Self:
        """Fit on rows that have `city`, `locality_key` and the target."""
        totals_df = stash(_aggregate_target_totals(keyed_df, []))
        global_row = totals_df.filter(f"feature = {lit(_GLOBAL_KEY)}").first()
        prior = lit(global_row.total / global_row.n) if global_row else "double(NULL)"
        locations_df = totals_df.filter(f"feature != {lit(_GLOBAL_KEY)}")
        encoded = _smoothed_mean("total", "n", prior, smoothing)
        return cls(
            project(
                locations_df, "feature", "category", "n", encoded=encoded, prior=prior
            )
        )

    @cached_property
    def prior(self) -> float | None:
        row = self._lookup.common.first()
        return row.prior if row else None

    def apply(
        self, df: DataFrame, places: Mapping[str, str] = LOCATION_COLUMNS
    ) -> DataFrame:
        """Add `<feature>_encoded` and `<feature>_seen` for each feature in `places`. Unseen categories get the prior."""
        joined_df, columns = df, {}
        for feature, column in places.items():
            joined_df = self._lookup.join(
                joined_df, feature, column, "encoded", into=f"{feature}_found"
            )
            columns[f"{feature}_encoded"] = (
                f"coalesce({feature}_found, {lit(self.prior)})"
            )
            columns[f"{feature}_seen"] = f"{feature}_found IS NOT NULL"
        return project(joined_df, *df.columns, **columns)

    @cached_property
    def _lookup(self) -> LocationLookup:
        return LocationLookup.of(self.table)


@dataclass(frozen=True)
class OutOfFoldEncoder:
    """Target encoder that excludes held-out folds to prevent target leakage.

    Counts and sums are stored per fold and joined to the rows once. Excluding folds is then a column
    expression, so the same join serves every split of a nested cross-validation.
    """

    lookup: LocationLookup
    folds: int
    smoothing: float

    @classmethod
    def fit(
        cls, keyed_df: DataFrame, folds: int = NUM_FOLDS, smoothing: float = SMOOTHING
    ) -> Self:
        """Fit on rows that have `city`, `locality_key`, the target and a zero-based `fold`."""

        def sum_by_fold(column: str) -> Sql:
            return array(
                f"sum(if(fold = {fold}, {column}, 0))" for fold in range(folds)
            )

        agg_exprs = {
            "counts": sum_by_fold("n"),
            "totals": sum_by_fold("total"),
            "n": "sum(n)",
        }
        fold_stats_df = stash(
            aggregate_by(
                _aggregate_target_totals(keyed_df, ["fold"]),
                ["feature", "category"],
                **agg_exprs,
            )
        )
        return cls(LocationLookup.of(fold_stats_df), folds, smoothing)

    def attach(self, keyed_df: DataFrame) -> DataFrame:
        """Add a `<feature>_folds` column per location feature, with the per-fold counts and sums used by `encodings`."""
        for feature, column in LOCATION_COLUMNS.items():
            keyed_df = self.lookup.join(
                keyed_df,
                feature,
                column,
                "struct(counts, totals)",
                into=f"{feature}_folds",
            )
        return keyed_df

    def encodings(self, left_out: Sequence[Sql] = ("fold",)) -> dict[str, Sql]:
        """Build the `<feature>_encoded` expressions, excluding the `left_out` folds. Null if all other folds are empty."""

        def sum_out_of_fold(fold_exprs: Sequence[Sql]) -> Sql:
            terms = (
                f"if({fold} IN ({', '.join(left_out)}), 0, {term})"
                for fold, term in enumerate(fold_exprs)
            )
            return f"({' + '.join(terms)})"

        def sum_feature_stat(feature: str, stat: str) -> Sql:
            return f"coalesce({sum_out_of_fold([f'{feature}_folds.{stat}[{fold}]' for fold in range(self.folds)])}, 0)"

        totals, counts = ([*map(lit, values)] for values in self._overall)
        prior = f"try_divide({sum_out_of_fold(totals)}, {sum_out_of_fold(counts)})"
        return {
            f"{feature}_encoded": _smoothed_mean(
                sum_feature_stat(feature, "totals"),
                sum_feature_stat(feature, "counts"),
                prior,
                self.smoothing,
            )
            for feature in LOCATION_COLUMNS
        }

    def apply(self, keyed_df: DataFrame) -> DataFrame:
        """Add encodings that exclude each row's own fold."""
        return project(self.attach(keyed_df), *keyed_df.columns, **self.encodings())

    @cached_property
    def _overall(self) -> tuple[list[float], list[float]]:
        row = self.lookup.common.filter(f"feature = {lit(_GLOBAL_KEY)}").first()
        return (row.totals, [float(n) for n in row.counts]) if row else ([0.0], [0.0])


def _aggregate_target_totals(
    keyed_df: DataFrame, extra_keys: Sequence[str]
) -> DataFrame:
    """Compute the row count `n` and target sum `total` per feature and category in a single scan."""
    decimal_df = derive_columns(
        keyed_df.filter(f"{TARGET} IS NOT NULL"),
        exact_target=f"cast({TARGET} AS DECIMAL(18, 15))",
    )
    categories = {**LOCATION_COLUMNS, _GLOBAL_KEY: "''"}
    rows = (
        {"feature": lit(feature), "category": category}
        for feature, category in categories.items()
    )
    unpivoted_df = explode_rows(decimal_df, ["exact_target", *extra_keys], rows).filter(
        "category IS NOT NULL"
    )
    return aggregate_by(
        unpivoted_df,
        ["feature", "category", *extra_keys],
        n="count(*)",
        total="double(sum(exact_target))",
    )


def _smoothed_mean(total: Sql, n: Sql, prior: Sql, smoothing: float) -> Sql:
    weight = lit(float(smoothing))
    return (
        f"coalesce(try_divide({total} + {weight} * {prior}, {n} + {weight}), {prior})"
    )
