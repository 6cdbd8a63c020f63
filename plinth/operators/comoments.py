"""Single-pass pairwise correlations, using the rows where both columns of a pair have a value.

Each task accumulates a few square matrices, where entry (i, j) holds a statistic of column i over the
rows that also have column j. Sums are mean-centered and partial results are merged with the formulas of
Chan, Golub and LeVeque (1979), which is numerically stable for large values with a small variance.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from plinth.functions.numbers import is_positive
from plinth.functions.sql import derive_columns, ident, project, aggregate_by

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNIVARIATE_STATS = ("mean", "squares", "low", "high")
_STAT_COLUMNS = (
    "n",
    "products",
    *(f"{name}_{side}" for side in "ab" for name in _UNIVARIATE_STATS),
)
_SCHEMA = ", ".join(
    ["a bigint", "b bigint", *(f"{name} double" for name in _STAT_COLUMNS)]
)


class CoMoments(NamedTuple):
    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> Self:
        """Compute co-moments, grouping columns by missing-value mask so complete data needs one matrix product."""
        moments = cls(
            *(
                np.full((len(columns),) * 2, initial, float)
                for initial in (0, 0, 0, 0, np.inf, -np.inf)
            )
        )
        is_finite = np.isfinite(columns)
        columns_by_mask = defaultdict(list)
        for column_index, mask in enumerate(is_finite):
            columns_by_mask[mask.tobytes()].append(column_index)
        for left, right in combinations_with_replacement(columns_by_mask.values(), 2):
            if not (joint_mask := is_finite[left[0]] & is_finite[right[0]]).any():
                continue
            deviations = []
            for group, other_group in ((left, right), (right, left)):
                values = columns[group].compress(joint_mask, axis=1)
                block = np.ix_(group, other_group)
                moments.n[block] = values.shape[1]
                moments.mean[block] = mean = values.mean(axis=1, keepdims=True)
                moments.low[block], moments.high[block] = (
                    values.min(axis=1)[:, None],
                    values.max(axis=1)[:, None],
                )
                deviations.append(values - mean)
                moments.squares[block] = (deviations[-1] ** 2).sum(
                    axis=1, keepdims=True
                )
            products = deviations[0] @ deviations[1].T
            (
                moments.products[np.ix_(left, right)],
                moments.products[np.ix_(right, left)],
            ) = (products, products.T)
        return moments

    def merged(self, other: Self) -> Self:
        weight = other.n / np.maximum(self.n + other.n, 1)
        delta = other.mean - self.mean
        return CoMoments(
            self.n + other.n,
            self.products + other.products + self.n * weight * delta * delta.T,
            self.mean + weight * delta,
            self.squares + other.squares + self.n * weight * delta * delta,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each pair of column indices `a` < `b`, over the rows where both are finite.

    `r` is null if either column is constant on those rows or its sum of squares overflows. Empty input returns no rows.
    """
    numeric_df = project(
        df,
        **{
            f"column_{index}": f"double({ident(name)})"
            for index, name in enumerate(columns)
        },
    )
    global_mean_template = "try_divide(sum(n * mean_{0}) OVER (PARTITION BY a, b), sum(n) OVER (PARTITION BY a, b))"
    mean_deltas = {
        f"shift_{side}": f"mean_{side} - {global_mean_template.format(side)}"
        for side in "ab"
    }
    merged_df = aggregate_by(
        derive_columns(
            numeric_df.mapInArrow(_compute_partition_comoments, _SCHEMA), **mean_deltas
        ),
        ["a", "b"],
        varies="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
        products="sum(products + n * shift_a * shift_b)",
        scale=" * ".join(
            f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))"
            for side in "ab"
        ),
    )
    r = f"if(varies AND {is_positive('scale')}, greatest(-1D, least(1D, products / scale)), NULL)"
    return project(merged_df, "a", "b", r=r)


def _compute_partition_comoments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore", invalid="ignore"):
        partials = (
            CoMoments.of(np.stack([column.to_numpy(False) for column in batch.columns]))
            for batch in batches
        )
        if (first := next(partials, None)) is None:
            return
        moments = reduce(CoMoments.merged, partials, first)
    a, b = np.triu_indices(len(moments.n), 1)
    indices_by_side = {"a": (a, b), "b": (b, a)}
    univariate_stats = {
        f"{name}_{side}": getattr(moments, name)[indices]
        for side, indices in indices_by_side.items()
        for name in _UNIVARIATE_STATS
    }
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": moments.n[a, b],
            "products": moments.products[a, b],
            **univariate_stats,
        }
    )
