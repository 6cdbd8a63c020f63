"""Quantiles per group, for groups of any size.

Spark's exact `percentile` collects all distinct values of a group in the memory of one task.
`exact_quantiles` uses histogram-based selection instead. One pass counts values per bucket, with map-side
aggregation, and a cumulative sum over a group's buckets finds the bucket containing each target rank.
Unless it has a single distinct value, only that bucket is refined, into 32,768 sub-buckets per pass. A task
processes a bounded number of buckets per group, never the group's raw values.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from plinth.functions.numbers import finite, is_finite
from plinth.functions.sql import (
    Sql,
    array,
    derive_columns,
    ident,
    lit,
    project,
    struct,
    aggregate_by,
)
from plinth.sources.scratch import estimate_size_bytes, materialize_for_join

# Output column -> (numeric expression, probability).
type Wanted = Mapping[str, tuple[Sql, float]]
type QuantileMethod = Callable[[DataFrame, Sequence[str], Wanted], DataFrame]

_NUM_BUCKETS = 2**15

# Buckets per factor of e in the first pass. Narrow buckets usually let a small table skip the second pass.
# A large table needs that pass anyway, and wide buckets keep its shuffle small.
_NARROW_CELLS, _WIDE_CELLS = 2**15, 2**7
SMALL_TABLE_BYTES = 256 * 2**20

_MAX_DENOMINATOR = 100_000

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_SKETCH_ACCURACY = 5_000


def exact_quantiles(
    frame: DataFrame, keys: Sequence[str], wanted: Wanted, times: Sql | None = None
) -> DataFrame:
    """Eagerly compute quantiles, linearly interpolated at position p(n - 1) and materialized for joining.

    Non-finite values are ignored. Returns one row per group with any finite value, containing the keys,
    the requested columns and `n_values`, the largest value count among the expressions. `times` is an
    optional positive integer frequency weight for each row.
    """
    measures = list(dict.fromkeys(value for value, _ in wanted.values()))
    values = _unpivot_measures(frame, keys, measures, times)
    targets = [(measures.index(value), p) for value, p in wanted.values()]
    resolved_ranks = _resolve_rank_values(
        values, _with_target_ranks(_build_initial_histogram(values), targets)
    )
    return project(
        resolved_ranks,
        **{key: f"grp.{ident(key)}" for key in keys},
        **{name: _interpolate(index) for index, name in enumerate(wanted)},
        n_values="array_max(ranks.total)",
    )


def value_at_rank(
    frame: DataFrame, keys: Sequence[str], value: Sql, rank: Sql
) -> DataFrame:
    """Return the rank-th smallest `value` per group. `rank` is an expression over the group's value count, `total`.

    Non-finite values are ignored and ties are counted separately. Groups where the rank is out of range are omitted.
    """
    values = _unpivot_measures(frame, keys, [value])
    buckets = derive_columns(
        _build_initial_histogram(values),
        slot="0",
        total="in_range",
        fraction="0D",
        rank=f"bigint({rank}) - 1",
    )
    return project(
        _resolve_rank_values(values, buckets),
        **{key: f"grp.{ident(key)}" for key in keys},
        value="ranks[0].low",
    )


def approx_quantiles(
    frame: DataFrame, keys: Sequence[str], wanted: Wanted
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass using mergeable sketches."""
    probabilities_by_value: dict[Sql, list[float]] = {}
    for value, p in wanted.values():
        probabilities_by_value.setdefault(value, []).append(p)

    def build_estimate_expr(value: Sql, p: float) -> Sql:
        probabilities = probabilities_by_value[value]
        return f"{approx_quantile(value, array(map(lit, probabilities)))}[{probabilities.index(p)}]"

    estimates = {
        name: build_estimate_expr(*quantile) for name, quantile in wanted.items()
    }
    counts = array(
        f"count({finite(f'double({value})')})" for value in probabilities_by_value
    )
    return materialize_for_join(
        aggregate_by(frame, keys, **estimates, n_values=f"array_max({counts})").filter(
            "n_values > 0"
        )
    )


def approx_quantile(value: Sql, probability: Sql) -> Sql:
    return f"percentile_approx({finite(f'double({value})')}, {probability}, {_SKETCH_ACCURACY})"


def global_quantiles(frame: DataFrame, wanted: Wanted) -> dict[str, float | None]:
    """Return exact quantiles over the whole DataFrame, with None for expressions that have no finite values."""
    row = exact_quantiles(frame, [], wanted).first()
    return {name: row[name] if row else None for name in wanted}


def medians(frame: DataFrame, /, **values: Sql) -> dict[str, float | None]:
    return global_quantiles(
        frame, {name: (value, 0.5) for name, value in values.items()}
    )


def _unpivot_measures(
    frame: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Sql],
    times: Sql | None = None,
) -> DataFrame:
    return frame.selectExpr(
        f"{struct(**{key: ident(key) for key in keys}) if keys else '0'} AS grp",
        f"posexplode({array(f'double({measure})' for measure in measures)}) AS (measure, value)",
        *([f"{times} AS times"] if times else []),
    ).filter(is_finite("value"))


def _resolve_rank_values(values: DataFrame, ranked_buckets: DataFrame) -> DataFrame:
    """Refine the initial histogram until each target rank resolves to a single value."""
    rank_bounds = materialize_for_join(_filter_target_buckets(ranked_buckets))
    while not rank_bounds.filter(
        "exists(ranks, rank -> rank.low < rank.high)"
    ).isEmpty():
        rank_bounds = materialize_for_join(_refine_histogram(values, rank_bounds))
    return rank_bounds


def _build_initial_histogram(values: DataFrame) -> DataFrame:
    """Count values in log-scale buckets, which requires no prior knowledge of their range."""
    resolution = (
        _NARROW_CELLS
        if estimate_size_bytes(values) <= SMALL_TABLE_BYTES
        else _WIDE_CELLS
    )
    return _aggregate_buckets(
        derive_columns(
            values, cell=f"floor(signum(value) * log1p(abs(value)) * {resolution})"
        ),
        ["measure"],
    )


def _with_target_ranks(
    buckets: DataFrame, targets: Sequence[tuple[int, float]]
) -> DataFrame:
    # Each quantile needs the values at the ranks just below and just above its position. Expressing p as
    # a ratio of integers prevents rounding errors when the position falls exactly on a rank.
    ratios = [
        (measure, Fraction(p).limit_denominator(_MAX_DENOMINATOR))
        for measure, p in targets
    ]
    slots = array(
        struct(
            slot=lit(2 * index + offset),
            of=lit(measure),
            part=lit(p.numerator),
            whole=lit(p.denominator),
        )
        for index, (measure, p) in enumerate(ratios)
        for offset in (0, 1)
    )
    return derive_columns(
        buckets.selectExpr("*", f"inline({slots})").filter("of = measure"),
        total="in_range",
        fraction="part * (in_range - 1) % whole / whole",
        rank="(part * (in_range - 1) + slot % 2 * (whole - 1)) DIV whole",
    )


def _refine_histogram(values: DataFrame, rank_bounds: DataFrame) -> DataFrame:
    """Split the bucket containing each target rank into equal-width sub-buckets."""
    ranks = rank_bounds.selectExpr("grp", "inline(ranks)")
    candidates = values.join(ranks, ["grp", "measure"]).filter(
        "value >= low AND value <= high"
    )
    bucketed = derive_columns(
        candidates, cell=f"floor(try_divide(value - low, high - low) * {_NUM_BUCKETS})"
    )
    return _filter_target_buckets(
        _aggregate_buckets(bucketed, ["measure", "slot", "total", "fraction", "rank"])
    )


def _aggregate_buckets(values: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute each bucket's count, min and max, the preceding cumulative count (`before`) and the series total (`in_range`)."""
    count_expr = "sum(times)" if "times" in values.columns else "count(*)"
    buckets = aggregate_by(
        values,
        ["grp", *series_keys, "cell"],
        n=count_expr,
        low="min(value)",
        high="max(value)",
    )
    window = f"PARTITION BY grp, {', '.join(series_keys)} ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return derive_columns(
        buckets.repartition("grp"),
        before=f"sum(n) OVER ({window} CURRENT ROW) - n",
        in_range=f"sum(n) OVER ({window} UNBOUNDED FOLLOWING)",
    )


def _filter_target_buckets(buckets: DataFrame) -> DataFrame:
    """Return one row per group with the current lower and upper value bounds for each target rank."""
    bounds_struct = struct(
        slot="slot",
        measure="measure",
        total="total",
        fraction="fraction",
        rank="if(rank = before + n - 1, 0, rank - before)",
        low="if(rank = before + n - 1, high, low)",
        high="if(rank = before, low, high)",
    )
    target_buckets = buckets.filter("rank >= before AND rank < before + n")
    return aggregate_by(target_buckets, ["grp"], ranks=f"collect_list({bounds_struct})")


def _interpolate(index: int) -> Sql:
    """Interpolate without a SQL lambda: Spark evaluates small tables during planning, and concurrent jobs would share its variable."""
    lower, upper = (
        f"get(ranks, int(array_position(ranks.slot, {2 * index + offset})) - 1)"
        for offset in (0, 1)
    )
    return f"{lower}.low + ({upper}.low - {lower}.low) * {lower}.fraction"
