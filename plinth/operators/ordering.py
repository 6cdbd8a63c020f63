"""Ordered deduplication and global row numbering, without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from plinth.functions.sql import (
    Sql,
    array,
    derive_columns,
    ident,
    project,
    aggregate_by,
)
from plinth.sources.scratch import stash

# monotonically_increasing_id stores a row's offset within its partition in this many low-order bits.
_PARTITION_OFFSET_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Sql], /, **totals: Sql
) -> DataFrame:
    """Return the first row per key by `order_by`, with optional aggregates over all the key's rows.

    This uses an aggregation rather than a window: each task partially aggregates its rows before the
    shuffle, so a heavily skewed key costs no more than any other.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in totals
    ]
    first_row = f"min_by(struct({', '.join(map(ident, value_columns))}), struct({', '.join(order_by)}))"
    grouped_df = aggregate_by(df, keys, first_row=first_row, **totals)
    return grouped_df.selectExpr(*map(ident, keys), "first_row.*", *map(ident, totals))


def number_rows(df: DataFrame, order_by: Sequence[str], into: str) -> DataFrame:
    """Add a zero-based global row number, ordered by `order_by`, which must uniquely identify each row.

    The rows are range-partitioned and numbered within each partition. Adding the sizes of the
    preceding partitions then gives the global row number.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = stash(
        derive_columns(
            sorted_df,
            range_no="spark_partition_id()",
            range_place=f"monotonically_increasing_id() % {2**_PARTITION_OFFSET_BITS}",
        )
    )
    partition_sizes = dict(
        aggregate_by(indexed_df, ["range_no"], size="count(*)").collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    row_number = f"{array(f'{offset}L' for offset in offsets)}[range_no] + range_place"
    return project(indexed_df, *df.columns, **{into: row_number})
