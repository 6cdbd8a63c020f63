"""DataFrame utilities shared by the corpus operators."""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.sql import Sql, ident
from plinth.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    chunk_by_bytes,
)
from plinth.sources.files import Folder
from plinth.sources.scratch import stash, temporary_folder

type Store = Callable[[DataFrame], DataFrame]

# Identifies a document even when ids are null or duplicated. Only rows with the same id and text share a key.
DOCUMENT_KEY = "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))"

# Input for kernels that decode the text: null becomes an empty string, and invalid UTF-8 bytes become U+FFFD.
READABLE_TEXT = "make_valid_utf8(coalesce(text, ''))"

TEXT_BYTE_LENGTH = "bigint(coalesce(octet_length(text), 0))"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Partial sums are split into chunks of this many values, and each chunk is reduced by a separate task.
_CHUNK_VALUES = 2**17

# Above this many shuffle partitions, there are enough tasks that their partial sums are reduced in two stages.
_SMALL_PARTITION_COUNT = 64


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stash(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary folder for the duration of the `with` block."""
    with temporary_folder(spark) as folder:
        counter = itertools.count()
        yield lambda df: materialize(df, folder / str(next(counter)))


def unique_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"working_{suffix}") not in existing_names
    )


def join_lookup(
    docs: DataFrame, key: Sql, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join on `key` <=> the first column of `lookup_df`. Return the result and the added struct column's name."""
    struct_col = unique_column_name(docs)
    join_condition = F.expr(f"{key} <=> {struct_col}.{ident(lookup_df.columns[0])}")
    return (
        docs.join(
            lookup_df.select(F.struct("*").alias(struct_col)), join_condition, "left"
        ),
        struct_col,
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow, corpus-sized table, to avoid broadcasting it or sorting the texts."""
    return df.hint("shuffle_hash")


def expand_struct(docs: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    struct_col = unique_column_name(docs)
    with_struct = docs.withColumn(struct_col, record)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def map_text(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column computed by applying `kernel` to slices of the `text` column in an Arrow UDF."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in chunk_by_bytes(texts, slice_bytes)]
        )

    # Catalyst inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(
        F.expr(READABLE_TEXT)
    )


def sum_batches(
    df: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Sum `term(batch)` over all batches. Each task emits one partial sum, and only the total reaches the driver."""
    shape, dtype = zero.shape, zero.dtype
    bounds = np.append(np.arange(0, zero.size, _CHUNK_VALUES), zero.size)
    schema = "chunk bigint, total binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += term(batch)
        if total.any():
            yield pa.record_batch(
                {
                    "chunk": np.arange(len(bounds) - 1),
                    "total": to_binary_array(total.ravel(), bounds),
                }
            )

    def sum_chunk(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            flatten_bytes(batch["total"])[0].view(dtype).reshape(len(batch), -1).sum(0)
            for batch in batches
        )
        yield pa.record_batch(
            {"chunk": [key[0].as_py()], "total": [total.astype(dtype).tobytes()]}
        )

    partial_sums = df.mapInArrow(sum_partition, schema)
    if (
        num_partitions := int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ) > _SMALL_PARTITION_COUNT:
        salted = partial_sums.withColumn(
            "share", F.spark_partition_id() % math.isqrt(num_partitions)
        )
        partial_sums = salted.groupBy("chunk", "share").applyInArrow(sum_chunk, schema)
    chunks = partial_sums.groupBy("chunk").applyInArrow(sum_chunk, schema).toArrow()
    if not chunks.num_rows:
        return zero
    result = np.empty(zero.size, dtype)
    for chunk, total in zip(chunks["chunk"].to_pylist(), chunks["total"]):
        result[bounds[chunk] : bounds[chunk + 1]] = np.frombuffer(
            total.as_buffer(), dtype
        )
    return result.reshape(shape)


def bisect_left_expr(sorted_array: Sql, value: Sql) -> Sql:
    """Return SQL that counts the elements of an ascending array that are less than `value`, using binary search."""
    bits = f"sequence(int(log2(size({sorted_array}) + 1)), 0, -1)"
    probe = "below + shiftleft(1, bit)"
    return f"aggregate({bits}, 0, (below, bit) -> if(get({sorted_array}, {probe} - 1) < {value}, {probe}, below))"
