"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

Each document has a hash address, and a bucket contains all addresses with a common prefix. Starting from the
empty prefix, a bucket is split on its next bit only while it exceeds the size limit. Shard assignment therefore
depends on the key rather than row order, and adding documents splits some shards without affecting the others.

Splits are computed from byte counts per prefix, several bits per pass. The text is shuffled only once, on write.
"""

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.errors import SettingsError
from plinth.functions.sql import (
    Sql,
    derive_columns,
    ident,
    lit,
    project,
    struct,
    aggregate_by,
)
from plinth.llm.frames import (
    TEXT_BYTE_LENGTH,
    join_lookup,
    materialize,
    expand_struct,
    working_tables,
)
from plinth.sources.files import Folder
from plinth.sources.scratch import materialize_for_join

MAX_SHARD_BYTES = 16 * 2**20

# An address is the key hash followed by the text hash, so even rows that share a key can be split across shards.
KEY_BITS = 40
ADDRESS_BITS = 62

# Number of additional prefix bits each later pass examines for buckets that still exceed the limit.
_BITS_PER_PASS = 8

_MAX_WRITE_TASKS = 2**16

SHARD_COLUMNS = ("shard", "local_depth", "hash_prefix", "shard_bytes", "oversized")


@dataclass(frozen=True)
class ShardDirectory:
    """Multi-level extendible hashing directory, holding the shard metadata and the global depth of each level."""

    key: str
    shards: DataFrame
    depths: tuple[int, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
    ) -> "ShardDirectory":
        """Build the directory by splitting buckets until no shard exceeds `max_bytes` of UTF-8 text.

        Null text counts as 0 bytes, and null is a valid key. A single text, or a group of rows with the same key
        and text, cannot be split. If it exceeds the limit, it gets its own shard, flagged as `oversized`.
        An empty corpus has no shards.
        """
        if max_bytes < 1:
            raise SettingsError("max_bytes must be positive")
        with working_tables(docs.sparkSession) as store:
            sizes_df = store(
                project(docs, address=_hash_address(key), bytes=TEXT_BYTE_LENGTH)
            )
            total_bytes = (
                aggregate_by(sizes_df, [], bytes="coalesce(sum(bytes), 0)")
                .first()
                .bytes
            )
            leaf_bucket_dfs = []
            depths = [
                -1,
                min((total_bytes // max_bytes).bit_length() + 2, ADDRESS_BITS),
            ]
            while True:
                buckets = store(
                    _compute_bucket_splits(
                        sizes_df, depths[-2] + 1, depths[-1], max_bytes
                    )
                )
                leaf_bucket_dfs.append(buckets.filter("parent_splits AND NOT splits"))
                pending_prefixes = buckets.filter(
                    f"splits AND local_depth = {depths[-1]}"
                ).select("hash_prefix")
                if pending_prefixes.isEmpty():
                    break
                join_condition = F.expr(
                    f"{_address_prefix('address', depths[-1])} = hash_prefix"
                )
                sizes_df = store(
                    sizes_df.join(
                        materialize_for_join(pending_prefixes),
                        join_condition,
                        "left_semi",
                    )
                )
                depths.append(min(depths[-1] + _BITS_PER_PASS, ADDRESS_BITS))
            shards = derive_columns(
                functools.reduce(DataFrame.unionByName, leaf_bucket_dfs),
                shard="shiftleft(1L, local_depth) | hash_prefix",
                oversized=f"shard_bytes > {max_bytes}",
            )
            return cls(
                key,
                materialize(shards.select(*SHARD_COLUMNS, "documents")),
                tuple(depths[1:]),
            )

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add each row's `shard`, and the shard's `local_depth`, `hash_prefix`, `shard_bytes` and `oversized`."""
        lookup_cols = []
        for prev_depth, depth in zip((-1, *self.depths), self.depths):
            unused_bits = f"{depth} - local_depth"
            slots_expr = f"sequence(shiftleft(hash_prefix, {unused_bits}), shiftleft(hash_prefix + 1, {unused_bits}) - 1)"
            level_shards = self.shards.filter(
                f"local_depth BETWEEN {prev_depth + 1} AND {depth}"
            )
            directory = materialize_for_join(
                level_shards.selectExpr(
                    f"explode({slots_expr}) AS slot", *SHARD_COLUMNS
                )
            )
            docs, lookup_col = join_lookup(
                docs, _address_prefix(_hash_address(self.key), depth), directory
            )
            lookup_cols.append(lookup_col)
        shard_exprs = {
            name: f"coalesce({', '.join(f'{lookup_col}.{name}' for lookup_col in lookup_cols)})"
            for name in SHARD_COLUMNS
        }
        return expand_struct(docs, F.expr(struct(**shard_exprs))).drop(*lookup_cols)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard, then the shard directory, to a new folder. Return the rows read back."""
    folder = Folder(docs.sparkSession, path)
    directory = ShardDirectory.fit(docs, max_bytes, key)
    assigned_df = directory.assign(docs)
    # Give each task an equal range of the address space, so all tasks write roughly the same number of bytes.
    num_partitions = min(max(directory.shards.count(), 1), _MAX_WRITE_TASKS)
    partitioned_df = assigned_df.repartitionById(
        num_partitions,
        F.expr(f"int(hash_prefix / pow(2, local_depth) * {num_partitions})"),
    )
    partitioned_df.write.partitionBy("shard").parquet((folder / "shards").path)
    directory.shards.write.parquet((folder / "directory").path)
    return docs.sparkSession.read.schema(assigned_df.schema).parquet(
        (folder / "shards").path
    )


def find_documents(
    spark: SparkSession, path: str, value: int | str | None, key: str = "doc_id"
) -> DataFrame | None:
    """Look up rows by key, reading only the shards that could contain it. Return None if there are no such shards."""
    folder = Folder(spark, path)
    known_bits = f"least(local_depth, {KEY_BITS})"
    shard_filter = f"shiftright(hash_prefix, local_depth - {known_bits}) = {_address_prefix(_key_hash_bits(lit(value)), known_bits)}"
    shards = (
        spark.read.parquet((folder / "directory").path)
        .filter(shard_filter)
        .select("shard")
        .collect()
    )
    if not shards:
        return None
    paths = [(folder / "shards" / f"shard={row.shard}").path for row in shards]
    candidates_df = spark.read.option("basePath", (folder / "shards").path).parquet(
        *paths
    )
    return candidates_df.filter(f"{ident(key)} <=> {lit(value)}")


def _compute_bucket_splits(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return every non-empty bucket in the depth range, with flags for whether it and its parent must be split."""
    deepest_buckets = aggregate_by(
        derive_columns(sizes_df, cell=_address_prefix("address", max_depth)),
        ["cell"],
        shard_bytes="sum(bytes)",
        documents="count(*)",
        lowest="min(address)",
        highest="max(address)",
    )
    exploded_df = derive_columns(
        deepest_buckets, local_depth=f"explode(sequence({min_depth}, {max_depth}))"
    )
    buckets = aggregate_by(
        derive_columns(
            exploded_df, hash_prefix=_address_prefix("lowest", "local_depth")
        ),
        ["local_depth", "hash_prefix"],
        shard_bytes="sum(shard_bytes)",
        documents="sum(documents)",
        lowest="min(lowest)",
        highest="max(highest)",
    )
    parent_window = "OVER (PARTITION BY local_depth, shiftright(hash_prefix, 1))"
    return derive_columns(
        buckets,
        splits=f"shard_bytes > {max_bytes} AND lowest < highest",
        parent_splits=(
            f"local_depth = 0 OR (sum(shard_bytes) {parent_window} > {max_bytes}"
            f" AND min(lowest) {parent_window} < max(highest) {parent_window})"
        ),
    )


def _key_hash_bits(value: Sql) -> Sql:
    return f"shiftleft(shiftrightunsigned(xxhash64(string({value})), {64 - KEY_BITS}), {ADDRESS_BITS - KEY_BITS})"


def _hash_address(key: str) -> Sql:
    return f"({_key_hash_bits(ident(key))} | shiftrightunsigned(xxhash64(text), {64 - ADDRESS_BITS + KEY_BITS}))"


def _address_prefix(address: Sql, depth: Sql | int) -> Sql:
    return f"shiftright({address}, {ADDRESS_BITS} - {depth})"
