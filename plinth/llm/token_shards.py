"""A tokenized corpus stored as one wavelet matrix per shard.

The corpus is a single sequence of token ids: documents sorted by `doc_id`, each terminated by `end_id`. A shard
holds consecutive whole documents and is stored as a Zstandard-compressed Parquet file with one SHARD_SCHEMA row.
Shards are written through Spark's writer so that task retries do not produce duplicates.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.sql import project, aggregate_by
from plinth.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    find_row_indices,
    split_batches,
)
from plinth.llm.frames import READABLE_TEXT
from plinth.llm.tokens import Encoder, load_encoder
from plinth.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 2**22

# A shard is located by its partition id (`part`) and its token offset within that partition (`ids_before`).
SHARD_SCHEMA = (
    "part bigint, ids_before bigint, n_tokens bigint, alphabet array<bigint>, planes array<binary>,"
    " doc_ids array<bigint>, doc_lengths array<bigint>"
)

_OCCURRENCES_PER_BATCH = 2**16


class _Shard(NamedTuple):
    start: int
    matrix: WaveletMatrix
    doc_ids: pa.Array
    doc_bounds: np.ndarray

    def located(self, positions: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        doc_indices = find_row_indices(self.doc_bounds, positions)
        return pa.record_batch(
            {
                "position": self.start + positions,
                "token_id": tokens.astype(np.int64),
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": positions - self.doc_bounds[doc_indices],
            }
        )


class TokenShards:
    """A directory of token shards. Each query runs as a Spark job whose tasks process one shard at a time."""

    _LOCATED = "position bigint, token_id bigint, doc_id bigint, offset bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(SHARD_SCHEMA).parquet(path)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        end_id: int,
        tokenizer: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenShards":
        """Tokenize documents into a new directory, starting a new shard once the current one reaches `shard_tokens`.

        Null or empty text encodes to just `end_id`, and documents are never split across shards. Rows are not
        deduplicated: ties on `doc_id` are ordered by text, and null ids sort last. Empty input produces no shards.
        """
        encoder = load_encoder(docs.sparkSession, tokenizer)
        doc_id_order = F.col("doc_id").asc_nulls_last()
        sorted_df = (
            project(docs, doc_id="bigint(doc_id)", text="coalesce(text, '')")
            .repartitionByRange(doc_id_order, F.substring("text", 1, 32))
            .sortWithinPartitions(doc_id_order, "text")
        )
        shards_df = project(sorted_df, "doc_id", text=READABLE_TEXT).mapInArrow(
            lambda batches: _build_shards(batches, encoder, end_id, shard_tokens),
            SHARD_SCHEMA,
        )
        shards_df.write.options(compression="zstd", maxRecordsPerFile=1).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return one row per document: doc_id, start (corpus token offset), n_tokens, ids_crc32 and optionally ids.

        `ids` are little-endian unsigned 32-bit integers, and `ids_crc32` is the checksum of those bytes.
        """

        def decode_documents(shard: _Shard) -> Iterator[pa.RecordBatch]:
            ids = shard.matrix.tokens()
            offsets = shard.doc_bounds
            columns = {
                "doc_id": shard.doc_ids,
                "start": shard.start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": to_binary_array(ids, offsets)} if with_ids else {})
            )

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
            ", ids binary" if with_ids else ""
        )
        return self._map_shards(decode_documents, schema)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return position, token_id, doc_id and offset within the document for each in-range corpus position."""
        unique_positions = np.unique(np.asarray(positions, np.int64))

        def lookup_tokens(shard: _Shard) -> Iterator[pa.RecordBatch]:
            start, stop = np.searchsorted(
                unique_positions, [shard.start, shard.start + shard.matrix.length]
            )
            local_positions = unique_positions[start:stop] - shard.start
            yield shard.located(local_positions, shard.matrix.access(local_positions))

        return self._map_shards(lookup_tokens, self._LOCATED)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the given tokens, returning token_id and occurrences. An empty corpus returns no rows."""
        unique_ids = np.unique(np.asarray(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[pa.RecordBatch]:
            counts = np.array(
                [shard.matrix.count(token) for token in unique_ids], np.int64
            )
            yield pa.record_batch({"token_id": unique_ids, "occurrences": counts})

        shard_counts_df = self._map_shards(
            count_tokens, "token_id bigint, occurrences bigint"
        )
        return aggregate_by(
            shard_counts_df, ["token_id"], occurrences="sum(occurrences)"
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every occurrence of a token, with the same schema as `tokens_at`."""

        def find_occurrences(shard: _Shard) -> Iterator[pa.RecordBatch]:
            count = shard.matrix.count(token_id)
            for start in range(0, count, _OCCURRENCES_PER_BATCH):
                ordinals = np.arange(start, min(start + _OCCURRENCES_PER_BATCH, count))
                yield shard.located(
                    shard.matrix.select(token_id, ordinals),
                    np.full(len(ordinals), token_id),
                )

        return self._map_shards(find_occurrences, self._LOCATED)

    @cached_property
    def _part_starts(self) -> dict[int, int]:
        sizes = sorted(
            aggregate_by(self._rows, ["part"], ids="sum(n_tokens)").collect()
        )
        return dict(
            zip(
                (row.part for row in sizes),
                lengths_to_offsets([row.ids for row in sizes]).tolist(),
            )
        )

    def _map_shards(
        self, func: Callable[[_Shard], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        partition_offsets = self._part_starts

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                start = (
                    partition_offsets[row["part"].as_py()] + row["ids_before"].as_py()
                )
                matrix = WaveletMatrix(
                    row["n_tokens"].as_py(),
                    row["alphabet"].values,
                    row["planes"].as_py(),
                )
                doc_offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
                yield from func(
                    _Shard(start, matrix, row["doc_ids"].values, doc_offsets)
                )

        return self._rows.mapInArrow(process_partition, schema)


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    doc_lengths = []
    token_chunks = []
    n_buffered = 0
    n_written = 0
    for batch in split_batches(batches):
        tokens, offsets = encoder.encode(batch["text"], end_id)
        start = 0
        while start < len(batch):
            stop = int(
                np.clip(
                    np.searchsorted(
                        offsets, offsets[start] + shard_tokens - n_buffered
                    ),
                    start + 1,
                    len(batch),
                )
            )
            doc_ids.append(batch["doc_id"].take(np.arange(start, stop)))
            doc_lengths.append(np.diff(offsets[start : stop + 1]))
            token_chunks.append(tokens[offsets[start] : offsets[stop]])
            start = stop
            n_buffered = n_buffered + len(token_chunks[-1])
            if n_buffered >= shard_tokens:
                yield _shard_row(n_written, doc_ids, doc_lengths, token_chunks)
                doc_ids, doc_lengths, token_chunks, n_buffered, n_written = (
                    [],
                    [],
                    [],
                    0,
                    n_written + n_buffered,
                )
    if n_buffered:
        yield _shard_row(n_written, doc_ids, doc_lengths, token_chunks)


def _shard_row(
    token_offset: int,
    doc_ids: list[pa.Array],
    doc_lengths: list[np.ndarray],
    token_chunks: list[np.ndarray],
) -> pa.RecordBatch:
    def to_single_row_list(values: np.ndarray | pa.Array) -> pa.Array:
        return to_list_array(values, np.array([0, len(values)]))

    matrix = WaveletMatrix.of(np.concatenate(token_chunks))
    return pa.record_batch(
        {
            "part": [TaskContext.get().partitionId()],
            "ids_before": [token_offset],
            "n_tokens": [matrix.length],
            "alphabet": to_single_row_list(matrix.alphabet.astype(np.int64)),
            "planes": [[plane.packed for plane in matrix.planes]],
            "doc_ids": to_single_row_list(pa.concat_arrays(doc_ids)),
            "doc_lengths": to_single_row_list(np.concatenate(doc_lengths)),
        }
    )
