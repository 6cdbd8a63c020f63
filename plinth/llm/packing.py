"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing.
Nearly full bins are closed. The rest become single items and are repacked with those of neighbouring groups
at the next level of a merge tree, until no two of them fit together.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plinth.errors import SettingsError
from plinth.functions.sql import derive_columns, project, aggregate_by
from plinth.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_batches,
)
from plinth.llm.frames import (
    READABLE_TEXT,
    Store,
    materialize,
    hint_shuffle_hash,
    working_tables,
)
from plinth.llm.tokens import Encoder, load_encoder

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and merge tree parameters for packing."""

    capacity: int = 2048
    # A bin is closed once it has at most this many free token slots.
    slack: int = 1
    # Approximate number of items a task packs at once, and number of groups whose open bins merge into one parent.
    group_items: int = 50_000
    fan_in: int = 16

    def __post_init__(self):
        if (
            self.capacity < 1
            or self.slack < 0
            or not 2 <= self.fan_in <= self.group_items
        ):
            raise SettingsError(
                "packing needs capacity >= 1, slack >= 0 and 2 <= fan_in <= group_items"
            )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tokenizer: str | None = None,
    packing: PackingConfig = PackingConfig(),
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize the texts, append `end_id` to each, and assign every piece a position in a sequence.

    Only documents longer than a sequence are split: the first piece holds the remainder and the rest are
    full length. A null or empty text yields one piece containing only `end_id`. Every row is packed, including
    duplicates and regardless of `doc_id`. Pieces of equal length are placed in read order. Empty input produces
    empty output.

    Returns one row per piece: doc_id, piece (zero-based), start (token offset in the document), length,
    ids_crc32, ids (little-endian uint32, only if `with_ids`), sequence_id, and offset in that sequence.
    """
    encoder = load_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            pieces = _split_into_pieces(batch, encoder, end_id, packing.capacity)
            yield pieces if with_ids else pieces.drop_columns("ids")

    texts = project(docs, doc_id="bigint(doc_id)", text=READABLE_TEXT)
    pieces = texts.mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA + (", ids binary" if with_ids else "")
    )
    # Materialize so the generated ids stay stable if a retried task reads its rows in a different order.
    pieces = materialize(derive_columns(pieces, item="monotonically_increasing_id()"))
    num_groups = max(math.ceil(pieces.count() / packing.group_items), 1)
    items = project(
        pieces, "item", "length", group=f"pmod(xxhash64(item), {num_groups})"
    )
    with working_tables(docs.sparkSession) as store:
        assignments = materialize(_assign_bins(items, num_groups, packing, store))
    return (
        pieces.join(hint_shuffle_hash(assignments), "item")
        .drop("item")
        .withColumnRenamed("bin", "sequence_id")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces and their token ids into one row per sequence: sequence_id, length, doc_ids, offsets and ids."""
    sequences = aggregate_by(
        pieces,
        ["sequence_id"],
        length="sum(length)",
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    concatenated_ids = "aggregate(parts.ids, X'', (head, part) -> concat(head, part))"
    return project(
        sequences,
        "sequence_id",
        "length",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
        ids=concatenated_ids,
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, into the fullest bin that can hold it.

    Returns each item's bin, identified by the index of the bin's first item, and its offset in that bin.
    """
    bins, offsets = [], []
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some bin has exactly r free slots.
    free_space_mask = 0
    for item, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, doc_offsets = encoder.encode(batch["text"], end_id)
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_index = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_index = concat_ranges(0, piece_counts)
    stops = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    lengths = np.minimum(stops, capacity)
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:stop])
                for start, stop in zip(
                    piece_offsets[:-1].tolist(), piece_offsets[1:].tolist()
                )
            ],
            "ids": to_binary_array(ids, piece_offsets),
        }
    )


def _assign_bins(
    items: DataFrame,
    num_groups: int,
    packing: PackingConfig,
    store: Store,
    level: int = 0,
) -> DataFrame:
    """Recursively pack grouped items and return the final (item, bin, offset). A bin's id is its first item.

    An underfull bin is closed only if it cannot be merged with even the emptiest bin. Every merge involves a bin
    that is at most half full, and best fit leaves at most one such bin per group. These move to the parent group.
    Fuller bins are repartitioned at each level across enough groups to keep every group small.
    """
    schema = "item bigint, bin bigint, offset bigint, group bigint, open_fill bigint"
    packed = items.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, packing), schema
    )
    if num_groups == 1:
        return packed.select("item", "bin", "offset")
    packed = store(packed)
    min_fill = (
        aggregate_by(packed, [], fill="min(open_fill)").first().fill or packing.capacity
    )
    open_bins = packed.filter(f"open_fill <= {packing.capacity - min_fill}")
    if (num_open := open_bins.count()) < 2:
        return packed.select("item", "bin", "offset")

    num_parents = max(
        math.ceil(num_groups / packing.fan_in),
        math.ceil(num_open / packing.group_items),
    )
    parent_group = f"`group` DIV {packing.fan_in}"
    hashed_group = f"pmod(xxhash64(item, {level}), {num_parents})"
    next_group = (
        f"if(2 * open_fill <= {packing.capacity}, {parent_group}, {hashed_group})"
    )
    next_items = project(open_bins, "item", length="open_fill", group=next_group)
    merged_bins = _assign_bins(next_items, num_parents, packing, store, level + 1).toDF(
        "bin", "outer_bin", "shift"
    )
    joined = packed.join(hint_shuffle_hash(merged_bins), "bin", "left")
    return project(
        joined,
        "item",
        bin="coalesce(outer_bin, bin)",
        offset="offset + coalesce(shift, 0)",
    )


def _pack_group(items: pa.Table, packing: PackingConfig) -> pa.Table:
    """Pack one group. `open_fill` holds the bin's used length on the first item of each underfull bin."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bins, offsets = pack_best_fit(lengths.tolist(), packing.capacity)
    fill = np.bincount(bins, lengths, len(items)).astype(np.int64)
    is_closed = (fill == 0) | (fill >= packing.capacity - packing.slack)
    return pa.table(
        {
            "item": items["item"],
            "bin": items["item"].take(bins),
            "offset": offsets,
            "group": items["group"],
            "open_fill": pa.array(fill, mask=is_closed),
        }
    )
