"""Exact substring deduplication: use suffix arrays to remove long strings that occur more than once in the corpus.

A corpus-wide suffix array would not fit in one task, so the data is partitioned without splitting any match.
A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest hash of its
shorter substrings. Equal windows have equal anchors. Consecutive windows that share an anchor form a *segment*.

1. Count the anchors. A segment whose anchor occurs only once cannot contain a duplicate and is filtered out.
2. Sort the remaining segments by anchor and split them into fixed-size blocks. In a block's suffix array,
   adjacent suffixes whose longest common prefix (LCP) covers a full window are duplicates.
3. Only a block's first and last anchors can continue into other blocks, and a hot anchor spans many. Match
   the distinct windows of these boundary anchors across blocks by 128-bit digest.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.errors import SettingsError
from plinth.functions.sql import let, project, struct, aggregate_by
from plinth.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
    find_row_indices,
    splitmix64,
    split_batches,
)
from plinth.llm.frames import (
    DOCUMENT_KEY,
    Store,
    join_lookup,
    materialize,
    hint_shuffle_hash,
    expand_struct,
    working_tables,
)
from plinth.llm.suffix_array import compute_lcp_array, build_suffix_array

MIN_BYTES = 200

# Total size in bytes of the segments indexed by one suffix array.
BLOCK_BYTES = 2**19

# Anchors are computed in batches small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15

# Cap the segment length, because periodic text keeps the same anchor indefinitely.
_WINDOWS_PER_SEGMENT = 1024

_DOCUMENT_KEY_FIELD = "document struct<doc_id: bigint, text_hash: bigint>"


class _Segments(NamedTuple):
    """Segments of a batch of texts. `echoes` is true if the anchor occurs more than once within its segment."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    echoes: np.ndarray


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones within a text and those in duplicate rows. Matches
    never cross document boundaries. Null text is treated as empty, long texts are not truncated, and empty
    input produces empty output. Every input row is returned with these additional columns:

    - removed_spans: the maximal removed spans, as (start, stop) byte offsets
    - kept_bytes: the remaining bytes
    - kept_text: the remaining bytes as a string, with partially removed characters replaced by U+FFFD
    """
    joined_df, lookup_col = join_lookup(
        docs,
        DOCUMENT_KEY,
        hint_shuffle_hash(find_repeated_spans(docs, min_bytes, block_bytes)),
    )
    gap_bounds = (
        "array_prepend(spans.stop, 0), array_append(spans.start, length(bytes))"
    )
    result_expr = let(
        struct(
            removed_spans="spans",
            kept_bytes="binary(kept)",
            kept_text="make_valid_utf8(kept)",
        ),
        spans=f"coalesce({lookup_col}.spans, array())",
        bytes="binary(coalesce(text, ''))",
        kept=f"array_join(zip_with({gap_bounds}, (start, stop) -> string(substring(bytes, start + 1, stop - start))), '')",
    )
    return expand_struct(joined_df, F.expr(result_expr)).drop(lookup_col)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (document, spans) with the sorted, maximal repeated spans of each document that has any."""
    if min_bytes < 2:
        raise SettingsError("min_bytes must be at least 2")
    texts = project(
        docs.filter(f"octet_length(text) >= {min_bytes}"), "text", document=DOCUMENT_KEY
    )
    with working_tables(docs.sparkSession) as store:
        segments = _find_candidate_segments(texts, min_bytes, store)
        sort_keys = ("anchor", F.xxhash64("segment"))
        sorted_segments = segments.repartitionByRange(
            *sort_keys, "document", "start"
        ).sortWithinPartitions(*sort_keys)

        def find_partition_repeats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, "segment", block_bytes):
                yield from _find_block_repeats(block, min_bytes)

        block_results = store(
            sorted_segments.mapInArrow(
                find_partition_repeats,
                f"{_DOCUMENT_KEY_FIELD}, start int, stop int, digest binary",
            )
        )
        boundary_windows = block_results.filter("digest IS NOT NULL")
        duplicate_digests = store(
            aggregate_by(boundary_windows, ["digest"], blocks="count(*)")
            .filter("blocks > 1")
            .select("digest")
        )
        spans = block_results.filter("digest IS NULL").unionByName(
            boundary_windows.join(duplicate_digests, "digest", "left_semi")
        )
        return materialize(_merge_spans(spans))


def _find_candidate_segments(
    texts: DataFrame, window_size: int, store: Store
) -> DataFrame:
    """Return (document, start, anchor, segment) for each segment whose anchor occurs more than once."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments = _split_into_segments(batch["text"], window_size)
            yield pa.record_batch(
                {"anchor": segments.anchor, "echoes": segments.echoes}
            )

    def extract_locations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments = _split_into_segments(batch["text"], window_size)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(segments.row),
                    "start": segments.start.astype(np.int32),
                    "length": (segments.windows + window_size - 1).astype(np.int32),
                    "anchor": segments.anchor,
                }
            )

    # Computing the anchors twice is cheaper than materializing them.
    all_anchors = texts.select("text").mapInArrow(
        extract_anchors, "anchor bigint, echoes boolean"
    )
    anchor_counts = aggregate_by(
        all_anchors, ["anchor"], occurrences="sum(if(echoes, 2, 1))"
    )
    duplicate_anchors = store(anchor_counts.filter("occurrences > 1").select("anchor"))
    candidates = texts.mapInArrow(
        extract_locations,
        f"{_DOCUMENT_KEY_FIELD}, start int, length int, anchor bigint",
    )
    candidates = candidates.join(duplicate_anchors, "anchor", "left_semi")
    candidates_by_doc = store(
        aggregate_by(
            candidates,
            ["document"],
            places="collect_set(struct(start, length, anchor))",
        )
    )
    segment_struct = struct(
        start="at.start",
        anchor="at.anchor",
        segment="substring(bytes, at.start + 1, at.length)",
    )
    segments_expr = let(
        f"transform(places, at -> {segment_struct})", bytes="binary(text)"
    )
    return texts.join(hint_shuffle_hash(candidates_by_doc), "document").selectExpr(
        "document", f"inline_outer({segments_expr})"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    With starts and stops sorted independently, there is a gap wherever a stop is less than the next start.
    """
    spans_by_doc = aggregate_by(
        spans, ["document"], spans="collect_set(struct(start, stop))"
    )
    merged_expr = let(
        f"zip_with(opening, closing, (start, stop) -> {struct(start='start', stop='stop')})",
        starts="sort_array(spans.start)",
        stops="sort_array(spans.stop)",
        opening="filter(starts, (start, at) -> coalesce(get(stops, at - 1) < start, true))",
        closing="filter(stops, (stop, at) -> coalesce(stop < get(starts, at + 1), true))",
    )
    return project(spans_by_doc, "document", spans=merged_expr)


def _split_into_segments(texts: pa.Array, window_size: int) -> _Segments:
    """Split texts into runs of windows that share an anchor. Each text must have at least `window_size` bytes."""
    data, offsets = flatten_bytes(texts)
    batch_starts = range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH)
    batch_results = [
        _compute_anchors(
            data[start : start + _WINDOWS_PER_BATCH + window_size - 1], window_size
        )
        for start in batch_starts
    ]
    anchors, is_anchor_at_end = map(np.concatenate, zip(*batch_results))

    row_window_stops = offsets[1:] - window_size + 1
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets[:-1]] = is_boundary[row_window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    segments_per_run = -(-np.diff(boundaries) // _WINDOWS_PER_SEGMENT)
    starts = np.repeat(
        boundaries[:-1], segments_per_run
    ) + _WINDOWS_PER_SEGMENT * concat_ranges(0, segments_per_run)
    stops = np.append(starts[1:], len(anchors))
    rows = find_row_indices(offsets, starts)
    is_within_row = starts < row_window_stops[rows]
    rows = rows[is_within_row]
    starts = starts[is_within_row]
    stops = stops[is_within_row]

    anchor_entry_positions = np.flatnonzero(is_anchor_at_end)
    has_repeated_anchor = np.searchsorted(
        anchor_entry_positions, stops
    ) > np.searchsorted(anchor_entry_positions, starts, "right")
    return _Segments(
        rows,
        starts - offsets[rows],
        stops - starts,
        anchors[starts].view(np.int64),
        has_repeated_anchor,
    )


def _compute_anchors(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum substring hash and whether its last substring has that hash."""
    hashes = splitmix64(np.arange(256, dtype=np.uint64) + GOLDEN_GAMMA).take(data)
    substring_length = 1
    while 2 * substring_length <= window_size // 3:
        hashes = (
            hashes[:-substring_length]
            * np.uint64(pow(int(GOLDEN_GAMMA), substring_length, 2**64))
            + hashes[substring_length:]
        )
        substring_length *= 2
    num_substrings = window_size - substring_length + 1
    min_hashes, num_covered = hashes, 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return min_hashes, min_hashes == hashes[num_substrings - 1 :]


def _find_block_repeats(
    block: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the block's repeated spans, then each distinct window of its first and last anchors with a digest."""
    encoded_segments = block["segment"].dictionary_encode()
    segment_id_by_row = encoded_segments.indices.to_numpy()
    _, first_row_by_segment, segment_counts = np.unique(
        segment_id_by_row, return_index=True, return_counts=True
    )
    data, offsets = flatten_bytes(encoded_segments.dictionary)
    segment_id_by_byte = offsets_to_row_indices(offsets)

    suffix_array = build_suffix_array(data, window_size)
    suffix_array = suffix_array[
        suffix_array + window_size <= offsets[1:][segment_id_by_byte[suffix_array]]
    ]
    is_new_window = np.append(
        True, compute_lcp_array(data, suffix_array, window_size) < window_size
    )
    window_ids = np.cumsum(is_new_window) - 1
    is_repeated = np.zeros(len(data), np.int8)
    is_repeated[suffix_array] = (
        np.bincount(window_ids, segment_counts[segment_id_by_byte[suffix_array]])[
            window_ids
        ]
        > 1
    )

    def build_span_batch(
        rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, digests: pa.Array
    ) -> pa.RecordBatch:
        shift = block["start"].to_numpy()[rows] - offsets[segment_id_by_row[rows]]
        return pa.record_batch(
            {
                "document": block["document"].take(rows),
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift).astype(np.int32),
                "digest": digests,
            }
        )

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=np.int8(0))).reshape(-1, 2).T
    )
    run_offsets = np.searchsorted(run_starts, offsets)
    runs_per_row = np.diff(run_offsets)[segment_id_by_row]
    run_indices = concat_ranges(run_offsets[segment_id_by_row], runs_per_row)
    rows = np.repeat(np.arange(len(block)), runs_per_row)
    yield build_span_batch(
        rows,
        run_starts[run_indices],
        run_stops[run_indices] + window_size - 1,
        pa.nulls(len(run_indices), pa.binary()),
    )

    anchors, window_starts = block["anchor"].to_numpy(), suffix_array[is_new_window]
    window_starts = window_starts[
        np.isin(anchors[first_row_by_segment], anchors[[0, -1]])[
            segment_id_by_byte[window_starts]
        ]
    ]
    raw_bytes = data.tobytes()
    digests = [
        hashlib.blake2b(raw_bytes[start : start + window_size], digest_size=16).digest()
        for start in window_starts.tolist()
    ]
    yield build_span_batch(
        first_row_by_segment[segment_id_by_byte[window_starts]],
        window_starts,
        window_starts + window_size,
        pa.array(digests, pa.binary()),
    )
