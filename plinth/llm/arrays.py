"""NumPy and Arrow helpers for code that runs on executors.

Ragged arrays are stored as flat `values` plus `offsets`: row i is values[offsets[i]:offsets[i + 1]].
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text per kernel call, which keeps intermediate arrays small regardless of batch size.
SLICE_BYTES = 2**19

# An odd 64-bit multiplier: the golden ratio's fractional part.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index of each given position in the flat array."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_length(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of rows whose total length is at most `size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(int(find_row_indices(offsets, offsets[start] + size)), start + 1)
        yield slice(start, stop)
        start = stop


def cumcount_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Count the equal values that precede each value. The input must be sorted in ascending order."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their offsets."""
    return value_counts_per_row(values, offsets)[:2]


def value_counts_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `distinct_per_row`, but also return each value's count within its row."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    return (
        values[run_starts],
        np.searchsorted(run_starts, offsets),
        np.diff(run_starts, append=len(values)),
    )


def compute_row_digests(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit BLAKE2b digest of each row."""
    return [
        hashlib.blake2b(row, digest_size=16).digest()
        for row in np.split(values, offsets[1:-1])
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def chunk_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of rows totalling at most `size` bytes. An oversized text gets its own slice."""
    return chunk_by_length(np.diff(flatten_bytes(texts)[1]), size)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller batches by the byte size of `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_by_bytes(batch[column], size)
    )
