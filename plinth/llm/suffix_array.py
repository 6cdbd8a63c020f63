"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), for one block of bytes within a task.

Only S-type suffixes (smaller than their successor) are sorted by comparison. L-type suffixes (larger than their
successor) are placed by induced sorting, since a left-to-right scan of the array reaches the successor first.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from plinth.llm.arrays import lengths_to_offsets

_PAIRS_PER_BATCH = 2**12


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first `depth` bytes with zero padding at the end."""
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    is_s_type = _classify_s_type_suffixes(data)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    # Within each first-byte bucket, L-type suffixes precede S-type suffixes.
    s_type_starts = bucket_offsets[1:] - np.bincount(data[is_s_type], minlength=256)

    s_suffixes = np.flatnonzero(is_s_type)
    sort_keys = pa.py_buffer(_suffix_windows(data, depth)[s_suffixes])
    s_suffixes = s_suffixes[
        pc.sort_indices(
            pa.Array.from_buffers(pa.binary(depth), len(s_suffixes), [None, sort_keys])
        ).to_numpy()
    ]
    _append(suffix_array, s_type_starts.copy(), s_suffixes, data)

    bucket_heads = bucket_offsets[:-1].copy()

    def induce_l_type_suffixes(start: int, stop: int) -> None:
        predecessors = suffix_array[start:stop] - 1
        predecessors = predecessors[(predecessors >= 0) & ~is_s_type[predecessors]]
        _append(
            suffix_array,
            bucket_heads,
            predecessors[np.argsort(data[predecessors], kind="stable")],
            data,
        )

    _append(suffix_array, bucket_heads, np.array([len(data) - 1]), data)
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # A run of identical bytes appends to the bucket being scanned, so loop until it stops growing.
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_stop := bucket_heads[byte]):
            induce_l_type_suffixes(scan_start, scan_stop)
            scan_start = scan_stop
        induce_l_type_suffixes(s_type_starts[byte], bucket_offsets[byte + 1])
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in `suffix_array`, capped at `depth`."""
    prefixes = _suffix_windows(data, depth + 1)
    lcp = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for start in range(0, len(lcp), _PAIRS_PER_BATCH):
        batch = prefixes[suffix_array[start : start + _PAIRS_PER_BATCH + 1]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _PAIRS_PER_BATCH] = mismatches.argmax(1)
    return np.minimum(lcp, len(data) - np.maximum(suffix_array[1:], suffix_array[:-1]))


def _classify_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the S-type suffixes.

    A run of identical bytes is classified by the next byte that differs. The final run is always L-type.
    """
    run_ends = np.flatnonzero(data[1:] != data[:-1])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _suffix_windows(data: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(length, np.uint8)), length)


def _append(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    suffixes: np.ndarray,
    data: np.ndarray,
) -> None:
    """Append `suffixes`, which must be sorted by first byte, to their buckets and advance `bucket_heads` in place."""
    first_bytes = data[suffixes]
    counts = np.bincount(first_bytes, minlength=256)
    suffix_array[
        (bucket_heads + counts - np.cumsum(counts))[first_bytes]
        + np.arange(len(suffixes))
    ] = suffixes
    bucket_heads += counts
