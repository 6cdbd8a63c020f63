"""Find words at edit distance 1 within a single task, using a k-d tree over letter counts.

A substitution decrements one count and increments another, and an insertion only increments one. A word's
neighbours therefore lie within L1 distance 2, and a tree node is pruned if reaching its bounding box requires
adding more than one letter or removing more than one. Counts ignore letter order, so candidates are verified afterwards.

Counts are unary-encoded, one byte per axis. A bounding box's corners are then the bitwise AND and OR of its
vectors, and distances are popcounts. Mapping several letters to one axis and clipping counts at eight can only
reduce distances, so there are no false negatives in any script.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from plinth.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_length,
    splitmix64,
)

# A letter's axis is its code point modulo this number, which gives a to z distinct axes.
NUM_AXES = 32

LEAF_SIZE = 32

# Number of candidates processed at a time.
_CHUNK_SIZE = 2**18

# Most lookups miss. A prefilter table indexed by this many high bits of the key rejects them without a binary search.
_PREFILTER_BITS = 20


class AnagramGroups(NamedTuple):
    """Words grouped by letter counts. Column i of `vectors` is the count vector of words[bounds[i]:bounds[i + 1]]."""

    vectors: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, letters: np.ndarray) -> Self:
        bin_idx = NUM_AXES * np.arange(len(letters))[:, None] + letters % NUM_AXES
        counts = np.bincount(bin_idx.ravel(), minlength=NUM_AXES * len(letters)).clip(
            max=8
        )
        unary = ((1 << counts) - 1).astype(np.uint8).view(f"V{NUM_AXES}")
        distinct, group_ids, group_sizes = np.unique(
            unary, return_inverse=True, return_counts=True
        )
        vectors = distinct.view(np.uint64).reshape(len(distinct), -1).T.copy()
        return cls(
            vectors,
            np.argsort(group_ids, kind="stable"),
            lengths_to_offsets(group_sizes),
        )


class KDTreeNode(NamedTuple):
    """A k-d tree node: the bounding box (`low`, `high`) of its `members`, and its children (`halves`, empty for a leaf)."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    halves: tuple[Self, ...]


def to_code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    return np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    ).reshape(len(words), -1)


def build_tree(vectors: np.ndarray, members: np.ndarray | None = None) -> KDTreeNode:
    """Build a k-d tree over distinct vectors, splitting at the mean of the highest-variance axis."""
    members = np.arange(vectors.shape[1]) if members is None else members
    member_vectors, children = vectors[:, members], ()
    if len(members) > LEAF_SIZE:
        counts = np.bitwise_count(member_vectors.T.copy().view(np.uint8))
        axis_counts = counts[:, counts.var(axis=0, dtype=np.float32).argmax()]
        above_mean = axis_counts > axis_counts.mean()
        children = build_tree(vectors, members[~above_mean]), build_tree(
            vectors, members[above_mean]
        )
    corners = (
        op.reduce(member_vectors, axis=1, keepdims=True)
        for op in (np.bitwise_and, np.bitwise_or)
    )
    return KDTreeNode(*corners, members, children)


def in_range(
    root: KDTreeNode, vectors: np.ndarray, queries: np.ndarray, may_lose: int
) -> Iterator[np.ndarray]:
    """Yield, per leaf, the (query, member) index pairs that match after at most one added and `may_lose` removed letters."""

    def is_reachable(
        query_vectors: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        n_added, n_removed = (
            np.bitwise_count(bits).sum(axis=0, dtype=np.uint16)
            for bits in (low & ~query_vectors, query_vectors & ~high)
        )
        return (n_added <= 1) & (n_removed <= may_lose)

    stack = [(root, np.arange(queries.shape[1]))]
    while stack:
        node, query_ids = stack.pop()
        query_ids = query_ids[
            is_reachable(queries.take(query_ids, axis=1), node.low, node.high)
        ]
        if not len(query_ids):
            continue
        stack += [(child, query_ids) for child in node.halves]
        if not node.halves:
            points = vectors.take(node.members, axis=1)[:, :, None]
            member_pos, query_pos = np.nonzero(
                is_reachable(queries.take(query_ids, axis=1)[:, None], points, points)
            )
            yield np.stack([query_ids[query_pos], node.members[member_pos]])


def is_one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Check row by row for edit distance 1. `longer` must be the same length as `shorter` or one letter longer."""
    length = shorter.shape[1]
    mismatches = shorter != longer[:, :length]
    if length == longer.shape[1]:
        return mismatches.sum(axis=1) == 1
    # From the first mismatch onwards, the shorter word must equal the longer one shifted by one letter.
    return ~(
        np.logical_or.accumulate(mismatches, axis=1) & (shorter != longer[:, 1:])
    ).any(axis=1)


class LetterTree:
    """Index of distinct, equal-length words, given in the format returned by `to_code_points`."""

    def __init__(self, letters: np.ndarray):
        self._letters = letters
        self._anagrams = AnagramGroups.of(letters)
        self._root = build_tree(self._anagrams.vectors)

    def near(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each (query word, indexed word) pair at edit distance 1 exactly once, as batches of indices.

        Query words must be the same length as the indexed words or one letter shorter. Anagram groups can be
        very large, so they are not cross-joined. A single edit leaves either the first or the second half of a
        word unchanged, so only anagrams that share that prefix or suffix are compared letter by letter.
        """
        length, indexed = letters.shape[1], self._anagrams
        queries = AnagramGroups.of(letters)
        group_pairs = in_range(
            self._root,
            indexed.vectors,
            queries.vectors,
            may_lose=int(length == self._letters.shape[1]),
        )
        query_groups, indexed_groups = np.hstack(
            [np.empty((2, 0), np.int64), *group_pairs]
        )

        prefixes, suffixes = _hash_prefix_and_suffix(letters, length)
        indexed_prefixes, indexed_suffixes = _hash_prefix_and_suffix(
            self._letters[indexed.words], length
        )
        group_salts = splitmix64(np.arange(1, len(indexed.bounds), dtype=np.uint64))
        by_prefix, by_suffix = (
            _HashIndex(hashes + np.repeat(group_salts, np.diff(indexed.bounds)))
            for hashes in (indexed_prefixes, indexed_suffixes)
        )

        group_sizes = np.diff(queries.bounds)[query_groups]
        for chunk in chunk_by_length(group_sizes, _CHUNK_SIZE):
            words = queries.words[
                concat_ranges(queries.bounds[query_groups[chunk]], group_sizes[chunk])
            ]
            word_salts = np.repeat(
                group_salts[indexed_groups[chunk]], group_sizes[chunk]
            )
            for lookup, hashes in ((by_prefix, prefixes), (by_suffix, suffixes)):
                for query_pos, indexed_pos in lookup.find(
                    hashes[words] + word_salts, max(_CHUNK_SIZE // length, 1)
                ):
                    query_words = words[query_pos]
                    indexed_words = indexed.words[indexed_pos]
                    is_new = (lookup is by_prefix) | (
                        prefixes[query_words] != indexed_prefixes[indexed_pos]
                    )
                    is_match = is_new & is_one_edit_apart(
                        letters[query_words], self._letters[indexed_words]
                    )
                    yield query_words[is_match], indexed_words[is_match]


def _hash_prefix_and_suffix(
    letters: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's prefix and suffix, which together cover `length` letters."""
    coefficients = splitmix64(np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    middle = length // 2
    return (
        letters[:, :middle] @ coefficients[:middle],
        letters[:, middle - length :] @ coefficients[middle:],
    )


class _HashIndex:
    """Sorted index that maps 64-bit hashes to their original positions."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._screen = np.zeros(2**_PREFILTER_BITS, bool)
        self._screen[keys.view(np.int64) >> (64 - _PREFILTER_BITS)] = True

    def find(
        self, keys: np.ndarray, chunk_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (position in `keys`, indexed position) pairs with equal hashes, about `chunk_size` at a time."""
        candidates = np.flatnonzero(
            self._screen[keys.view(np.int64) >> (64 - _PREFILTER_BITS)]
        )
        starts, stops = (
            np.searchsorted(self._keys, keys[candidates], side)
            for side in ("left", "right")
        )
        counts = stops - starts
        for chunk in chunk_by_length(counts, chunk_size):
            yield np.repeat(candidates[chunk], counts[chunk]), self._order[
                concat_ranges(starts[chunk], counts[chunk])
            ]
