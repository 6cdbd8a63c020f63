"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for storing the tokens of one shard.

Tokens are encoded as their frequency rank within the shard. Plane i holds bit i of every rank, most
significant first, with the sequence stably sorted by the previous bit. Frequent tokens have small ranks, so the
high-order planes are sparse and compress well.
"""

from collections.abc import Sequence

import numpy as np

from plinth.llm.arrays import lengths_to_offsets

# Each plane stores one cumulative popcount per block of this many 64-bit words.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS

# Chunk size for construction, small enough for the index arrays to fit in the CPU cache.
_TOKENS_PER_CHUNK = 2**16

# Mask n selects the lowest n bits of a word.
_BIT_MASKS = np.array([2**n_bits - 1 for n_bits in range(65)], np.uint64)


class BitPlane:
    """A packed bit vector with vectorized rank and select queries."""

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(1, dtype=np.int64)
        )
        self.zeros = length - int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        return self._ones_before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & masks
        ).sum(1, dtype=np.int64)

    def select(self, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ordinals`."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ordinals, "right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        remaining = (ordinals - block_ranks[block_idx])[:, None]
        popcounts = np.bitwise_count(words).astype(np.int64)
        is_skipped = popcounts.cumsum(1) <= remaining
        word_idx = is_skipped.sum(1, keepdims=True)
        remaining = remaining - (popcounts * is_skipped).sum(1, keepdims=True)
        bits = np.unpackbits(
            np.take_along_axis(words, word_idx, 1).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        return (
            _BLOCK_BITS * block_idx
            + 64 * word_idx[:, 0]
            + (bits.cumsum(1, dtype=np.uint8) <= remaining).sum(1)
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class WaveletMatrix:
    """A token id sequence that supports access, count and select queries without being decoded."""

    def __init__(self, length: int, alphabet: Sequence[int], planes: Sequence[bytes]):
        self.length = length
        self.alphabet = np.asarray(alphabet, "<u4")
        self.planes = [BitPlane(packed, length) for packed in planes]

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        chunks = _chunk_slices(len(tokens))
        max_token_id = int(tokens.max())
        counts = sum(
            np.bincount(tokens[chunk], minlength=max_token_id + 1) for chunk in chunks
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_rank = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_rank[alphabet] = np.arange(len(alphabet))
        ranks = np.concatenate([token_to_rank.take(tokens[chunk]) for chunk in chunks])
        planes = []
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            is_set = (ranks & (1 << level)) != 0
            planes.append(np.packbits(is_set, bitorder="little").tobytes())
            np.concatenate(
                [
                    ranks[chunk].compress(mask[chunk])
                    for mask in (~is_set, is_set)
                    for chunk in chunks
                ],
                out=ranks,
            )
        return cls(len(tokens), alphabet, planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable sort, from the last plane to the first."""
        ranks = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            is_set = np.unpackbits(
                np.frombuffer(plane.packed, np.uint8),
                count=self.length,
                bitorder="little",
            ).view(bool)
            unsorted = np.empty_like(ranks)
            unsorted[np.flatnonzero(~is_set)] = ranks[: plane.zeros]
            unsorted[np.flatnonzero(is_set)] = ranks[plane.zeros :] | (1 << level)
            ranks = unsorted
        return self.alphabet[ranks]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        ranks = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            ranks = 2 * ranks + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[ranks]

    def count(self, token: int, before: int | None = None) -> int:
        """Count the occurrences of a token, optionally only those preceding position `before`."""
        _, start, stop = self._trace(token, self.length if before is None else before)
        return stop - start

    def select(self, token: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the positions of the given occurrences of a token. Ordinals must be in [0, count)."""
        path, start, _ = self._trace(token, self.length)
        positions = start + ordinals
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _trace(
        self, token: int, before: int
    ) -> tuple[list[tuple[BitPlane, int]], int, int]:
        """Return a token's (plane, bit) path and the bottom-level range of its occurrences preceding `before`."""
        ranks = np.flatnonzero(self.alphabet == token)
        if not len(ranks):
            return [], 0, 0
        path = list(
            zip(self.planes, map(int, np.binary_repr(ranks[0], len(self.planes))))
        )
        bounds = np.array([0, before])
        for plane, bit in path:
            bounds = plane.descend(bit, bounds)
        return path, int(bounds[0]), int(bounds[1])


def _chunk_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _TOKENS_PER_CHUNK)
        for start in range(0, length, _TOKENS_PER_CHUNK)
    ]
