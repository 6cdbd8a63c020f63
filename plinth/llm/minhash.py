"""Circulant MinHash (Li and Li, 2022) over word shingles, computed per batch of texts within a task.

Standard MinHash needs one permutation per signature coordinate. This variant needs only two: sigma removes
any structure in the input set, and pi is circularly shifted by one position for each coordinate:

    signature[k] = min over x in the set of pi((sigma(x) - k) mod 2**32)

Both are permutations of the 32-bit integers and are computed on the fly rather than stored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plinth.llm.arrays import distinct_per_row, splitmix64
from plinth.llm.words import NOT_SPACE, shingles, split_words

# Odd multipliers that define the two permutations.
SIGMA_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
PI_MULTIPLIERS = (0x7FEB352D, 0x846CA68B)


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling, similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no band with probability (1 - s**rows)**bands. With the defaults,
    this false negative rate is 5e-6 at the threshold and 5e-8 at 80% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    rows: int = 4

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each ASCII-lowercased text, and their row offsets."""
        return distinct_per_row(
            *shingles(split_words(pc.ascii_lower(texts), NOT_SPACE), self.shingle_words)
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature of bands * rows coordinates per set. Empty sets get all zeros."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = permute(hashes.astype(np.uint32), SIGMA_MULTIPLIERS)
        signatures = np.zeros((len(offsets) - 1, self.bands * self.rows), np.uint32)
        for shift in range(signatures.shape[1]):
            signatures[non_empty, shift] = np.minimum.reduceat(
                permute(permuted - np.uint32(shift), PI_MULTIPLIERS), starts
            )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature. Each key hashes a band's values and its index."""
        keys = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = splitmix64(keys + signatures[:, row :: self.rows])
        return keys


def permute(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Apply a permutation of the unsigned 32-bit integers in place. Each of the three steps is invertible."""
    values *= np.uint32(multipliers[0])
    values ^= values >> 15
    values *= np.uint32(multipliers[1])
    return values
