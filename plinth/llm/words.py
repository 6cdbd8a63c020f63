"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plinth.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    splitmix64,
)

_GAP, _LETTER, _MARK = range(3)

# Mask n selects the first n bytes of a little-endian 64-bit block.
BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def alphabet(letters: str, punctuation: str = "") -> bytes:
    """Build a lookup table of byte roles.

    Runs of `letters` and non-ASCII bytes form words, and each `punctuation` character is a separate word.
    """
    return bytes(
        (
            _LETTER
            if byte > 127 or chr(byte) in letters
            else _MARK if chr(byte) in punctuation else _GAP
        )
        for byte in range(256)
    )


NOT_SPACE = alphabet(
    "".join(char for char in map(chr, range(128)) if char not in string.whitespace)
)
ALPHANUMERIC = alphabet(string.ascii_letters + string.digits)


class Words(NamedTuple):
    """The words of a batch of texts in columnar form. Text i spans word indices bounds[i]:bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    # Each word's first eight bytes, and a 64-bit hash of the whole word.
    heads: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def excerpt(self, first: int, last: int) -> str:
        """Return the text from word index `first` to `last`, inclusive."""
        return (
            self.data[self.starts[first] : self.starts[last] + self.lengths[last]]
            .tobytes()
            .decode()
        )


def fold(texts: pa.Array) -> pa.Array:
    """Case-fold texts and replace non-ASCII punctuation with spaces, so all remaining non-ASCII bytes are in words."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(lowercased, r"[^\x00-\x7f\pL\pN\pM]", " ")


def split_words(texts: pa.Array, byte_roles: bytes) -> Words:
    """Split each text into words using a lookup table from `alphabet`. Null texts produce no words."""
    data, text_offsets = flatten_bytes(texts)
    padded = data.tobytes() + bytes(8)
    roles = np.frombuffer(padded.translate(byte_roles), np.uint8, len(data))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = (roles[:-1] & roles[1:]) == _LETTER
    continues_word[text_offsets] = False
    in_word = roles != _GAP
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    prefixes = windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        windows[starts[word_idx] + offsets]
        & BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        splitmix64(splitmix64(tail_blocks) + offsets.view(np.uint64)),
        lengths_to_offsets(n_tail_blocks)[:-1],
    )
    return Words(
        data, starts, lengths, prefixes, hashes, np.searchsorted(starts, text_offsets)
    )


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `width`-word shingle, and the per-text offsets.

    A text with fewer than `width` words produces one shingle, or none if it has no words.
    """
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    n_windows = len(padded) - width + 1
    rolling_hashes = padded[:n_windows]
    for shift in range(1, width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + n_windows]
        )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_starts = words.bounds[:-1] + (width - 1) * np.arange(len(word_counts))
    return splitmix64(
        rolling_hashes[concat_ranges(text_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
