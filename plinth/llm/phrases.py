"""Exact multi-phrase matching over a batch of texts within a task.

Each phrase is indexed by an anchor: its word n-gram that occurs in the fewest other phrases. Texts are scanned
with a rolling n-gram hash, and the full phrase is compared only where an anchor matches.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from plinth.llm.arrays import GOLDEN_GAMMA, find_row_indices
from plinth.llm.words import Words

_ANCHOR_WORDS = 4

# Most n-grams are not anchors. A table indexed by this many hash bits rejects them without an index lookup.
_PREFILTER_BITS = 22


class PhraseFinder:
    """Matcher for phrases of one or more words, built from their word hashes and per-word rarity scores."""

    def __init__(self, phrases: Sequence[np.ndarray], rarities: Sequence[np.ndarray]):
        phrase_ngrams = [
            _rolling_hashes(phrase, min(len(phrase), _ANCHOR_WORDS)).tolist()
            for phrase in phrases
        ]
        ngram_counts = Counter(ngram for ngrams in phrase_ngrams for ngram in ngrams)
        self._phrases = phrases
        self._widths = {min(len(phrase), _ANCHOR_WORDS) for phrase in phrases}
        self._anchored: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for phrase_index, (ngrams, rarity) in enumerate(zip(phrase_ngrams, rarities)):
            weights = np.convolve(
                rarity, np.ones(len(rarity) - len(ngrams) + 1), "valid"
            )
            offset = min(
                range(len(ngrams)), key=lambda i: (ngram_counts[ngrams[i]], -weights[i])
            )
            self._anchored[ngrams[offset]].append((phrase_index, offset))
        self._screen = np.zeros(2**_PREFILTER_BITS, bool)
        self._screen[
            np.fromiter(self._anchored, np.int64) >> (64 - _PREFILTER_BITS)
        ] = True

    def find(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, phrase index, index of the first word in the batch) for each match."""
        for width in self._widths:
            ngrams = _rolling_hashes(words.hashes, width)
            candidates = np.flatnonzero(self._screen[ngrams >> (64 - _PREFILTER_BITS)])
            for position, ngram, text_index in zip(
                candidates.tolist(),
                ngrams[candidates].tolist(),
                find_row_indices(words.bounds, candidates).tolist(),
            ):
                for phrase_index, offset in self._anchored.get(ngram, ()):
                    start = position - offset
                    phrase = self._phrases[phrase_index]
                    in_bounds = (
                        words.bounds[text_index]
                        <= start
                        <= words.bounds[text_index + 1] - len(phrase)
                    )
                    if in_bounds and np.array_equal(
                        words.hashes[start : start + len(phrase)], phrase
                    ):
                        yield text_index, phrase_index, start


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    ngram_hashes = hashes
    for step in range(1, width):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + hashes[step:]
    return ngram_hashes.view(np.int64)
