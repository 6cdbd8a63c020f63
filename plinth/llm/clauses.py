"""Running the grammar of abusive clauses over a batch of texts inside a task."""

import math
import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plinth.llm.arrays import GOLDEN_GAMMA, concat_ranges, find_row_indices
from plinth.llm.grammar import (
    PUNCTUATION,
    VOCABULARY,
    TokenContext,
    TokenKind,
    compile_grammar,
)
from plinth.llm.words import BYTE_MASKS, Words, alphabet, fold, split_words

# An entry of the lexicon is a whole word, or a stem of this many bytes that stands for all words beginning so.
STEM_LENGTHS = range(4, 9)

_ALPHABET = alphabet(string.ascii_letters + string.digits + "'", "".join(PUNCTUATION))

# Most words are in no lexicon. A table over this many bits of their key tells so without a search.
_PREFILTER_BITS = 20

# The most words that are quoted on either side of a match.
_EXCERPT_WORDS = 12


class ClauseScores(NamedTuple):
    """Per text: its words, the weight of all its clauses and of the worst one, and its strongest match."""

    words: np.ndarray
    clauses: np.ndarray
    total: np.ndarray
    worst: np.ndarray
    excerpt: list[str | None]
    entry: np.ndarray
    context: np.ndarray


class ClauseMatcher:
    """The grammar with a lexicon of insults: the keys of words and stems, with weights from 0 to 1."""

    def __init__(
        self,
        insults: Mapping[int, float],
        context_weights: Mapping[TokenContext, float],
    ):
        entries = {key: (TokenKind.INSULT, weight) for key, weight in insults.items()}
        for kind, words in VOCABULARY.items():
            if kind == TokenKind.EPITHET:
                entries |= {
                    key: (kind, insults[key])
                    for key in compute_word_keys(words)
                    if key in insults
                }
            elif kind != TokenKind.INSULT:
                entries |= dict.fromkeys(compute_word_keys(words), (kind, 1.0))
        marks = (
            split_words(pa.array(["".join(PUNCTUATION)]), _ALPHABET)
            .hashes.view(np.int64)
            .tolist()
        )
        entries |= {key: (kind, 1.0) for key, kind in zip(marks, PUNCTUATION.values())}
        keys = sorted(entries)
        self._keys = np.array(keys, np.int64)
        self._kinds = np.array([entries[key][0] for key in keys], np.uint8)
        self._weights = np.array([entries[key][1] for key in keys])
        self._screen = np.zeros(2**_PREFILTER_BITS, bool)
        self._screen[self._keys >> (64 - _PREFILTER_BITS)] = True
        grammar = compile_grammar(context_weights)
        self._contexts = np.array(
            [[token.context for token in row] for row in grammar.outputs]
        )
        mixtures = map(TokenContext, range(2 ** len(TokenContext)))
        self._worth_in_context = np.array(
            [math.prod(context_weights[each] for each in mixed) for mixed in mixtures]
        )
        self._grammar = grammar._replace(outputs=[])

    def find(self, texts: pa.Array) -> ClauseScores:
        """A clause weighs as much as its matches together."""
        words = tokenize(texts)
        kinds, weights, entries = self._classify(words)

        # Every line end resets the grammar, so only lines with an insult or violence need to be read.
        lines = np.append(0, np.flatnonzero(kinds == TokenKind.LINE_END) + 1)
        is_charged = (
            (kinds == TokenKind.INSULT)
            | (kinds == TokenKind.EPITHET)
            | (kinds == TokenKind.VIOLENCE)
        )
        charged = np.unique(find_row_indices(lines, np.flatnonzero(is_charged)))
        read = concat_ranges(lines[charged], np.diff(lines)[charged])
        kinds[_find_unmatched_quotes(words, kinds, read)] = TokenKind.WORD
        arcs = self._grammar.states(kinds[read]), kinds[read]
        weight = self._grammar.weights[arcs] * weights[read]
        matched = weight > 0
        place = read[matched]
        weight = weight[matched]
        context = self._contexts[arcs][matched]

        clause_bounds = np.append(0, np.flatnonzero(kinds >= TokenKind.CLAUSE_END) + 1)
        clauses, clause = np.unique(
            find_row_indices(clause_bounds, place), return_inverse=True
        )
        clause_weight = np.bincount(clause, weight)
        text_of_clause = find_row_indices(words.bounds, clause_bounds[clauses])
        found = ClauseScores(
            words=np.diff(words.bounds),
            clauses=np.bincount(text_of_clause, minlength=len(texts)),
            total=np.bincount(text_of_clause, clause_weight, len(texts)).astype(float),
            worst=np.zeros(len(texts)),
            excerpt=[None] * len(texts),
            entry=np.zeros(len(texts), np.int64),
            context=np.zeros(len(texts), np.int64),
        )
        np.maximum.at(found.worst, text_of_clause, clause_weight)

        # An insult is not the weaker for standing second in a row.
        is_insult = np.isin(kinds[place], (TokenKind.INSULT, TokenKind.EPITHET))
        strength = np.where(
            is_insult, weights[place] * self._worth_in_context[context], weight
        )
        by_weight = np.lexsort((entries[place], -strength))
        rows, first = np.unique(text_of_clause[clause[by_weight]], return_index=True)
        strongest = by_weight[first]
        found.entry[rows], found.context[rows] = (
            entries[place[strongest]],
            context[strongest],
        )
        for row, at, number in zip(rows, place[strongest], clauses[clause[strongest]]):
            first_word = max(clause_bounds[number], at - _EXCERPT_WORDS)
            found.excerpt[row] = words.excerpt(
                first_word, min(clause_bounds[number + 1] - 2, at + _EXCERPT_WORDS)
            )
        return found

    def _classify(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's kind, and the weight and key of its heaviest entry."""
        count = len(words.hashes)
        kinds = np.zeros(count, np.uint8)
        weights = np.zeros(count)
        entries = np.zeros(count, np.int64)
        for word, keys in iter_lexicon_keys(words):
            likely = np.flatnonzero(self._screen[keys >> (64 - _PREFILTER_BITS)])
            word, keys = word[likely], keys[likely]
            entry = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            heavier = (self._keys[entry] == keys) & (
                self._weights[entry] > weights[word]
            )
            word, entry = word[heavier], entry[heavier]
            kinds[word], weights[word], entries[word] = (
                self._kinds[entry],
                self._weights[entry],
                self._keys[entry],
            )
        return kinds, weights, entries


def _find_unmatched_quotes(
    words: Words, kinds: np.ndarray, read: np.ndarray
) -> list[int]:
    """The marks that open no quotation: those that their line never closes, and those that end a word, as in 5"."""
    marks = read[(kinds[read] == TokenKind.QUOTE) | (kinds[read] == TokenKind.LINE_END)]
    before, stray, opened = marks - 1, [], []
    ends_word = (
        words.starts[marks] == words.starts[before] + words.lengths[before]
    ) & (kinds[before] < TokenKind.QUOTE)
    for mark, kind, is_attached in zip(
        marks.tolist(), kinds[marks].tolist(), ends_word.tolist()
    ):
        if kind == TokenKind.LINE_END:
            stray += opened
        if kind == TokenKind.LINE_END or opened:
            opened = []
        else:
            (stray if is_attached else opened).append(mark)
    return stray


def tokenize(texts: pa.Array) -> Words:
    """The lower-cased words and punctuation of each text, closed by a line end."""
    plain = pc.replace_substring_regex(
        pc.replace_substring(texts, "’", "'"), "[“”„«»]", '"'
    )
    # An apostrophe belongs to a word only between two letters.
    plain = pc.replace_substring_regex(fold(plain), r"\B'|'\B", " ")
    return split_words(
        pc.binary_join_element_wise(plain.cast(pa.string()), "", "\n"), _ALPHABET
    )


def iter_lexicon_keys(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys under which words can stand in a lexicon, as (word numbers, keys): whole words, then each stem."""
    yield np.arange(len(words.hashes)), words.hashes.view(np.int64)
    for length in STEM_LENGTHS:
        word = np.flatnonzero(words.lengths >= length)
        yield word, ((words.heads[word] & BYTE_MASKS[length]) * GOLDEN_GAMMA).view(
            np.int64
        )


def compute_word_keys(words: str) -> list[int]:
    """The keys of whole words that are separated by white space."""
    return (
        tokenize(pa.array([" ".join(words.split())]))
        .hashes[:-1]
        .view(np.int64)
        .tolist()
    )
