"""Detect documents that contain benchmark items, either verbatim or paraphrased.

Every document passage is compared with the benchmark's passages in a latent space. The text around each similar
pair is then verified with two lexical checks: how much of the item appears in order, measured as an IDF-weighted
longest common subsequence, and whether the item's answer also appears. A few words can match in order by chance,
so their combined surprisal must also reach a threshold. Verbatim copies are additionally found by exact lookup,
so detecting them never depends on the approximate search.

A single latent space is used for the whole benchmark, fitted on one benchmark block and on every corpus passage.
Each task embeds its passages once and compares them with one block at a time, so it holds the vectors of only two
blocks. A benchmark larger than `scan_bytes`, the amount that may be sent to each task, requires multiple corpus
scans, and only their hits are materialized.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.sql import derive_columns, project, aggregate_by
from plinth.llm.arrays import SLICE_BYTES, chunk_by_length, chunk_by_bytes
from plinth.llm.frames import (
    DOCUMENT_KEY,
    READABLE_TEXT,
    Store,
    join_lookup,
    map_text,
    unique_column_name,
    working_tables,
)
from plinth.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    TermWeights,
    iter_similar_passages,
    fit_space,
    split_passages,
    tokenize_words,
    hashes_to_term_ids,
    compute_term_weights,
)
from plinth.llm.phrases import PhraseFinder
from plinth.llm.words import Words
from plinth.sources.scratch import materialize_for_join

_LEAKS_TYPE = "array<struct<item_id: bigint, cosine: double, overlap: double, has_answer: boolean>>"

# A similar passage is verified only if the terms it shares with the query passage reach this fraction of min_evidence.
_MIN_PASSAGE_EVIDENCE = 0.6
_PAIRS_PER_BATCH = 4096

# Preparing a block costs about as much as searching one slice of text, so amortize it over up to this many slices.
_SLICES_PER_BATCH = 8


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate retrieval and leak verification."""

    rank: int = 256
    min_cosine: float = 0.3
    # Minimum fraction of an item that must appear in order, without and with its answer respectively.
    min_overlap: float = 0.5
    min_overlap_with_answer: float = 0.35
    # An item without an answer is treated as a completion task, with this many trailing words as its answer.
    closing_words: int = 3
    # Minimum evidence, in nats, that a paraphrase is not a chance match: the total surprisal of the words matched
    # in order, minus one for each unmatched word between them.
    min_evidence: float = 30.0
    # Bytes of benchmark text embedded at once. One such block, sampled by hash, is used to fit the latent space.
    block_bytes: int = 2**19
    # Approximate bytes of benchmark text sent to each task, and therefore searched in one scan of the corpus.
    scan_bytes: int = 2**26


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    weights: np.ndarray
    surprisals: np.ndarray
    answer: np.ndarray


class _Leak(NamedTuple):
    item_id: int | None
    cosine: float
    overlap: float
    has_answer: bool


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of (item_id, cosine, overlap, has_answer), sorted by item_id.

    `benchmark` has an integer item_id, a text and an optional answer. Matching ignores case and punctuation.
    Verbatim matches have no minimum length, so an item of one or two words flags every text that contains it.
    Texts are never truncated. If an item has several matches with equal overlap in a text, the most similar is
    reported. Null and empty texts are never flagged, and nothing is flagged if no item contains a word. Duplicate
    items count once, duplicate documents are each evaluated, and empty input gives empty output.
    """
    with_leaks = _add_leaks_column(docs, "leaks", benchmark, search)
    return with_leaks.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, and return the rest unchanged."""
    leaks_col = unique_column_name(docs)
    return (
        _add_leaks_column(docs, leaks_col, benchmark, search)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def weighted_lcs(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray, gap_cost: float = 0.0
) -> float:
    """Return the maximum weight of a common subsequence of two word sequences. Unit weights give the LCS length.

    Each word of `text` skipped between the first and last matched words incurs a penalty of `gap_cost`.
    """
    matches = item[:, None] == text
    has_match = matches.any(1)
    penalties = gap_cost * np.arange(len(text))
    best = np.zeros(len(text) + 1)
    for is_match, weight in zip(matches[has_match], weights[has_match]):
        best[1:] = (
            np.maximum.accumulate(
                np.maximum(best[1:], is_match * (best[:-1] + weight)) + penalties
            )
            - penalties
        )
    return float(best.max())


def _add_leaks_column(
    docs: DataFrame, name: str, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    answer_expr = (
        "make_valid_utf8(coalesce(string(answer), ''))"
        if "answer" in benchmark.columns
        else "''"
    )
    empty_leaks = F.array().cast(_LEAKS_TYPE)
    with working_tables(docs.sparkSession) as store:
        items = store(
            project(
                benchmark,
                item_id="bigint(item_id)",
                text=READABLE_TEXT,
                answer=answer_expr,
            ).distinct()
        )
        total_bytes = (
            aggregate_by(
                items, [], bytes="sum(octet_length(text) + octet_length(answer))"
            )
            .first()
            .bytes
        )
        if not total_bytes:
            return docs.withColumn(name, empty_leaks)
        weights = compute_term_weights(docs)
        num_scans, space, hits = math.ceil(total_bytes / search.scan_bytes), None, []
        for blocks in _iter_scan_blocks(items, num_scans, search.block_bytes):
            if space is None:
                query_passages = split_passages(
                    tokenize_words(blocks[0]["text"].combine_chunks())
                )
                space = fit_space(query_passages, docs, weights, search.rank, store)
                space = space if num_scans == len(blocks) == 1 else space.widened()
            leaks = _build_leaks_column(
                docs.sparkSession, blocks, space, weights, search
            )
            if num_scans == 1:
                return docs.withColumn(name, F.sort_array(leaks))
            hits.append(
                store(
                    docs.select(
                        F.expr(DOCUMENT_KEY).alias("document"), F.posexplode(leaks)
                    ).distinct()
                )
            )
        if not hits:
            return docs.withColumn(name, empty_leaks)
        leaks_by_doc = materialize_for_join(
            aggregate_by(
                reduce(DataFrame.union, hits),
                ["document"],
                leaks="sort_array(collect_list(col))",
            )
        )
    joined, lookup_col = join_lookup(docs, DOCUMENT_KEY, leaks_by_doc)
    return joined.withColumn(
        name, F.coalesce(F.col(lookup_col)["leaks"], empty_leaks)
    ).drop(*{lookup_col} - {name})


def _iter_scan_blocks(
    items: DataFrame, num_scans: int, block_bytes: int
) -> Iterator[list[pa.Table]]:
    """Yield each scan's blocks, skipping items with no words. Sorting by hash makes every block an unbiased sample."""
    hashed_items = derive_columns(items, draw="xxhash64(item_id, text, answer)")
    for scan_idx in range(num_scans):
        table = (
            hashed_items.filter(f"pmod(draw, {num_scans}) = {scan_idx}")
            .toArrow()
            .sort_by("draw")
        )
        if not table.num_rows:
            continue
        texts = table["text"].combine_chunks()
        table = table.filter(
            np.concatenate(
                [
                    np.diff(tokenize_words(texts[rows]).bounds) > 0
                    for rows in chunk_by_bytes(texts)
                ]
            )
        )
        sizes = sum(
            pc.binary_length(table[column]).to_numpy() for column in ("text", "answer")
        )
        if table.num_rows:
            # Copy the rows with take(), since a slice would ship the whole table's buffers to the tasks.
            yield [
                table.take(np.arange(rows.start, rows.stop))
                for rows in chunk_by_length(sizes, block_bytes)
            ]


def _items(
    table: pa.Table, weights: TermWeights, search: LeakSearchConfig
) -> list[_BenchmarkItem]:
    texts, answers = (
        np.split(words.hashes, words.bounds[1:-1])
        for words in (
            tokenize_words(table[column].combine_chunks())
            for column in ("text", "answer")
        )
    )
    items = []
    for item_id, words, answer in zip(table["item_id"].to_pylist(), texts, answers):
        idf, surprisals = (
            values[hashes_to_term_ids(words)].astype(float)
            for values in (weights.idf, weights.surprisal)
        )
        answer = answer if len(answer) else words[-search.closing_words :]
        items.append(
            _BenchmarkItem(item_id, words, idf / idf.sum(), surprisals, answer)
        )
    return items


class _BenchmarkBlock:
    """A block of benchmark items, indexed for similarity search and exact matching."""

    def __init__(
        self,
        table: pa.Table,
        space: LatentSpace,
        weights: TermWeights,
        search: LeakSearchConfig,
    ):
        self._search = search
        self._items = _items(table, weights, search)
        self._sought = split_passages(tokenize_words(table["text"].combine_chunks()))
        self._targets, self._surprisals = (
            space.targets(self._sought),
            weights.surprisal[self._sought.terms()],
        )
        self._copies = PhraseFinder(
            [item.words for item in self._items],
            [item.surprisals for item in self._items],
        )

    def leaks(
        self, words: Words, passages: Passages, embeddings: np.ndarray
    ) -> list[tuple[int, _Leak]]:
        """Return (text index, leak) for the highest-overlap leak of each item in each text."""
        candidates = self._close_passages(passages, embeddings) | dict.fromkeys(
            self._copies.find(words), 1.0
        )
        best_leaks: dict[tuple[int, int], _Leak] = {}
        for (text_idx, item_idx, start), cosine in sorted(
            candidates.items(), key=lambda candidate: -candidate[1]
        ):
            item = self._items[item_idx]
            best_overlap = (
                best_leaks[text_idx, item_idx].overlap
                if (text_idx, item_idx) in best_leaks
                else 0
            )
            if best_overlap < 1:
                margin = len(item.words) + len(item.answer)
                lo, hi = np.clip(
                    [start - margin, start + PASSAGE_WORDS + margin],
                    *words.bounds[text_idx : text_idx + 2],
                )
                leak = _verify_candidate(
                    item, words.hashes[lo:hi], cosine, self._search
                )
                if leak and leak.overlap > best_overlap:
                    best_leaks[text_idx, item_idx] = leak
        return [(text_idx, leak) for (text_idx, _), leak in best_leaks.items()]

    def _close_passages(
        self, passages: Passages, embeddings: np.ndarray
    ) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine per (text, item, passage start), for pairs with enough shared terms to verify."""
        candidates = {}
        queries = self._sought
        min_surprisal = _MIN_PASSAGE_EVIDENCE * self._search.min_evidence
        for pairs in iter_similar_passages(
            embeddings, self._targets, self._search.min_cosine
        ):
            for start in range(0, len(pairs[0]), _PAIRS_PER_BATCH):
                passage_idx, query_idx, cosines = (
                    column[start : start + _PAIRS_PER_BATCH] for column in pairs
                )
                is_shared = (
                    passages.terms(passage_idx).T[:, :, None]
                    == queries.terms(query_idx)
                ).any(0)
                mask = (self._surprisals[query_idx] * is_shared).sum(1) >= min_surprisal
                key_columns = (
                    passages.text[passage_idx[mask]],
                    queries.text[query_idx[mask]],
                    passages.first_word[passage_idx[mask]],
                )
                for key, cosine in zip(
                    zip(*(column.tolist() for column in key_columns)),
                    cosines[mask].tolist(),
                ):
                    candidates[key] = max(cosine, candidates.get(key, 0))
        return candidates


def _build_leaks_column(
    spark: SparkSession,
    blocks: Sequence[pa.Table],
    space: LatentSpace,
    weights: TermWeights,
    search: LeakSearchConfig,
) -> Column:
    """Build a column of each text's leaks. Blocks after the first are sent to tasks as text, which is far smaller."""
    first_block = _BenchmarkBlock(blocks[0], space, weights, search)
    remaining_blocks = blocks[1:]
    leak_type = pa.struct(
        zip(_Leak._fields, (pa.int64(), pa.float64(), pa.float64(), pa.bool_()))
    )
    # A broadcast is serialized directly to a file, whereas anything captured in a closure is first copied in memory.
    model_broadcast = spark.sparkContext.broadcast((tuple(space), tuple(weights)))

    def find_batch_leaks(texts: pa.Array) -> pa.Array:
        space = LatentSpace(*model_broadcast.value[0])
        weights = TermWeights(*model_broadcast.value[1])
        words = tokenize_words(texts)
        passages = split_passages(words)
        embeddings = space.embed(passages)
        leaks_by_text = [[] for _ in range(len(texts))]
        for block in chain(
            [first_block],
            (
                _BenchmarkBlock(table, space, weights, search)
                for table in remaining_blocks
            ),
        ):
            for text_idx, leak in block.leaks(words, passages, embeddings):
                leaks_by_text[text_idx].append(leak)
        return pa.array(leaks_by_text, pa.list_(leak_type))

    return map_text(
        find_batch_leaks,
        _LEAKS_TYPE,
        SLICE_BYTES * (_SLICES_PER_BATCH if remaining_blocks else 1),
    )


def _verify_candidate(
    item: _BenchmarkItem, window: np.ndarray, cosine: float, search: LeakSearchConfig
) -> _Leak | None:
    if _contains_phrase(window, item.words):
        return _Leak(item.item_id, cosine, 1.0, _contains_phrase(window, item.answer))
    overlap = round(weighted_lcs(item.words, item.weights, window), 9)
    if overlap < min(search.min_overlap, search.min_overlap_with_answer):
        return None
    if (
        weighted_lcs(item.words, item.surprisals, window, gap_cost=1.0)
        < search.min_evidence
    ):
        return None
    has_answer = _contains_phrase(window, item.answer)
    return (
        _Leak(item.item_id, cosine, overlap, has_answer)
        if has_answer or overlap >= search.min_overlap
        else None
    )


def _contains_phrase(text: np.ndarray, phrase: np.ndarray) -> bool:
    return len(text) >= len(phrase) and bool(
        (sliding_window_view(text, len(phrase)) == phrase).all(1).any()
    )
