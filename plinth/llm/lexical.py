"""Rank all documents against a table of queries using integer BM25 scores.

A score is the dot product of the query's term weights and the document's saturated term frequencies.
Texts are scanned once into sparse vectors restricted to the query terms. Each task then searches its own
partition, using one ball tree per batch, and emits only its local top k per query. Queries are processed
in blocks of bounded size, so their number is unlimited and the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plinth.errors import SettingsError
from plinth.functions.sql import Sql, derive_columns, project, aggregate_by
from plinth.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    cumcount_sorted,
    split_batches,
    value_counts_per_row,
)
from plinth.llm.ball_tree import BallTreeNode, SparseVectors, search
from plinth.llm.frames import materialize, sum_batches, working_tables
from plinth.llm.words import ALPHANUMERIC, split_words

# Number of hash bits used to filter out terms that appear in no query. False positives are dropped later.
_PREFILTER_BITS = 22

_MATCH_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class BM25Config:
    """BM25 scoring parameters and the number of results per query.

    For N documents with L terms in total, a term with document frequency df has weight floor(1000 ln((2N + 2) / (2df + 1))).
    If it occurs tf times in a document of n terms, its contribution to the score is that weight times

        10**9 tf div (1000 tf + k1_tenths (100 - b_percent + b_percent n N div L)).
    """

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    leaf_documents: int = 64
    # Approximate number of query terms a task holds in memory at once.
    block_terms: int = 2**15

    def __post_init__(self):
        if (
            min(self.top, self.leaf_documents, self.block_terms) < 1
            or self.k1_tenths < 0
        ):
            raise SettingsError(
                "a ranking needs top, leaf_documents and block_terms from 1, and k1_tenths from 0"
            )
        if not 0 <= self.b_percent <= 100:
            raise SettingsError("b_percent must be from 0 to 100")


def rank_documents(
    docs: DataFrame, queries: DataFrame, config: BM25Config = BM25Config()
) -> DataFrame:
    """Return the top documents with a positive score for each query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Texts are never
    truncated, and query terms are deduplicated. Ranks start at 1; ties are broken by ascending doc_id, nulls
    last. Every row of `docs` is a separate document, so duplicate rows are each counted and ranked. Rows of
    `queries` with the same id, including null, are merged into one query. Null and empty texts have no terms and
    match nothing, and the result is empty if either table is empty. Other columns are ignored.
    """
    with working_tables(docs.sparkSession) as store:
        query_counts = _count_terms(
            project(queries, "text", id="bigint(item_id)"),
            np.ones(2**_PREFILTER_BITS, bool),
        )
        query_terms = store(
            project(query_counts, item_id="id", term="explode(terms)").distinct()
        )
        doc_counts = store(
            _count_terms(
                project(docs, "text", id="bigint(doc_id)"), _screen(query_terms)
            )
        )
        n_documents, n_terms = aggregate_by(
            doc_counts, [], n="count_if(length > 0)", terms="sum(length)"
        ).first()

        doc_freqs = aggregate_by(
            project(doc_counts, term="explode(terms)"), ["term"], df="count(*)"
        )
        idf_expr = f"floor(1000 * ln({2 * n_documents + 2}D / (2 * df + 1)))"
        weighted_terms = store(
            derive_columns(query_terms.join(doc_freqs, "term"), weight=idf_expr).filter(
                "weight > 0"
            )
        )

        doc_vectors = project(
            doc_counts,
            "id",
            "terms",
            "counts",
            damping=_bm25_length_norm(config, n_documents, n_terms),
        )
        n_blocks = max(math.ceil(weighted_terms.count() / config.block_terms), 1)
        block_matches = (
            _search(
                doc_vectors,
                weighted_terms.filter(
                    f"pmod(xxhash64(item_id), {n_blocks}) = {block_id}"
                ).toArrow(),
                config,
            )
            for block_id in range(n_blocks)
        )
        ranked_blocks = [
            store(_global_top_k(matches, config.top)) for matches in block_matches
        ]
        return materialize(reduce(DataFrame.union, ranked_blocks))


def _bm25_length_norm(config: BM25Config, n_documents: int, n_terms: int) -> Sql:
    """Return SQL for the BM25 length normalisation term. Uses decimals, as b_percent n N can overflow 64 bits on billions of documents."""
    relative_length = (
        f"{config.b_percent * n_documents}BD * length DIV {n_terms or 1}BD"
    )
    return f"{config.k1_tenths} * ({100 - config.b_percent} + {relative_length})"


def _count_terms(texts: DataFrame, prefilter: np.ndarray) -> DataFrame:
    """Return each row's id, `length` in terms, and the hashes (`terms`) and `counts` of terms that pass the prefilter."""
    packed_prefilter = np.packbits(prefilter)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefilter_mask = np.unpackbits(packed_prefilter).view(bool)
        for batch in split_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
            hashes = words.hashes.view(np.int64)
            candidate_idx = np.flatnonzero(
                prefilter_mask[hashes >> (64 - _PREFILTER_BITS)]
            )
            terms, offsets, counts = value_counts_per_row(
                hashes[candidate_idx], np.searchsorted(candidate_idx, words.bounds)
            )
            list_columns = {
                "terms": to_list_array(terms, offsets),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
            yield pa.record_batch(
                {"id": batch["id"], "length": np.diff(words.bounds), **list_columns}
            )

    return texts.mapInArrow(
        count_batches,
        "id bigint, length bigint, terms array<bigint>, counts array<int>",
    )


def _screen(query_terms: DataFrame) -> np.ndarray:
    def build_batch_mask(batch: pa.RecordBatch) -> np.ndarray:
        mask = np.zeros(2**_PREFILTER_BITS, bool)
        mask[batch["term"].to_numpy() >> (64 - _PREFILTER_BITS)] = True
        return mask

    return sum_batches(
        query_terms.select("term"), build_batch_mask, np.zeros(2**_PREFILTER_BITS, bool)
    )


def _search(
    doc_vectors: DataFrame, query_block: pa.Table, config: BM25Config
) -> DataFrame:
    """Return each partition's top documents per query, for a block of (item_id, term, weight) rows."""
    if not query_block.num_rows:
        return doc_vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    query_block = query_block.sort_by("item_id")
    item_ids, lengths = query_block["item_id"].value_counts().flatten()
    vocabulary, term_ids = np.unique(
        query_block["term"].to_numpy(), return_inverse=True
    )
    queries = SparseVectors(
        np.arange(len(item_ids)),
        lengths_to_offsets(lengths.to_numpy()),
        term_ids,
        query_block["weight"].to_numpy(),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.ones((len(item_ids), config.top), np.int64)
        candidates = []
        for batch in batches:
            documents = _compute_impact_vectors(batch, vocabulary)
            if not len(documents.labels):
                continue
            for hits in search(
                BallTreeNode(documents, len(vocabulary)),
                queries,
                top_scores,
                config.leaf_documents,
            ):
                doc_ids = batch["id"].take(hits.vectors)
                candidates.append(
                    pa.table(
                        {"query": hits.queries, "doc_id": doc_ids, "score": hits.scores}
                    )
                )
                if sum(map(len, candidates)) > 4 * top_scores.size:
                    candidates = [_local_top_k(candidates, config.top)]
        if candidates:
            matches = _local_top_k(candidates, config.top)
            yield from matches.set_column(
                0, "item_id", item_ids.take(matches["query"])
            ).to_batches()

    return doc_vectors.mapInArrow(search_partition, _MATCH_SCHEMA)


def _compute_impact_vectors(
    batch: pa.RecordBatch, vocabulary: np.ndarray
) -> SparseVectors:
    """Return saturated term frequencies over the vocabulary, labelled by row index. Rows with no such terms are omitted."""
    lengths = pc.list_value_length(batch["terms"]).to_numpy()
    counts = batch["counts"].flatten().to_numpy().astype(np.int64)
    impacts = (
        10**9
        * counts
        // (1000 * counts + np.repeat(batch["damping"].to_numpy(), lengths))
    )
    oov_id = len(vocabulary)
    term_ids = (
        pc.index_in(batch["terms"].flatten(), pa.array(vocabulary))
        .fill_null(oov_id)
        .to_numpy()
    )
    return SparseVectors(
        np.arange(len(batch)), lengths_to_offsets(lengths), term_ids, impacts
    ).on(np.arange(oov_id + 1) < oov_id)


def _local_top_k(matches: list[pa.Table], k: int) -> pa.Table:
    sort_keys = [
        ("query", "ascending"),
        ("score", "descending"),
        ("doc_id", "ascending"),
    ]
    ranked = pa.concat_tables(matches).sort_by(sort_keys)
    return ranked.filter(cumcount_sorted(ranked["query"].to_numpy()) < k)


def _global_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top k matches per query. Every task emits matches for a query, so a salted first pass limits the final task's input."""
    n_salt_buckets = math.isqrt(
        int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    for partition_keys in (
        f"item_id, pmod(xxhash64(doc_id), {n_salt_buckets})",
        "item_id",
    ):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, doc_id NULLS LAST)"
        matches = project(
            matches, "item_id", rank=rank_expr, doc_id="doc_id", score="score"
        ).filter(f"rank <= {k}")
    return matches
