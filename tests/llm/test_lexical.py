import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from plinth.errors import SettingsError
from plinth.llm import lexical, queries
from plinth.llm.arrays import lengths_to_offsets
from plinth.llm.ball_tree import BallTreeNode, SparseVectors, search
from plinth.llm.lexical import BM25Config, rank_documents
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, run_in_duckdb

ITEM_SCHEMA = "item_id bigint, text string"


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        np.arange(len(matrix)),
        lengths_to_offsets(np.bincount(rows)),
        terms,
        matrix[rows, terms],
    )


def brute_force_ranking(
    rows: list[tuple], items: list[tuple], config: BM25Config = BM25Config()
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    term_freqs = [Counter(tokenize(text)) for _, text in rows]
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text))
    doc_freq = Counter(term for tf in term_freqs for term in tf)
    n_documents = sum(map(bool, term_freqs))
    n_terms = sum(tf.total() for tf in term_freqs)

    def bm25_score(query_terms: set[bytes], tf: Counter) -> int:
        length_norm = (
            100
            - config.b_percent
            + config.b_percent * tf.total() * n_documents // n_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + config.k1_tenths * length_norm))
            for term in query_terms & tf.keys()
        )

    ranked = []
    for item_id, query_terms in terms_by_item.items():
        scores = sorted(
            (-bm25_score(query_terms, tf), doc_id is None, doc_id)
            for (doc_id, _), tf in zip(rows, term_freqs)
        )
        top_k = enumerate(scores[: config.top], 1)
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in top_k
            if neg_score
        ]
    return sort_rows(ranked)


def test_scores_never_exceed_node_upper_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 10**6, (64, 12)) * (
        rng.random((64, 12)) < 0.6
    ) + np.eye(64, 12, dtype=int)
    vectors[40:] = vectors[0]
    query_matrix = rng.integers(1, 25_000, (30, 12))

    def check_subtree(node: BallTreeNode, query_vectors: SparseVectors) -> None:
        query_vectors = query_vectors.on(node.held)
        node_vectors = vectors[node.vectors.labels]
        assert (
            ((node_vectors[:, node_vectors.any(axis=0)] - node.centre) ** 2).sum(axis=1)
            <= node.radius**2
        ).all()
        assert (node.scores(query_vectors) == query_matrix @ node_vectors.T).all()
        assert (
            node.upper_bounds(query_vectors)
            >= (query_matrix @ node_vectors.T).max(axis=1)
        ).all()
        for child in node.halves() if len(node_vectors) > 1 else ():
            check_subtree(child, query_vectors)

    check_subtree(
        BallTreeNode(to_sparse_vectors(vectors), 12), to_sparse_vectors(query_matrix)
    )


def test_radius_bound_can_be_tighter_than_per_term_max_bound():
    node = BallTreeNode(to_sparse_vectors(1_000 + 500 * np.eye(16, dtype=int)), 16)
    (bound,) = node.upper_bounds(to_sparse_vectors(np.ones((1, 16), int)))
    assert 16_500 <= bound < 18_500 < node.peaks.sum()


def test_search_prunes_most_vectors_when_clustered_by_topic():
    rng = np.random.default_rng(2)
    topics = np.kron(np.eye(20, dtype=int), np.ones(10, int))
    vectors = topics[rng.integers(0, 20, 5_000)] * rng.integers(
        10**5, 10**6, (5_000, 200)
    )
    query_matrix = topics * rng.integers(1, 9_000, (20, 200))
    top_scores = np.ones((20, 5), np.int64)
    leaves = list(
        search(
            BallTreeNode(to_sparse_vectors(vectors), 200),
            to_sparse_vectors(query_matrix),
            top_scores,
            leaf_size=16,
        )
    )
    assert (np.sort(top_scores) == np.sort(query_matrix @ vectors.T)[:, -5:]).all()
    assert sum(leaf.scored for leaf in leaves) < 0.15 * 20 * 5_000


@pytest.mark.parametrize(
    "ranking",
    [
        BM25Config(),
        BM25Config(
            top=3, k1_tenths=12, b_percent=100, leaf_documents=2, block_terms=150
        ),
    ],
    ids=["default", "deep trees and several blocks"],
)
def test_ranking_matches_brute_force(spark, ranking):
    rows = [
        (n, generate_text(30, 1) if n % 3 == 0 else generate_text(1 + n % 90, n))
        for n in range(600, 0, -1)
    ]
    items = [
        (0, generate_text(30, 1)),
        *((n, generate_text(1 + n % 25, 7 * n)) for n in range(1, 40)),
    ]
    result = rank_documents(
        documents(spark, rows), create_df(spark, ITEM_SCHEMA, items), ranking
    )
    assert sort_rows(result.collect()) == brute_force_ranking(rows, items, ranking)


def test_top_k_threshold_carries_over_between_trees_in_a_task(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rows = [
        (-n, "tied words" if n % 2 else generate_text(9, n) if n < 200 else "other")
        for n in range(400)
    ]
    items = [(1, "tied"), (2, generate_text(9, 4)), (3, "ce words")]
    config = BM25Config(top=4, leaf_documents=4)
    result = rank_documents(
        documents(session, rows, 1), create_df(session, ITEM_SCHEMA, items), config
    )
    assert sort_rows(result.collect()) == brute_force_ranking(rows, items, config)


def test_handles_edge_case_rows_and_queries(spark):
    rows = [*edge_case_rows(), (1, "GRÖSSE größe_X, 3.5"), (2, generate_text(70, 907))]
    items = [
        (1, "größe GRößE x-5"),
        (2, None),
        (3, ""),
        (4, "unheard"),
        (5, generate_text(2_000, 905)),
        (6, "🙂 東京は晴れ"),
    ]
    items += [
        (None, generate_text(70, 907)),
        (7, generate_text(9, 912)),
        (7, generate_text(9, 912)),
        (7, "x" * 3_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    items_df = with_clashing_columns(create_df(spark, ITEM_SCHEMA, items))
    result = rank_documents(docs, items_df)
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sort_rows(result.collect()) == brute_force_ranking(rows, items)
    assert rank_documents(documents(spark, []), items_df).collect() == []
    assert (
        rank_documents(documents(spark, [(1, None), (2, "?")]), items_df).collect()
        == []
    )
    assert rank_documents(docs, create_df(spark, ITEM_SCHEMA, [])).collect() == []


def test_term_in_every_document_has_zero_idf(spark):
    docs = documents(spark, [(n, "the" if n else "the end") for n in range(600)])
    result = rank_documents(
        docs, create_df(spark, ITEM_SCHEMA, [(1, "the"), (2, "the end")])
    )
    assert result.select("item_id", "rank", "doc_id").collect() == [(2, 1, 0)]


def test_length_norm_is_exact_for_long_documents_in_large_corpus(spark):
    n_documents = 5 * 10**10 + 1
    n_terms = 17 * 10**12 + 3
    lengths = [0, 1, 339, 340, 341, 10**7, 2**31]
    lengths_df = create_df(spark, "length bigint", [(length,) for length in lengths])
    result = lengths_df.selectExpr(
        "length", lexical._bm25_length_norm(BM25Config(), n_documents, n_terms)
    )
    assert sorted(result.collect()) == [
        (n, 20 * (50 + 50 * n * n_documents // n_terms)) for n in lengths
    ]


def test_rejects_invalid_config():
    for kwargs in ({"top": 0}, {"b_percent": 101}, {"k1_tenths": -1}):
        with pytest.raises(SettingsError):
            BM25Config(**kwargs)


def test_lexical_search_query_matches_reference_sql(spark, data):
    reference_sql = Path(lexical.__file__).with_name("lexical_search.sql").read_text()
    assert_same_rows(
        queries.lexical_search(spark, data / "sf0.01"),
        run_in_duckdb(reference_sql, data / "sf0.01"),
    )
