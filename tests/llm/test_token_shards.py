import zlib
from itertools import accumulate

import numpy as np
import pytest

from plinth.llm.token_shards import TokenShards
from plinth.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    tokenize_texts,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "length, distinct", [(1, 1), (70, 1), (512, 2), (1_025, 256), (5_000, 60_000)]
)
def test_wavelet_matrix_queries_match_uncompressed_sequence(length, distinct):
    tokens = (
        np.random.default_rng(length).integers(3, 3 + distinct, length).astype("<u4")
    )
    original = WaveletMatrix.of(tokens)
    matrix = WaveletMatrix(
        length, original.alphabet, [plane.packed for plane in original.planes]
    )
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in (0, *tokens[:20].tolist()):
        positions = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(positions)
        assert matrix.count(token, length // 2) == (positions < length // 2).sum()
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Shard edge-case and regular rows; return the shards, their path, and (doc_id, tokens) pairs in storage order."""
    rows = edge_case_rows() + [(n, generate_text(5 * n, n)) for n in range(60)]
    path = tmp_path_factory.mktemp("tokens") / "shards"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shards = TokenShards.write(
        with_clashing_columns(documents(spark, rows)),
        str(path),
        end_id=2,
        shard_tokens=2_000,
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    return (
        shards,
        path,
        list(
            zip(
                (doc_id for doc_id, _ in rows),
                tokenize_texts((text for _, text in rows), 2),
            )
        ),
    )


def test_documents_round_trip_in_id_order(corpus):
    shards, _, tokenized_docs = corpus
    starts = accumulate((len(ids) for _, ids in tokenized_docs), initial=0)
    token_bytes = [np.array(ids, "<u4").tobytes() for _, ids in tokenized_docs]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(data), data)
        for (doc_id, ids), start, data in zip(tokenized_docs, starts, token_bytes)
    ]
    assert shards.documents().orderBy("start").collect() == expected


def test_tokens_are_read_counted_and_located_without_decompression(corpus):
    shards, _, tokenized_docs = corpus
    token_rows = [
        (token, doc_id, offset)
        for doc_id, ids in tokenized_docs
        for offset, token in enumerate(ids)
    ]
    token_rows = [(position, *row) for position, row in enumerate(token_rows)]
    assert (
        sorted(shards.tokens_at([-1, *range(0, len(token_rows) + 999, 997)]).collect())
        == token_rows[::997]
    )
    token = token_rows[5][1]
    assert sorted(shards.occurrences(token).collect()) == (
        matches := [row for row in token_rows if row[1] == token]
    )
    assert dict(shards.counts([2, token, 50_000]).collect()) == {
        2: len(tokenized_docs),
        token: len(matches),
        50_000: 0,
    }


def test_each_shard_is_one_file_under_one_byte_per_token(spark, corpus):
    _, path, tokenized_docs = corpus
    files = list(path.glob("*.parquet"))
    assert len(files) == spark.read.parquet(str(path)).count() > 8
    assert max(file.stat().st_size for file in files) < max(
        len(ids) for _, ids in tokenized_docs
    )


def test_empty_corpus_has_no_documents(spark, tmp_path):
    assert (
        TokenShards.write(documents(spark, []), str(tmp_path / "shards"), end_id=2)
        .documents()
        .count()
        == 0
    )
