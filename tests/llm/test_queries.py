"""Test built-in queries on the sample corpora: sharding, sequence packing, and some with a reference SQL query."""

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from plinth.llm import queries
from plinth.llm.sharding import MAX_SHARD_BYTES
from tests.llm.support import tokenize_texts
from tests.support import assert_same_rows, run_in_duckdb


@pytest.fixture(scope="module")
def corpus(data) -> pd.DataFrame:
    return pd.read_parquet(data / "sf0.001/documents.parquet").sort_values("doc_id")


def test_token_shards_contain_every_document_in_order(spark, data, corpus):
    result = (
        queries.token_shards(spark, data / "sf0.001").toPandas().sort_values("start")
    )
    tokenized_docs = tokenize_texts(corpus.text, queries.SHARD_END_ID)
    assert result.doc_id.tolist() == corpus.doc_id.tolist()
    assert result.ids_crc32.tolist() == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in tokenized_docs
    ]
    assert (result.start + result.n_tokens).tolist() == np.cumsum(
        list(map(len, tokenized_docs))
    ).tolist()


def test_packing_uses_near_optimal_sequence_count(spark, data, corpus):
    pieces = queries.packed_sequences(spark, data / "sf0.001").toPandas()
    lengths = list(map(len, tokenize_texts(corpus.text, queries.SEQUENCE_END_ID)))
    assert pieces.groupby("doc_id").length.sum().tolist() == lengths
    assert pieces.sequence_id.nunique() <= np.ceil(sum(lengths) / 2_048) + 1


def test_hash_shards_contain_every_document_once(spark, data, corpus):
    result = (
        queries.hash_shards(spark, data / "sf0.001").toPandas().sort_values("doc_id")
    )
    assert result.n_bytes.tolist() == [len(text.encode()) for text in corpus.text]
    assert result.groupby("shard").n_bytes.transform("sum").equals(result.shard_bytes)
    assert result.shard_bytes.max() <= MAX_SHARD_BYTES


@pytest.mark.parametrize(
    ("query", "finding"),
    [
        (queries.jaccard_classes, "component_id != doc_id"),
        (queries.spelling_variants, "root != word"),
    ],
)
def test_query_matches_reference_sql(spark, data, query, finding):
    reference_sql = (
        Path(queries.__file__)
        .with_name(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    result = query(spark, data / "sf0.01")
    assert not result.where(finding).isEmpty()
    assert_same_rows(result, run_in_duckdb(reference_sql, data / "sf0.01"))
