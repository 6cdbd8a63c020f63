import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plinth.errors import SettingsError
from plinth.llm.arrays import chunk_by_bytes
from plinth.llm.frames import bisect_left_expr, sum_batches, working_tables
from plinth.llm.labels import IS_HELD_OUT, get_training_labels
from plinth.llm.tokens import load_encoder
from plinth.llm.words import ALPHANUMERIC, NOT_SPACE, fold, split_words
from plinth.sources.files import Folder
from tests.llm.support import edge_case_rows, tokenize_texts, tokenizer_path
from tests.support import create_df


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aaabé\0 \n\x0b", max_size=40), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], NOT_SPACE)
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    all_words = [word for text in expected for word in text]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_folding_ignores_case_and_punctuation():
    words = split_words(
        fold(pa.array(["«Größe»—ÉTÉ,\xa0ok…", "GRÖSSE été OK"])), ALPHANUMERIC
    )
    assert words.hashes[:3].tolist() == words.hashes[3:].tolist()


def test_chunks_cover_all_rows_without_splitting_long_text():
    assert list(chunk_by_bytes(pa.array(["ab", None, "cd", "efghij", "", "k"]), 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr("plinth.llm.tokens._MEMORY_WORDS", 5_000)
    fragments = [
        *"   \n\n\t\r\xa0\u2003\u3000\x85\x1c\0.,!'<|1é×東🙂",
        "the",
        "Word",
        "'s",
        "'ll",
        "ß",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6_000)]
    texts += [text for _, text in edge_case_rows()]
    encoder = load_encoder(spark, tokenizer_path(name))
    actual = []
    for start in range(0, len(texts), 500):
        ids, offsets = encoder.encode(pa.array(texts[start : start + 500]), 7)
        actual += [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == tokenize_texts(texts, 7, name)


def test_load_encoder_requires_configured_tokenizer(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SettingsError):
        load_encoder(spark)


def test_binary_search_counts_smaller_elements(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(18)
        for value in range(-1, 2 * size + 1)
    ]
    actual = (
        create_df(spark, "sorted array<int>, value int", cases)
        .selectExpr(bisect_left_expr("sorted", "value"))
        .collect()
    )
    assert [count for (count,) in actual] == [
        sum(x < value for x in values) for values, value in cases
    ]


def test_sum_batches_handles_results_spanning_multiple_chunks(spark):
    def compute_histogram(batch):
        return np.bincount(batch["id"].to_numpy() * 1_000, minlength=300_000).reshape(
            3, -1
        )

    total = sum_batches(
        spark.range(0, 300, 1, 4), compute_histogram, np.zeros((3, 100_000), np.int64)
    )
    assert np.flatnonzero(total).tolist() == list(range(0, 300_000, 1_000))


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert Folder(spark, file).exists()
    assert not Folder(spark, file).exists()


def test_training_labels_exclude_held_out_and_invalid_rows(spark):
    held_out_ids = {
        row.doc_id
        for row in spark.range(20).toDF("doc_id").filter(IS_HELD_OUT).collect()
    }
    a, b, c, d = sorted(set(range(20)) - held_out_ids)[:4]
    rows = [
        (min(held_out_ids), 1),
        (None, 1),
        (a, 1),
        (a, 1),
        (a, None),
        (b, 0),
        (b, 1),
        (c, 7),
        (d, 0),
    ]
    labels_df = create_df(spark, "doc_id bigint, toxic int", rows)
    assert sorted(get_training_labels(labels_df, "toxic").collect()) == [(a, 1), (d, 0)]


@pytest.mark.parametrize("partitions", ["8", "100"])
def test_sum_batches_aggregates_partial_sums_in_one_or_two_stages(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = session.range(0, 300_000, 1, 24)
    num_bins = 200_000
    total = sum_batches(
        df,
        lambda batch: np.bincount(
            batch["id"].to_numpy() % num_bins, minlength=num_bins
        ),
        np.zeros(num_bins),
    )
    assert total.tolist() == [2] * 100_000 + [1] * 100_000
