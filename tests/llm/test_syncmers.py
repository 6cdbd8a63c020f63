import json

import pytest

from plinth.errors import SettingsError
from plinth.functions.sql import project
from plinth.llm.syncmers import (
    SyncmerConfig,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, explain_plan, collect_rows

PAIR_SCHEMA = "n int, a string, b string"


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(3, 2), SyncmerConfig(7, 2, "character")]
)
def test_anchors_are_kmers_with_min_smer_at_either_end(spark, syncmers):
    text = generate_text(300, 1) + " la la la la la la la la la la la la 🙂 é"
    symbols = text.split() if syncmers.symbol == "word" else list(text)
    pairs_df = create_df(spark, "a string, b string", zip(symbols, symbols[1:]))
    smer_hashes = [
        smer_hash for (smer_hash,) in pairs_df.selectExpr("hash(a, b)").collect()
    ]
    windows = (
        smer_hashes[pos : pos + syncmers.k - 1]
        for pos in range(len(symbols) - syncmers.k + 1)
    )
    expected = [
        pos
        for pos, hashes in enumerate(windows)
        if min(hashes) in (hashes[0], hashes[-1])
    ]

    row = fingerprint_documents(documents(spark, [(1, text)]), syncmers).first()
    assert [anchor.position for anchor in row.anchors] == expected
    kmer_hash_pairs = {
        (tuple(symbols[pos : pos + syncmers.k]), kmer_hash)
        for pos, kmer_hash in row.anchors
    }
    assert (
        len(kmer_hash_pairs)
        == len(dict(kmer_hash_pairs))
        == len({kmer_hash for _, kmer_hash in kmer_hash_pairs})
    )
    assert json.loads(row.fingerprint) == {
        str(pos): kmer_hash for pos, kmer_hash in row.anchors
    }


def test_passage_anchors_are_position_independent(spark):
    syncmers = SyncmerConfig(12, 5)
    passage = generate_text(2 * syncmers.k - syncmers.s - 1, 2)
    texts = [
        (
            n,
            f"{generate_text(40, n)} {passage}",
            f"{generate_text(n, 100 + n)}\n{passage} {generate_text(9, 3)}",
        )
        for n in range(10, 30)
    ]
    anchors_df = project(
        create_df(spark, PAIR_SCHEMA, texts),
        "n",
        l=syncmers.anchors("a"),
        r=syncmers.anchors("b"),
    )
    for n, matches in collect_rows(
        project(anchors_df, "n", matches=matching_positions("l", "r"))
    ):
        assert {match["left"] - match["right"] for match in matches} == {40 - n}


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(1_000, seed) for seed in range(3))
    pairs_df = create_df(
        spark,
        PAIR_SCHEMA,
        [(0, a, a), (1, f"{a} {b}", f"{a} {c}"), (2, a, b), (3, None, "")],
    )
    anchors_df = project(
        pairs_df, "n", l=SyncmerConfig().anchors("a"), r=SyncmerConfig().anchors("b")
    )
    assert collect_rows(
        project(anchors_df, "n", near=jaccard_similarity("l", "r")), "near"
    ) == [1, pytest.approx(1 / 3, abs=0.05), 0, 1]


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, "東京は晴れで大阪は雨です" * 3)]
    result_df = fingerprint_documents(with_clashing_columns(documents(spark, rows)))
    anchors = {row.doc_id: row.anchors for row in result_df.collect()}
    assert [len(anchors[doc_id]) for doc_id in (901, 902, 903, 906)] == [0, 0, 0, 1]
    assert (
        len(anchors[905]) == pytest.approx(30_000 * 2 / 9, rel=0.1)
        and len(anchors[1]) > 1
    )
    assert result_df.select("fingerprint").distinct().count() == len(
        {(text or "").strip() for _, text in rows}
    )
    assert_columns_preserved(result_df)
    assert "Python" not in explain_plan(result_df)
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_smer_must_be_shorter_than_kmer():
    with pytest.raises(SettingsError):
        SyncmerConfig(4, 4)
