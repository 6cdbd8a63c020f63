import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plinth.llm import queries
from plinth.llm.repeats import remove_repeats
from plinth.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each row by counting every sliding window of `width` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[hash(text[start : start + width])] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(results)


def outcome(result) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result.collect()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(b"\0aaab\xff"), max_size=60).map(bytes), st.integers(1, 70)
)
def test_suffix_and_lcp_arrays_are_correct_to_given_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)
    expected_lcp = [
        max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("width, block_bytes", [(2, 50), (12, 300), (17, 2**19)])
def test_matches_brute_force_on_two_letter_alphabets(spark, width, block_bytes):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices("aé" if n % 4 else "aaaaab", k=rng.randrange(70))))
        for n in range(60)
    ]
    assert outcome(
        remove_repeats(documents(spark, rows), width, block_bytes)
    ) == brute_force_remove_repeats(rows, width)


def test_frequent_passage_is_matched_across_blocks(spark):
    shared_passage = generate_text(60, 1)[:150]
    contexts = [generate_text(20, seed) for seed in range(2, 42)]
    rng = random.Random(0)
    rows = [
        (n, rng.choice(contexts) + shared_passage + generate_text(20, 100 + n % 70))
        for n in range(80)
    ]
    expected = brute_force_remove_repeats(rows, 200)
    assert 0 < sum(bool(spans) for _, spans, _ in expected) < 80
    assert (
        outcome(remove_repeats(documents(spark, rows), block_bytes=2_000)) == expected
    )


def test_handles_edge_case_rows_and_boundary_conditions(spark):
    a, b, c = (generate_text(80, seed)[:200] for seed in range(3))
    boundary_texts = [
        f"<{a}>",
        f"[{a}]",
        f"<{b[:199]}>",
        f"[{b[:199]}]",
        c[:100],
        c[100:],
        c,
        "y" * 200,
        "z" * 201,
    ]
    rows = edge_case_rows() + list(enumerate(boundary_texts))
    result = remove_repeats(with_clashing_columns(documents(spark, rows)))
    assert outcome(result) == brute_force_remove_repeats(rows, 200)
    kept_text_by_id = dict(result.select("doc_id", "kept_text").collect())
    assert [kept_text_by_id[n] for n in (0, 2, 6, 7, 8, 901, 912)] == [
        "<>",
        boundary_texts[2],
        c,
        "y" * 200,
        "",
        "",
        "",
    ]
    assert_columns_preserved(result)
    assert remove_repeats(documents(spark, [])).count() == 0


def test_substring_dedup_query_matches_brute_force(spark, data):
    table = pq.read_table(data / "sf0.001/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (
            doc_id,
            len(kept_bytes) + (n_removed := sum(end - start for start, end in spans)),
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_remove_repeats(rows, 200)
    ]
    assert sort_rows(
        queries.substring_dedup(spark, data / "sf0.001").collect()
    ) == sort_rows(expected)
