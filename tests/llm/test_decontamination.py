import functools
import random

import numpy as np
import pyarrow as pa
import pytest

from plinth.llm import decontamination, frames, latent, queries
from plinth.llm.decontamination import (
    LeakSearchConfig,
    weighted_lcs,
    drop_contaminated,
    find_leaks,
)
from plinth.llm.latent import (
    NUM_TERM_BUCKETS,
    LatentSpace,
    split_passages,
    tokenize_words,
    compute_right_singular_vectors,
    hashes_to_term_ids,
    compute_term_weights,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, explain_plan, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def perturb_text(text: str, edit_rate: float, rng: random.Random) -> str:
    """Replace or delete about `edit_rate` of the words and randomly insert filler words."""
    words = (
        (
            rng.choice(["", generate_text(1, rng.random())])
            if rng.random() < edit_rate
            else word
        )
        for word in text.split()
    )
    return " ".join(word + " indeed" * (rng.random() < 0.1) for word in words)


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(1)
    for _ in range(100):
        item, weights, text = (
            rng.integers(0, 5, 8),
            rng.random(8),
            rng.integers(0, 5, rng.integers(12)),
        )

        @functools.cache
        def reference_lcs(i, j):
            if i == len(item) or j == len(text):
                return 0
            return max(
                reference_lcs(i + 1, j),
                reference_lcs(i, j + 1),
                reference_lcs(i + 1, j + 1) + weights[i] * (item[i] == text[j]),
            )

        assert weighted_lcs(item, weights, text) == pytest.approx(reference_lcs(0, 0))


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = random.Random(2)
    terms = split_passages(
        tokenize_words(
            pa.array(
                [perturb_text(generate_text(26, n % 10), 0.2, rng) for n in range(300)]
            )
        )
    ).terms()
    vocabulary = np.union1d(terms, [0])
    idf = (1 + np.arange(NUM_TERM_BUCKETS, dtype=np.float32) % 3) * (
        np.arange(NUM_TERM_BUCKETS) > 0
    )
    matrix = (terms[:, :, None] == vocabulary).sum(1) * idf[vocabulary]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    passages_df = create_df(
        spark, "terms array<int>, mass double", [(row, 1.0) for row in terms.tolist()]
    ).repartition(4)
    vectors = compute_right_singular_vectors(passages_df, idf, vocabulary, 10)
    assert vectors.T @ vectors == pytest.approx(np.eye(10), abs=1e-4)
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(
        np.linalg.svdvals(matrix)[:10], rel=0.02
    )


def test_nystrom_sketch_preserves_gram_matrix_of_all_passages(spark):
    rng = random.Random(9)
    texts = [
        " ".join(f"word{rng.randrange(40)}" for _ in range(n % 90))
        for n in range(9_000)
    ]
    docs = documents(spark, enumerate(texts + [None]))
    weights = compute_term_weights(docs)
    terms = split_passages(tokenize_words(pa.array(texts))).terms()
    vocabulary = np.union1d(terms, [0])
    matrix = (terms[:, :, None] == vocabulary).sum(1) * weights.idf[vocabulary]
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :30]
    sketch = latent.compute_nystrom_sketch(docs, weights.idf, vocabulary[:30], 30)
    assert weights.passages == len(terms)
    assert sketch.T @ sketch == pytest.approx(matrix.T @ matrix, rel=1e-3, abs=1e-3)


def test_latent_space_captures_prefix_shared_by_all_documents(spark, monkeypatch):
    spaces = []
    original_fit = decontamination.fit_space
    prefix = " ".join(f"opening{n}" for n in range(32))
    monkeypatch.setattr(
        decontamination,
        "fit_space",
        lambda *args: spaces.append(original_fit(*args)) or spaces[-1],
    )
    texts = [f"{prefix} {generate_text(100, n)}" for n in range(300)]
    assert (
        find_leak_pairs(
            spark, texts, [generate_text(30, 7_000)], LeakSearchConfig(rank=16)
        )
        == set()
    )
    assert (
        np.linalg.norm(
            spaces[0].embed(split_passages(tokenize_words(pa.array([prefix]))))
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(rank=128, block_bytes=50_000)]
)
def test_retrieval_has_high_recall_on_injected_leaks(spark, search):
    rng = random.Random(3)
    items = [generate_text(rng.randint(12, 70), 10_000 + n) for n in range(400)]
    injected = [perturb_text(items[n], n % 4 / 10, rng) for n in range(300)]
    snippets = enumerate(injected + [""] * 300)
    texts = [
        f"{generate_text(rng.randrange(200), n)} {snippet} {generate_text(50, 1_000 + n)}"
        for n, snippet in snippets
    ]
    docs = documents(spark, enumerate(texts))
    idf = compute_term_weights(docs).idf

    def compute_overlap(item: str, text: str) -> float:
        item_words, text_words = (
            tokenize_words(pa.array([value])).hashes for value in (item, text)
        )
        weights = idf[hashes_to_term_ids(item_words)]
        return weighted_lcs(item_words, weights / weights.sum(), text_words)

    expected = {
        (n, n)
        for n, snippet in enumerate(injected)
        if compute_overlap(items[n], snippet) >= search.min_overlap
    }
    leaks = find_leaks(
        docs, create_df(spark, BENCHMARK_SCHEMA, enumerate(items)), search
    )
    actual = set(
        map(tuple, leaks.selectExpr("doc_id", "explode(leaks.item_id)").collect())
    )
    assert {(n, n) for n in range(0, 300, 4)} <= actual <= {(n, n) for n in range(300)}
    assert len(actual & expected) >= 0.98 * len(expected) > 270


def find_leak_pairs(
    spark,
    texts: list[str],
    items: list[str],
    config: LeakSearchConfig = LeakSearchConfig(),
) -> set[tuple]:
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
        config,
    )
    return set(
        map(tuple, leaks.selectExpr("doc_id", "explode(leaks.item_id)").collect())
    )


def test_finds_all_copies_of_short_and_cjk_items_without_false_positives(spark):
    rng = random.Random(4)

    def generate_cjk_text(length: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(3_000)) for _ in range(length))

    items = [generate_text(4 + n % 9, 20_000 + n) for n in range(600)] + [
        generate_cjk_text(n) for n in range(10, 40)
    ]
    texts = [
        f"{generate_text(n % 200, n)} {items[n] if n < 300 else ''} {generate_text(n % 7 * 30, 5_000 + n)}"
        for n in range(2_000)
    ]
    texts += [
        generate_cjk_text(50) + item + generate_cjk_text(n)
        for n, item in enumerate(items[600:])
    ]
    padded = [f" {text} " for text in texts]
    exact_matches = {
        (doc_id, n)
        for n, item in enumerate(items[:600])
        for doc_id, text in enumerate(padded)
        if f" {item} " in text
    }
    assert len(exact_matches) >= 300
    assert find_leak_pairs(spark, texts, items) == exact_matches | {
        (2_000 + n, 600 + n) for n in range(30)
    }


def test_retrieves_paraphrases_across_item_lengths(spark):
    rng = random.Random(5)
    lengths = (5, 6, 8, 12, 20, 40)
    config = LeakSearchConfig()
    items = [
        generate_text(length, 30_000 + 100 * length + n)
        for length in lengths
        for n in range(100)
    ]
    injected = [perturb_text(item, 0.15, rng) for item in items]
    texts = [
        f"{generate_text(rng.randrange(200), n)} {snippet} {generate_text(50, 1_000 + n)}"
        for n, snippet in enumerate(injected)
    ]
    table = pa.table(
        {"item_id": range(len(items)), "text": items, "answer": [""] * len(items)}
    )
    weighted_items = decontamination._items(
        table, compute_term_weights(documents(spark, enumerate(texts))), config
    )
    snippet_hashes = (
        tokenize_words(pa.array([snippet])).hashes for snippet in injected
    )
    verified = [
        decontamination._verify_candidate(item, hashes, 1, config)
        for item, hashes in zip(weighted_items, snippet_hashes)
    ]

    actual = find_leak_pairs(spark, texts, items)
    assert actual <= {(n, n) for n in range(len(items))}
    is_found = np.array([(n, n) in actual for n in range(len(items))]).reshape(-1, 100)
    is_leak = np.array([leak is not None for leak in verified]).reshape(-1, 100)
    assert ((is_found & is_leak).sum(1) >= 0.95 * is_leak.sum(1)).all() and (
        is_found.sum(1)[2:] >= 90
    ).all()


@pytest.mark.parametrize("scans", [1, 10])
def test_multi_block_search_finds_all_leaks_with_one_fit_and_persists_no_document_text(
    spark, monkeypatch, any_table_size, scans
):
    rng = random.Random(6)
    stashed_columns = []
    original_stash = frames.stash
    fit_calls = []
    original_fit = decontamination.fit_space
    items = [generate_text(30, 40_000 + n) for n in range(60)]
    texts = [
        f"{generate_text(60, n)} {perturb_text(items[n], 0.2, rng)} {generate_text(9, 99 + n)} {items[n - 1]}"
        for n in range(60)
    ]
    monkeypatch.setattr(
        frames,
        "stash",
        lambda df, folder: stashed_columns.append(df.columns)
        or original_stash(df, folder),
    )
    monkeypatch.setattr(
        decontamination,
        "fit_space",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    benchmark_size = len("".join(items))
    config = LeakSearchConfig(
        rank=32,
        block_bytes=benchmark_size // 10 + 1,
        scan_bytes=benchmark_size // scans + 1,
    )
    actual = find_leak_pairs(spark, texts + [None], items, config)
    assert actual == {(n, (n - offset) % 60) for n in range(60) for offset in (0, 1)}
    assert [columns for columns in stashed_columns if "text" in columns] == [
        ["item_id", "text", "answer"]
    ]
    assert sum("document" in columns for columns in stashed_columns) == (
        10 if scans == 10 else 0
    )
    assert len(fit_calls) == 1


def test_large_benchmark_uses_single_scan_and_maintains_recall(spark):
    rng = random.Random(7)
    items = [generate_text(12 + n % 50, 50_000 + n) for n in range(16_000)]
    assert len("".join(items)) > 6 * LeakSearchConfig.block_bytes
    injected = [perturb_text(item, 0.15, rng) for item in items[:300]] + [""] * 700
    texts = [
        f"{generate_text(rng.randrange(200), n)} {snippet} {generate_text(50, 1_000 + n)}"
        for n, snippet in enumerate(injected)
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    assert "Join" not in explain_plan(leaks)
    actual = set(
        map(tuple, leaks.selectExpr("doc_id", "explode(leaks.item_id)").collect())
    )
    assert actual <= {(n, n) for n in range(300)} and len(actual) >= 0.98 * 300


def test_widened_space_preserves_cosine_similarity_of_unseen_passages():
    rng = random.Random(8)
    texts = [perturb_text(generate_text(24, n % 10), 0.3, rng) for n in range(100)]
    passages = split_passages(tokenize_words(pa.array(texts)))
    terms = passages.terms()
    idf = np.minimum(np.arange(NUM_TERM_BUCKETS, dtype=np.float32), 1)
    exact = (terms[:, :, None] == np.setdiff1d(terms, [0])).sum(1).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    embeddings = (
        LatentSpace(
            idf, np.zeros(NUM_TERM_BUCKETS, np.int32), np.zeros((1, 8), np.float32)
        )
        .widened()
        .embed(passages)
    )
    assert np.abs(embeddings @ embeddings.T - exact @ exact.T).mean() < 0.06


def test_flags_loose_paraphrase_only_with_answer_and_ignores_reordered_words(spark):
    words = [f"word{n}" for n in range(20)]
    paraphrase = " ".join(word if n % 5 < 2 else "so" for n, word in enumerate(words))
    texts = [
        f"{paraphrase}: Forty-two.",
        f"{paraphrase}: nobody knows.",
        " ".join(reversed(words)),
        ", ".join(words).upper(),
    ]
    docs = documents(
        spark, enumerate(texts + [generate_text(20, n) for n in range(600)])
    )
    benchmark = create_df(
        spark, f"{BENCHMARK_SCHEMA}, answer string", [(1, " ".join(words), "forty two")]
    )
    assert collect_rows(find_leaks(docs, benchmark), "contaminated")[:4] == [
        True,
        False,
        False,
        True,
    ]


def test_finds_item_with_high_document_frequency(spark):
    item = generate_text(15, -1)
    texts = [
        f"{generate_text(40 + n % 16, 2 + n)} {item * (n % 3 == 0)} {generate_text(40, 999 + n)}"
        for n in range(300)
    ]
    docs = documents(spark, enumerate(texts))
    assert (
        collect_rows(
            find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, [(1, item)])),
            "contaminated",
        )
        == [True, False, False] * 100
    )


def test_handles_edge_case_rows_and_items(spark):
    item = " ".join(dict(edge_case_rows())[905].split()[-30:])
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "naïve")],
    )
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    leaks = find_leaks(docs, benchmark)
    flagged = leaks.filter("contaminated").select(
        "doc_id", "leaks.item_id", "leaks.overlap"
    )
    assert sorted(flagged.collect()) == [(904, [4], [1]), (905, [None, 1], [1, 1])]
    assert_columns_preserved(leaks)
    for config in (
        LeakSearchConfig(),
        LeakSearchConfig(block_bytes=len(item) + 9),
        LeakSearchConfig(scan_bytes=len(item) // 2),
    ):
        clean_df = drop_contaminated(docs, benchmark, config)
        assert (
            clean_df.columns == docs.columns
            and clean_df.count() == len(edge_case_rows()) - 2
        )
    assert drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(edge_case_rows())
    assert drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, "?!")])
    ).count() == len(edge_case_rows())
    assert find_leaks(documents(spark, []), benchmark).collect() == []


def test_benchmark_leaks_query_flags_documents_containing_an_item(spark, data):
    docs, items = (
        queries.read_table(spark, data / "sf0.01", name).collect()
        for name in ("documents", "benchmark")
    )
    expected_ids = {
        doc.doc_id
        for doc in docs
        if any(item.text.upper() in doc.text.upper() for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data / "sf0.01").collect()
        if row.contaminated
    }
    assert flagged_ids == expected_ids != set()
