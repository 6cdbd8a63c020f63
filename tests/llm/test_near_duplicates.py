import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from plinth.llm import near_duplicates, queries
from plinth.llm.components import connected_components
from plinth.llm.frames import working_tables
from plinth.llm.minhash import PI_MULTIPLIERS, SIGMA_MULTIPLIERS, MinHashConfig, permute
from plinth.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    assert_columns_preserved,
    brute_force_components,
    documents,
    apply_random_edits,
    find_connected_components,
    sort_rows,
    edge_case_rows,
    generate_text,
    generate_templated_pages,
    with_clashing_columns,
)
from tests.support import create_df


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    return sort_rows(
        (*row, row[0] == row[2]) for row in brute_force_components(rows, 5, 75)
    )


def borderline_rows() -> list[tuple]:
    """Return near-duplicates around the similarity threshold, a chain of edits, and short texts sharing a line."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(90, n % 2), rng.randint(1, 4), rng)
        for n in range(240)
    ] + [generate_text(80, 5)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        f"{generate_text(14, 6)}\n{generate_text(n % 5, 10 + n)}" for n in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_minhash_signature_uses_circular_shifts_of_one_permutation():
    hashes = np.random.default_rng(1).integers(0, 2**63, 50).astype(np.uint64)
    positions = permute(hashes.astype(np.uint32), SIGMA_MULTIPLIERS).astype(np.int64)
    expected = [
        permute(((positions - shift) % 2**32).astype(np.uint32), PI_MULTIPLIERS).min()
        for shift in range(128)
    ]
    assert MinHashConfig().signatures(hashes, np.array([0, 0, 50])).tolist() == [
        [0] * 128,
        expected,
    ]
    assert (
        len(np.unique(permute(np.arange(2**20, dtype=np.uint32), PI_MULTIPLIERS)))
        == 2**20
    )


@pytest.mark.parametrize("size", [7, 140])
def test_signature_and_band_collision_rates_match_independent_hashes(size):
    hashes = (
        np.random.default_rng(2)
        .integers(0, 2**63, (2_000, size * 8 // 7))
        .astype(np.uint64)
    )
    minhash = MinHashConfig()
    offsets = size * np.arange(2_001)
    left, right = (
        minhash.signatures(side.ravel(), offsets)
        for side in (hashes[:, :size], hashes[:, -size:])
    )
    shared_bands = (minhash.buckets(left) == minhash.buckets(right)).sum(1)
    assert (left == right).mean() == pytest.approx(0.75, abs=0.005)
    assert (
        shared_bands.mean() == pytest.approx(32 * 0.75**4, rel=0.03)
        and shared_bands.min() > 0
    )
    assert shared_bands.var() == pytest.approx(32 * 0.75**4 * (1 - 0.75**4), rel=0.15)


@pytest.mark.parametrize("links_per_task", [25, 1_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((99, n) for n in range(60, 100))]
    edges += [rng.sample(range(100, 200), 2) for _ in range(60)]
    with working_tables(spark) as store:
        actual = connected_components(
            create_df(spark, "a bigint, b bigint", edges), store, links_per_task
        ).collect()
    assert sorted(actual) == [
        (n, min(component))
        for n, component in enumerate(find_connected_components(200, edges))
        if n != min(component)
    ]


def test_groups_match_brute_force(spark):
    rows = borderline_rows()
    assert sort_rows(
        find_near_duplicate_groups(documents(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows)


def test_groups_are_independent_of_hub_selection(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_HUB", "min_by(node, (company, node))")
    monkeypatch.setattr(near_duplicates, "_FEW_OUTSIDE", 0)
    rows = borderline_rows()
    assert sort_rows(
        find_near_duplicate_groups(documents(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows)


def test_templated_texts_need_few_comparisons_per_document(spark, comparisons):
    template = generate_text(94, 1)
    rows = [
        (n, " ".join([template, *(f"own{n}.{k}" for k in range(5 + n % 40))]))
        for n in range(4_000)
    ]
    groups = find_near_duplicate_groups(documents(spark, rows))
    # Any two texts share 90 shingles, so they match if they have at most 30 unshared shingles in total.
    assert sorted(groups.select("doc_id", "component_id").collect()) == [
        (n, n * (n % 40 > 20)) for n in range(4_000)
    ]
    assert sum(comparisons) < 5 * len(rows)


def test_templated_pages_are_grouped_exactly_with_subquadratic_comparisons(
    spark, comparisons
):
    for rows in (
        generate_templated_pages(600, slots=20),
        generate_templated_pages(1_000),
    ):
        assert sort_rows(
            find_near_duplicate_groups(documents(spark, rows)).collect()
        ) == brute_force_near_duplicates(rows)
    comparison_ratios = []
    for n_pages in (2_000, 4_000):
        comparisons.clear()
        find_near_duplicate_groups(documents(spark, generate_templated_pages(n_pages)))
        comparison_ratios.append(sum(comparisons) / (n_pages * (n_pages - 1) / 2))
    assert comparison_ratios[1] < 0.7 * comparison_ratios[0] < 0.03


def test_handles_edge_case_rows_and_boundary_conditions(spark):
    boundary_texts = [
        "a b c d e f g",
        "A b\tc\nd e f g h",
        "a b c d e f x",
        "One two",
        "one  TWO",
        "two one",
        "É",
        "é",
    ]
    boundary_texts.append(generate_text(70, 907))
    rows = edge_case_rows() + list(enumerate(boundary_texts))
    docs = with_clashing_columns(documents(spark, rows))
    assert sort_rows(
        find_near_duplicate_groups(docs).collect()
    ) == brute_force_near_duplicates(rows)
    deduplicated_df = drop_near_duplicates(docs)
    duplicate_rows = {
        (1, boundary_texts[1]),
        (4, boundary_texts[4]),
        (None, boundary_texts[8]),
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        set(rows) - duplicate_rows
    )
    assert_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_near_dedup_query_matches_brute_force(spark, data):
    table = pq.read_table(data / "sf0.001/documents.parquet")
    expected = brute_force_near_duplicates(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert sort_rows(queries.near_dedup(spark, data / "sf0.001").collect()) == expected
