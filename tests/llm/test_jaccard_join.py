import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from plinth.errors import SettingsError
from plinth.llm import linking, queries
from plinth.llm.arrays import lengths_to_offsets, splitmix64
from plinth.llm.jaccard_join import (
    JaccardJoinConfig,
    find_similarity_clusters,
    find_similar_pairs,
)
from plinth.sources.scratch import stash
from tests.llm.support import (
    brute_force_components,
    documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    generate_text,
    shingle_sets,
    generate_templated_pages,
    with_clashing_columns,
)
from tests.support import create_df, explain_plan


def compute_buckets(
    sets: list[set[int]], config: JaccardJoinConfig, scale: int
) -> list[dict[int, int]]:
    """Return, for each set, a mapping from bucket to the set's remaining token count in that bucket."""
    doc_freq = Counter(token for token_set in sets for token in token_set)
    shared_tokens = [
        [token for token in token_set if doc_freq[token] > 1] for token_set in sets
    ]
    flat_tokens = [token for token_list in shared_tokens for token in token_list]
    tokens = splitmix64(np.array(flat_tokens, np.uint64)).view(np.int64)
    counts = np.array([doc_freq[token] for token in flat_tokens])
    sizes = np.array(list(map(len, sets)))
    buckets = [{} for _ in sets]
    entries = config.combinations(
        tokens,
        counts,
        lengths_to_offsets(list(map(len, shared_tokens))),
        sizes,
        np.full(len(sets), scale),
    )
    for row, bucket, remaining in zip(*entries):
        assert bucket not in buckets[row]
        buckets[row][bucket] = remaining
    return buckets


def borderline_rows() -> list[tuple]:
    """Return near-duplicates around the similarity threshold, a chain of edits, and short texts sharing a line."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(
            generate_text(120 + n % 2 * 10, n % 2), rng.randint(1, 3), rng
        )
        for n in range(240)
    ] + [generate_text(80, 5)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        f"{generate_text(30, 6)}\n{generate_text(n % 5, 10 + n)}" for n in range(80)
    ]
    texts += [
        generate_text(200, 7) + f" {generate_text(n, 8)}" for n in range(0, 120, 11)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [60, 75, 90, 100])
@pytest.mark.parametrize("limits", [(), (1, 1), (10, 30), (5, 20, 35)])
def test_similar_sets_share_a_bucket_with_valid_overlap_bound(percent, limits):
    rng = random.Random(percent)
    config = JaccardJoinConfig(min_percent=percent, class_limits=limits)
    n_similar_pairs = 0
    for scale in range(8):
        universe = range(1, 2 ** (scale + 1) + 2)
        sets = [
            {token for token in universe if rng.random() < (percent + 300) / 400}
            for _ in range(40)
        ]
        sets = [
            token_set | {1000 + n} if n % 3 == 0 else token_set
            for n, token_set in enumerate(sets)
            if len(token_set) >= 2**scale
        ]
        for (a, buckets_a), (b, buckets_b) in combinations(
            zip(sets, compute_buckets(sets, config, scale)), 2
        ):
            if 100 * len(a & b) >= percent * len(a | b):
                n_similar_pairs += 1
                assert max(
                    min(buckets_a[bucket], buckets_b[bucket])
                    for bucket in buckets_a.keys() & buckets_b.keys()
                ) >= len(a & b)
    assert n_similar_pairs > 500


def test_frequent_token_combinations_reduce_candidate_pairs_and_scale_linearly():
    rng = random.Random(2)
    sets = [set(rng.sample(range(2_000), 100)) for _ in range(2_000)]

    def count_candidate_pairs(limits: tuple[int, ...]) -> int:
        sizes = Counter(
            bucket
            for buckets in compute_buckets(
                sets, JaccardJoinConfig(class_limits=limits), 6
            )
            for bucket in buckets
        )
        return sum(size * (size - 1) // 2 for size in sizes.values())

    assert (
        count_candidate_pairs(())
        > 5 * count_candidate_pairs((16,))
        > 25 * count_candidate_pairs((16, 16))
    )
    large_set = set(range(2**14))
    assert len(
        compute_buckets(
            [large_set, large_set], JaccardJoinConfig(class_limits=(1, 1)), 14
        )[0]
    ) < len(large_set)


@pytest.mark.parametrize(
    "join",
    [JaccardJoinConfig(), JaccardJoinConfig(2, 80, (2, 40))],
    ids=["default", "mostly triples"],
)
def test_clusters_match_brute_force(spark, join):
    rows = borderline_rows()
    expected = brute_force_components(rows, join.shingle_words, join.min_percent)
    assert (
        sort_rows(find_similarity_clusters(documents(spark, rows), join).collect())
        == expected
    )


def test_similar_pairs_and_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_NODES", 50)
    rows = [
        *borderline_rows(),
        *edge_case_rows(),
        (800, f"{generate_text(70, 907)} more"),
    ]
    sets = shingle_sets(rows, 3)
    sorted_entries = sorted(
        zip(rows, sets), key=lambda entry: (entry[0][0] is None, entry[0][0] or 0)
    )
    canonical_ids = {}
    for (doc_id, _), shingles in sorted_entries:
        canonical_ids.setdefault(shingles, doc_id)

    def is_similar(a: frozenset, b: frozenset) -> bool:
        return bool(a) and 190 * len(a & b) >= 90 * (len(a) + len(b))

    expected_pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b), len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if is_similar(a, b)
    ]
    expected_members = [
        (
            doc_id,
            len(shingles),
            canonical_ids[shingles] if shingles else doc_id,
            sum(is_similar(shingles, other) for other in sets) - bool(shingles),
        )
        for (doc_id, _), shingles in zip(rows, sets)
    ]
    result = find_similar_pairs(with_clashing_columns(documents(spark, rows)))
    assert len(expected_pairs) > 1_000
    assert sort_rows(result.pairs.collect()) == sort_rows(expected_pairs)
    assert sort_rows(result.members.collect()) == sort_rows(expected_members)
    assert [df.collect() for df in find_similar_pairs(documents(spark, []))] == [[], []]


def test_clusters_stay_exact_with_small_tiles_and_candidate_batches(
    spark, monkeypatch, comparisons
):
    monkeypatch.setattr(linking, "TILE_NODES", 100)
    monkeypatch.setattr(linking, "_FIRST_CANDIDATES", 1)
    rows = generate_templated_pages(700, slots=20)
    expected = brute_force_components(rows, 3, 90)
    assert 100 < len({component for *_, component in expected}) < 600
    assert (
        sort_rows(find_similarity_clusters(documents(spark, rows)).collect())
        == expected
    )
    assert len(comparisons) > 2 and sum(comparisons) < 0.1 * 700 * 699 / 2


@pytest.mark.parametrize("any_table_size", ["shuffled"], indirect=True)
def test_single_cell_is_hash_partitioned_by_tile(spark, any_table_size):
    schema = "cell bigint, scale int, node bigint, component bigint, size bigint, remaining bigint, bitmap binary"
    cell_df = create_df(
        spark, schema, [(0, 4, n, n, 20, 20, bytes(8)) for n in range(3)]
    )
    assert "hashpartitioning(tile#" in explain_plan(
        linking._generate_candidate_pairs(cell_df, 90, 1, stash)
    )


def test_skewed_cluster_needs_few_comparisons_per_document(spark, comparisons):
    rng = random.Random(3)
    base_text = generate_text(150, 1)
    duplicates = [base_text] * 500 + [
        f"{apply_random_edits(base_text, 1, rng)} {n}" for n in range(1_500)
    ]
    rows = list(
        enumerate(
            duplicates
            + [f"all rights reserved {generate_text(40, 10 + n)}" for n in range(4_000)]
        )
    )
    clusters = find_similarity_clusters(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sorted(clusters.collect()) == [(n, n * (n >= 2_000)) for n in range(6_000)]
    assert sum(comparisons) < 3 * 1_500


def test_handles_edge_case_rows_and_boundary_conditions(spark):
    eleven_words = "a b c d e f g h i j k"
    long_text = dict(edge_case_rows())[905]
    boundary_texts = [
        eleven_words,
        f"A\t{eleven_words[2:]}\x0bl",
        f"{eleven_words} x y",
        "One two",
        "one  TWO",
        "two one",
        "É",
        "é",
        "a\xa0b",
    ]
    rows = edge_case_rows() + list(
        enumerate(
            [
                *boundary_texts,
                generate_text(70, 907),
                f"{long_text} more",
                "la " * 50,
                "la " * 3,
            ]
        )
    )
    clusters = find_similarity_clusters(with_clashing_columns(documents(spark, rows)))
    assert clusters.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert sort_rows(clusters.collect()) == brute_force_components(rows, 3, 90)
    assert sorted(clusters.filter("doc_id IN (0, 1, 2)").collect()) == [
        (0, 9, 0),
        (1, 10, 0),
        (2, 11, 2),
    ]
    assert find_similarity_clusters(documents(spark, [])).collect() == []


def test_rejects_invalid_config():
    for kwargs in ({"min_percent": 0}, {"shingle_words": 0}, {"class_limits": (9, 3)}):
        with pytest.raises(SettingsError):
            JaccardJoinConfig(**kwargs)


def test_jaccard_classes_query_matches_brute_force(spark, data):
    table = pq.read_table(data / "sf0.01/documents.parquet")
    expected = brute_force_components(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())), 3, 90
    )
    assert (
        sort_rows(queries.jaccard_classes(spark, data / "sf0.01").collect()) == expected
    )
