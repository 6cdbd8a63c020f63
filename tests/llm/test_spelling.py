"""Tests for spelling variant grouping. All misspellings are synthetic."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plinth.errors import SettingsError
from plinth.llm import queries, spelling
from plinth.llm.frames import working_tables
from plinth.llm.letter_tree import (
    LEAF_SIZE,
    AnagramGroups,
    LetterTree,
    build_tree,
    to_code_points,
    in_range,
)
from plinth.llm.spelling import VariantConfig, group_variants, extract_words
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import create_df


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def runs_of(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force_variant_groups(
    counts: Counter, config: VariantConfig = VariantConfig()
) -> list[tuple]:
    """Compute the expected variant groups, finding neighbors by trying a deletion and a wildcard at every position."""
    freq = {
        word: n
        for word, n in counts.items()
        if len(word) >= config.min_length and n >= config.min_occurrences
    }
    neighbors = defaultdict(set)
    wildcard_buckets = defaultdict(set)
    for word in freq:
        for i in range(len(word)):
            wildcard_buckets[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in freq:
                neighbors[word].add(shorter)
                neighbors[shorter].add(word)
    for bucket in wildcard_buckets.values():
        for word in bucket:
            neighbors[word] |= bucket - {word}
    top_neighbors = {
        word: min(others, key=lambda other: (-freq[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbors.items()
        if freq[other] >= config.dominance * freq[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            w,
            parents.get(w),
            find_root(w),
            freq[w],
            len(neighbors[w]),
            freq.get(parents.get(w)),
        )
        for w in freq
    )


def collect_variant_groups(
    spark, counts: Counter, config: VariantConfig = VariantConfig()
) -> list[tuple]:
    occurrences = create_df(
        spark, "word string", [(word,) for word in counts.elements()]
    )
    return sort_rows(
        group_variants(with_clashing_columns(occurrences), config).collect()
    )


@pytest.mark.parametrize("length", [1, 2, 5, 12])
def test_tree_finds_each_pair_at_edit_distance_one_exactly_once(length):
    rng = random.Random(length)
    # a, A and á map to the same dimension, and its count exceeds eight in the longest words.
    letters = "aAábc🙂"
    weights = [length**2, 1, 1, 2, 2, 1]
    samples = (
        {"".join(rng.choices(letters, weights, k=k)) for _ in range(200)}
        for k in (length + 1, length)
    )
    indexed_words, shorter_words = map(sorted, samples)
    tree = LetterTree(to_code_points(pa.array(indexed_words)))
    for query_words in (indexed_words, shorter_words):
        actual = [
            pair
            for batch in tree.near(to_code_points(pa.array(query_words)))
            for pair in zip(*batch)
        ]
        all_pairs = itertools.product(
            range(len(query_words)), range(len(indexed_words))
        )
        assert (
            sorted(actual)
            == [
                (a, b)
                for a, b in all_pairs
                if edit_distance(query_words[a], indexed_words[b]) == 1
            ]
            != []
        )


def test_range_search_is_exact_and_visits_few_leaves():
    letters = np.random.default_rng(1).integers(97, 123, (20_000, 7)).astype(np.uint32)
    vectors = AnagramGroups.of(letters).vectors
    counts = np.bitwise_count(vectors.T.copy().view(np.uint8)).astype(int)
    root = build_tree(vectors)
    for query_index in range(0, len(counts), 1_000):
        leaves = list(in_range(root, vectors, vectors[:, [query_index]], may_lose=1))
        assert (
            sorted(np.hstack(leaves)[1])
            == np.flatnonzero(np.abs(counts - counts[query_index]).sum(1) <= 2).tolist()
        )
        assert len(leaves) < 0.1 * len(counts) / LEAF_SIZE


@pytest.mark.parametrize(
    "cell_words",
    [VariantConfig.cell_words, 150],
    ids=["one cell a length", "many cells"],
)
def test_variant_groups_match_brute_force(spark, cell_words):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdé", k=rng.randint(3, 6))) for _ in range(3_000)]
    words += map("".join, itertools.permutations("abcdéf"))
    counts = Counter({word: int(60 ** rng.random() ** 3) for word in words})
    config = VariantConfig(
        min_length=4, min_occurrences=1, dominance=2, cell_words=cell_words
    )
    assert collect_variant_groups(spark, counts, config) == brute_force_variant_groups(
        counts, config
    )


def test_skewed_word_length_is_split_into_small_cells_with_low_fan_out(spark):
    rng = random.Random(3)
    words = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(8_000)
    }
    with working_tables(spark) as materialize:
        _, cells = spelling._build_partition_trees(
            create_df(spark, "word string, n bigint", [(w, 1) for w in words]),
            400,
            materialize,
        )
        cell_sizes, probe_counts = zip(*cells.select("residents", "seekers").collect())
    assert sum(cell_sizes) == len(words) and max(cell_sizes) <= 400
    assert sum(probe_counts) < len(words) * len(cell_sizes) / 4


def test_parent_forms_need_5x_count_break_ties_by_code_point_and_resolve_to_root(spark):
    chain = {
        "lanterns": 700,
        "lantern": 140,
        "lanter": 28,
        "lanten": 5,
        "lantex": 4,
        "lante": 99,
    }
    counts = Counter(
        chain
        | {"bottle": 25, "bottlé": 25, "bottla": 5, "bottli": 6, "alonely": 5, None: 9}
    )
    assert collect_variant_groups(spark, counts) == [
        ("alonely", None, "alonely", 5, 0, None),
        ("bottla", "bottle", "bottle", 5, 3, 25),
        ("bottle", None, "bottle", 25, 3, None),
        ("bottli", None, "bottli", 6, 3, None),
        ("bottlé", None, "bottlé", 25, 3, None),
        ("lanten", "lantern", "lanterns", 5, 2, 140),
        ("lanter", "lantern", "lanterns", 28, 2, 140),
        ("lantern", "lanterns", "lanterns", 140, 3, 700),
        ("lanterns", None, "lanterns", 700, 1, None),
    ]


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (1, "GRÖSSERE Größere grössere×2 Ělephant's " * 2),
        (2, "x" * 2_999),
        (2, "x" * 2_999),
    ]
    config = VariantConfig(min_occurrences=1, dominance=2)
    result_df = group_variants(
        extract_words(with_clashing_columns(documents(spark, rows))), config
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["string"] * 3 + ["bigint"] * 3
    expected = brute_force_variant_groups(
        Counter(word for _, text in rows for word in runs_of(text)), config
    )
    assert sort_rows(result_df.collect()) == expected
    assert ("x" * 3_000, "x" * 2_999, "x" * 2_999, 1, 1, 2) in expected
    assert group_variants(extract_words(documents(spark, []))).collect() == []


def test_rejects_invalid_settings():
    for settings in ({"dominance": 1}, {"min_length": 0}):
        with pytest.raises(SettingsError):
            VariantConfig(**settings)


def test_query_matches_brute_force(spark, data):
    texts = pq.read_table(data / "sf0.01/documents.parquet")["text"].to_pylist()
    expected = brute_force_variant_groups(
        Counter(word for text in texts for word in runs_of(text))
    )
    assert (
        sort_rows(queries.spelling_variants(spark, data / "sf0.01").collect())
        == expected
    )
