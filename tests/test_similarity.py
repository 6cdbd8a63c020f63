import numpy as np
import pytest

from plinth.operators import similarity
from plinth.operators.box_tree import BoxTree
from plinth.operators.similarity import ListingIndex, find_most_similar
from plinth.sources.scratch import stash
from tests.support import INF, create_df

SEARCH_SCHEMA = """
    search_id bigint, market string, price_from double, price_to double, area_from double, area_to double,
    top_n int, vector array<double>
"""
LISTING_SCHEMA = (
    "row_id bigint, market string, price double, area double, vector array<double>"
)
MIN_SIMILARITY = 0.01


def brute_force_top_k(search: tuple, listings: list[tuple]) -> list[tuple]:
    search_id, market, price_from, price_to, area_from, area_to, top_n, query_vector = (
        search
    )
    scored = [
        (
            -np.dot(query_vector, vector)
            / np.linalg.norm(query_vector)
            / np.linalg.norm(vector),
            row_id,
        )
        for row_id, listing_market, price, area, vector in listings
        if listing_market == market
        and price_from <= price <= price_to
        and area_from <= area <= area_to
        and any(vector)
    ]
    top_matches = [match for match in sorted(scored) if -match[0] >= MIN_SIMILARITY][
        :top_n
    ]
    return [
        (search_id, rank, row_id, pytest.approx(-score, abs=1e-12))
        for rank, (score, row_id) in enumerate(top_matches, 1)
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"listings_per_block": 16, "searches_per_shard": 4},
        {"listings_per_block": 3},
    ],
    ids=["one block", "many blocks", "a deep tree"],
)
def test_top_k_matches_brute_force(spark, limits):
    rng = np.random.default_rng(6)

    def random_vector(std: float) -> list[float]:
        return rng.normal([5, 1, 1, 0], std).tolist()

    listings = [
        (n, "ab"[n % 2], rng.lognormal(), rng.uniform(500, 2000), random_vector(2))
        for n in range(600)
    ]
    listings += [
        (n, "a", 1.0, 1000.0, [5.0, 1.0, 1.0, 0.0]) for n in range(900, 600, -1)
    ]
    listings += [
        (901, "odd", 0.5, 1.0, [0.0] * 4),
        (902, "odd", 1.5, 1.0, [-5.0, 0, 0, 0]),
    ]
    listings.append((903, "odd", 1.5, 1.0, random_vector(1)))

    searches = []
    for n in range(60):
        budget = rng.lognormal()
        area_range = [(-INF, INF), (1000.0, INF), (700.0, 800.0), (900.0, 600.0)][n % 4]
        searches.append(
            (
                n,
                "aab"[n % 3],
                budget / 2,
                budget * 1.5,
                *area_range,
                int(rng.integers(1, 21)),
                random_vector(0.5),
            )
        )
    searches += [
        (n, market, 0.5, 1.5, -INF, INF, 5, random_vector(0.1))
        for n, market in [(60, "odd"), (61, "empty")]
    ]

    input_dfs = create_df(spark, SEARCH_SCHEMA, searches), create_df(
        spark, LISTING_SCHEMA, listings
    )
    matches_df = find_most_similar(*input_dfs, 20, MIN_SIMILARITY, **limits)
    expected = [
        match for search in searches for match in brute_force_top_k(search, listings)
    ]
    assert (
        sorted(
            map(
                tuple,
                matches_df.select(
                    "search_id", "rank", "row_id", "similarity"
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("listings_per_block", [1_000, 8], ids=["no tree", "a tree"])
def test_saved_index_returns_top_k_and_prunes_other_market_partitions(
    spark, tmp_path, folder, listings_per_block
):
    rng = np.random.default_rng(8)
    vectors = rng.normal([5, 1, 1], 1, (420, 3)).tolist()
    listings = [
        (n, ["2:pune", "3:kota"][n % 2], rng.uniform(1, 3), 900.0, vectors[n])
        for n in range(400)
    ]
    searches = [
        (n, "2:pune", 1.2, 2.5, -INF, INF, 5, vectors[n]) for n in range(400, 420)
    ]
    assert ListingIndex.read(folder) is None
    ListingIndex.build(
        create_df(spark, LISTING_SCHEMA, listings), listings_per_block
    ).write(folder, source=7)
    assert ListingIndex.read(folder, source=8) is None

    # Corrupt the other market's files so that reading any of them fails.
    corrupted = [
        file.write_bytes(b"no Parquet")
        for file in tmp_path.glob("*/rows/*kota/*.parquet")
    ]
    index = ListingIndex.read(folder, source=7).only(["2:pune"])
    matches_df = index.search(
        create_df(spark, SEARCH_SCHEMA, searches), 20, MIN_SIMILARITY
    )
    expected = [
        match for search in searches for match in brute_force_top_k(search, listings)
    ]
    assert corrupted and (index.tree is None) == (listings_per_block == 1_000)
    assert (
        sorted(
            map(
                tuple,
                matches_df.select(
                    "search_id", "rank", "row_id", "similarity"
                ).collect(),
            )
        )
        == expected
    )


def test_blocks_and_boxes_visited_scale_sublinearly_with_listing_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    block_counts = []
    box_counts = []
    original_best_of_blocks = similarity._best_of_blocks
    original_measure = BoxTree.measure

    def best_of_blocks_spy(visits, *args, **kwargs):
        block_counts[-1] += visits.count()
        return original_best_of_blocks(visits, *args, **kwargs)

    def measure_spy(*args):
        box_counts[-1] += (boxes_df := original_measure(*args)).count()
        return boxes_df

    def random_vectors(count: int) -> list[list[float]]:
        return rng.normal([5, 1, 1], 1, (count, 3)).tolist()

    monkeypatch.setattr(similarity, "_best_of_blocks", best_of_blocks_spy)
    monkeypatch.setattr(BoxTree, "measure", measure_spy)
    searches_df = create_df(
        spark,
        SEARCH_SCHEMA,
        [
            (n, "a", 1.0, 1.5, -INF, INF, 5, vector)
            for n, vector in enumerate(random_vectors(50))
        ],
    )
    for count in (2_000, 20_000, 200_000):
        block_counts.append(0)
        box_counts.append(0)
        listings_df = create_df(
            spark,
            LISTING_SCHEMA,
            [
                (n, "a", 1.2, 900.0, vector)
                for n, vector in enumerate(random_vectors(count))
            ],
        )
        find_most_similar(
            searches_df, stash(listings_df), 20, MIN_SIMILARITY, listings_per_block=64
        )
    assert block_counts[2] < 2 * block_counts[1] < 4 * block_counts[0]
    assert (
        box_counts[2] < 3 * box_counts[1] < 9 * box_counts[0]
        and box_counts[2] < 0.05 * 50 * 200_000 / 64
    )
