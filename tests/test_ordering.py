import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from plinth.operators.folds import assign_stratified_folds, with_weights
from plinth.operators.ordering import first_per_key, number_rows
from tests.support import assert_same_rows, create_df, explain_plan, collect_rows


def test_first_per_key_partially_aggregates_hot_key_before_shuffle(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "-id AS place", "nullif(id, 2997) AS value"
    )
    deduplicated_df = first_per_key(skewed_df, ["key"], ["place"], copies="count(*)")
    assert "partial_min_by" in explain_plan(deduplicated_df)
    assert collect_rows(deduplicated_df) == [
        (-1, -2997, None, 1000),
        *((n, -n, n, 1) for n in range(3000) if n % 3),
    ]


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(1000).selectExpr("id * 7 % 1000 AS value")
    assert collect_rows(
        number_rows(unsorted_df, ["value"], into="place"), "place"
    ) == list(range(1000))


@pytest.fixture(scope="module")
def listings(spark):
    rng = np.random.default_rng(2)
    cities = rng.choice(
        ["gurgaon", "pune", "kota"], 3001, p=[0.8, 0.198, 0.002]
    ).tolist()
    property_types = rng.choice(np.array(["flat", "plot", None]), 3001).tolist()
    rows = zip(
        range(-1, 3000), cities, property_types, rng.lognormal(0, 0.4, 3001).tolist()
    )
    return create_df(
        spark,
        "row_id bigint, city string, property_type string, log_price double",
        rows,
    )


def test_folds_are_balanced_in_every_stratum_and_overall(listings):
    fold_sizes = defaultdict(Counter)
    for _, *stratum, fold in collect_rows(assign_stratified_folds(listings)):
        fold_sizes[tuple(stratum)][fold] += 1
        fold_sizes["all"][fold] += 1
    assert fold_sizes["all"].total() == 3001
    assert all(
        np.ptp([counts[fold] for fold in range(5)]) <= 1
        for counts in fold_sizes.values()
    )


def test_folds_depend_on_seed_but_not_partitioning(listings):
    folds_df = assign_stratified_folds(listings)
    assert_same_rows(
        assign_stratified_folds(listings.repartition(3).orderBy("log_price")), folds_df
    )
    assert collect_rows(
        assign_stratified_folds(listings, seed=7), "fold"
    ) != collect_rows(folds_df, "fold")


@pytest.mark.parametrize(
    ("targets", "bins"),
    [([0.0, 1.0, 1.5, 3.0, 4.0], [1, 1, 2, 3, 4]), ([2.0, 2.0], [2, 2]), ([], [])],
)
def test_price_bins_are_equal_width_and_right_inclusive(spark, targets, bins):
    rows = ((n, "pune", "flat", target) for n, target in enumerate(targets))
    df = create_df(
        spark,
        "row_id bigint, city string, property_type string, log_price double",
        rows,
    )
    assert collect_rows(assign_stratified_folds(df), "price_bin") == bins


def test_weights_depend_on_city_tier_and_have_unit_mean(spark):
    tiers_df = create_df(
        spark,
        "n int, city_tier string",
        enumerate(["Tier-1", "Tier-2", "Tier-3", None]),
    )
    weights = collect_rows(with_weights(tiers_df), "weight")
    assert weights == pytest.approx([base / 1.45 for base in (2.5, 1.5, 0.8, 1.0)])
    assert math.fsum(weights) == pytest.approx(4)
