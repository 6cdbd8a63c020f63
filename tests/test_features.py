import math

import numpy as np
import pandas as pd
import pytest

from plinth.domain import FEATURES
from plinth.functions import homes
from plinth.functions.sql import derive_columns
from plinth.operators import encoding, screening
from plinth.operators.encoding import (
    TargetEncodings,
    OutOfFoldEncoder,
    with_locality_key,
)
from plinth.operators.features import FeaturizerConfig, with_filled_rating
from tests.support import INF, NAN, create_df, listing, explain_plan, collect_rows

# Pairs of (overrides to the default valid listing, expected feature values).
FEATURE_CASES = [
    (
        {"bathroom": 2, "bhk": 2, "area": 1000.0},
        {"bath_per_bed": 1, "area_per_bhk": 500, "is_flat": 1, "is_plot": 0},
    ),
    (
        {"bathroom": 8, "bhk": 0, "area": 9000.0},
        {"bath_per_bed": 4, "area_per_bhk": 5000, "log_area": math.log(9001)},
    ),
    (
        {"property_type": "Flat"},
        {"is_flat": 0, "is_house": 0, "is_independent_floor": 0, "is_plot": 0},
    ),
    ({"floor_pos": 3, "total_floors": 4}, {"relative_floor": 0.75, "is_high_floor": 1}),
    ({"floor_pos": 20, "total_floors": 10}, {"relative_floor": 1, "is_high_floor": 1}),
    ({"floor_pos": 0, "total_floors": 1}, {"relative_floor": 0, "is_high_floor": 0}),
    (
        {"age": " Under Construction", "furnish": "FURNISHED"},
        {"age_bucket": 0, "furnish_score": 1},
    ),
    (
        {"age": "10+ years", "furnish": "Semi-Furnished"},
        {"age_bucket": 4, "furnish_score": 0.5},
    ),
    (
        {"age": "5-10  years", "furnish": "furnished bungalow"},
        {"age_bucket": 2, "furnish_score": 0},
    ),
    (
        {"age": None, "furnish": None, "rating": 42.0},
        {"age_bucket": 2, "furnish_score": 0, "avg_rating": 4.2},
    ),
    ({"rating": 87.0, "parking": None}, {"avg_rating": 4, "parking": 0}),
    (
        {"rating": NAN, "area": None},
        {"avg_rating": 4, "area": 1500, "area_x_city_tier": 4500},
    ),
    (
        {"amenities": "gym,POOL,lift"},
        {
            "amenity_score": 2.6,
            "amenity_count": 3,
            "has_pool": 1,
            "amenity_x_city": 7.8,
        },
    ),
    ({"amenities": "parking"}, {"amenity_score": 0.8, "amenity_count": 2}),
    (
        {"amenities": "x" * 20_000 + "24x7 Security"},
        {"amenity_score": 0.5, "has_security": 1},
    ),
    (
        {"amenities": None, "nearbylocations": None},
        {"amenity_score": 0, "nearby_score": 0, "is_well_served": 0},
    ),
    (
        {"nearbylocations": "Metro and Hospital"},
        {"nearby_score": 5, "is_well_served": 1, "dist_metro_km": -1},
    ),
    (
        {"nearbylocations": "City Mall"},
        {"has_mall_nearby": 1, "has_market_nearby": 1, "nearby_score": 1},
    ),
]


@pytest.fixture(scope="module")
def feature_rows(spark, amenity_rules):
    listings_df = create_df(
        spark,
        "raw_listings",
        [listing(n, **overrides) for n, (overrides, _) in enumerate(FEATURE_CASES)],
    )
    cleaned_df = derive_columns(
        listings_df,
        city_tier="'Tier-1'",
        log_price="log1p(price)",
        dist_park_km="nullif(1.5D * row_id, 0)",
    )
    features_df = FeaturizerConfig.fit(cleaned_df, amenity_rules).apply(cleaned_df)
    return {row["row_id"]: row for row in features_df.toArrow().to_pylist()}


@pytest.mark.parametrize("place", range(len(FEATURE_CASES)))
def test_listing_has_expected_features(feature_rows, place):
    _, expected = FEATURE_CASES[place]
    assert {name: feature_rows[place][name] for name in expected} == pytest.approx(
        expected
    )


def test_feature_table_has_all_features_in_order_with_no_missing_values(feature_rows):
    assert tuple(name for name in feature_rows[0] if name in FEATURES) == FEATURES
    assert len(FEATURES) == 51
    assert all(
        math.isfinite(row[name]) for row in feature_rows.values() for name in FEATURES
    )
    assert [feature_rows[n]["dist_park_km"] for n in (0, 1)] == [-1, 1.5]


def test_amenity_tier_uses_exact_score(spark, amenity_rules):
    all_amenities = " ,".join(rule.keywords[0] for rule in amenity_rules)
    texts = [
        "",
        "lift",
        "lift, security, wifi, solar, vastu",
        "pool gym clubhouse lift cctv generator maid room solar",
    ]
    listings_df = create_df(
        spark, "n int, amenities string", enumerate([*texts, all_amenities])
    )
    scored_df = derive_columns(listings_df, **homes.amenities(amenity_rules))
    assert collect_rows(scored_df, "amenity_tier") == [
        "none",
        "basic",
        "standard",
        "premium",
        "luxury",
    ]


def test_map_flags_take_precedence_over_text_matches(spark):
    schema = "nearbylocations string, has_park_nearby int, has_police_nearby int"
    df = create_df(spark, schema, [("park, school", 0, 1)])
    row = derive_columns(df, **homes.nearby_flags(df.columns)).first()
    assert (row.has_park_nearby, row.has_police_nearby, row.has_school_nearby) == (
        0,
        1,
        1,
    )


def test_ratings_are_parsed_and_missing_values_imputed_with_median(spark):
    texts = ["42", "4.5 out of 5", "87%", "87", None]
    rated_df = with_filled_rating(
        create_df(spark, "n int, rating string", enumerate(texts))
    )
    assert collect_rows(rated_df, "avg_rating") == [4.2, 4.5, 8.7, 4.5, 4.5]
    assert collect_rows(rated_df, "imputed") == [False, False, False, True, True]


def test_locality_keys_normalize_case_and_whitespace(spark):
    locations = [
        (" Sector \t\u00a045 ", "x"),
        (None, "Oak Court"),
        (None, None),
        (" ", "x"),
    ]
    rows = ((n, *location, "pune") for n, location in enumerate(locations))
    keyed_df = with_locality_key(
        create_df(spark, "n int, locality string, sector string, city string", rows)
    )
    assert collect_rows(keyed_df, "locality_key") == [
        "sector_45",
        "oak_court",
        "unknown_pune",
        "",
    ]


KEYED_TARGET_SCHEMA = (
    "row_id bigint, city string, locality_key string, log_price double, fold int"
)


@pytest.fixture(scope="module")
def keyed() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    localities = np.where(
        rng.random(200) < 1 / 3, "pune", rng.integers(0, 60, 200).astype(str)
    )
    locations = {"city": rng.choice(["pune", "kota"], 200), "locality_key": localities}
    targets = {"log_price": rng.random(200), "fold": rng.integers(0, 5, 200)}
    return pd.DataFrame({"row_id": range(200), **locations, **targets})


def smoothed_mean(pdf: pd.DataFrame, column: str, category: str) -> float:
    targets = pdf.log_price[pdf[column] == category]
    return (targets.sum() + 10 * pdf.log_price.mean()) / (len(targets) + 10)


def test_target_encoding_uses_smoothed_mean_and_prior_for_unseen_categories(
    spark, keyed, any_table_size
):
    locations = [
        (0, "pune", "pune"),
        (1, "kota", "7"),
        (2, "atlantis", "new"),
        (3, None, None),
    ]
    encodings = TargetEncodings.fit(
        create_df(spark, KEYED_TARGET_SCHEMA, keyed.to_dict("records"))
    )
    encoded_df = encodings.apply(
        create_df(spark, "n int, city string, locality_key string", locations)
    )
    actual = collect_rows(
        encoded_df.select(
            "n", "city_encoded", "locality_encoded", "city_seen", "locality_seen"
        )
    )
    for (n, city, locality), row in zip(locations, actual, strict=True):
        means = smoothed_mean(keyed, "city", city), smoothed_mean(
            keyed, "locality_key", locality
        )
        assert row == pytest.approx((n, *means, n < 2, n < 2))


def test_out_of_fold_encodings_use_only_the_other_folds(spark, keyed, any_table_size):
    df = create_df(spark, KEYED_TARGET_SCHEMA, keyed.to_dict("records"))
    expected = [
        [
            smoothed_mean(keyed[keyed.fold != row["fold"]], column, row[column])
            for column in ("city", "locality_key")
        ]
        for row in keyed.to_dict("records")
    ]
    np.testing.assert_allclose(
        collect_rows(
            OutOfFoldEncoder.fit(df).apply(df), "city_encoded", "locality_encoded"
        ),
        expected,
    )


def test_skewed_locality_key_bypasses_shuffle_join_on_large_table(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.plinth.broadcast.maxBytes", "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(encoding, "COMMON_ONE_IN", 10)
    df = session.range(0, 3000, 1, 24).selectExpr(
        "'pune' AS city",
        "if(id % 3 = 0, 'hot', string(id)) AS locality_key",
        "if(id % 3 = 0, 4D, 1D) AS log_price",
    )
    encoded_df = derive_columns(
        TargetEncodings.fit(df).apply(df), task="spark_partition_id()"
    )
    assert "SortMergeJoin" in explain_plan(encoded_df)
    actual = encoded_df.toPandas()
    np.testing.assert_allclose(
        actual.locality_encoded,
        np.where(actual.locality_key == "hot", 4020 / 1010, 21 / 11),
    )
    assert (len(actual), actual.task.value_counts().max() < 1000) == (3000, True)


def test_empty_training_data_gives_null_encodings(spark):
    single_row_df = create_df(spark, KEYED_TARGET_SCHEMA, [(1, "pune", "a", 1.0, 3)])
    assert collect_rows(
        OutOfFoldEncoder.fit(single_row_df).apply(single_row_df),
        "city_encoded",
        "locality_encoded",
    ) == [(None, None)]
    assert collect_rows(
        TargetEncodings.fit(single_row_df.limit(0)).apply(single_row_df),
        "city_encoded",
        "city_seen",
    ) == [(None, False)]


@pytest.fixture(scope="module")
def measured() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    target = rng.random(300)
    features = {
        "leak": -2 * target,
        "weak": target + rng.normal(0, 1, 300),
        "gappy": target**3,
        "flat": 0.1,
    }
    return pd.DataFrame({**features, "log_price": target}).assign(
        gappy=lambda pdf: pdf.gappy.mask(target < 0.1, INF)
    )


def test_feature_statistics_and_correlations_match_pandas(spark, measured):
    feature_cols = ["leak", "weak", "gappy", "flat"]
    df = spark.createDataFrame(measured)
    finite_pdf = measured.replace(INF, NAN)

    stats = (
        screening.describe_features(df, feature_cols)
        .toPandas()
        .set_index("feature")
        .loc[feature_cols]
    )
    expected = (
        finite_pdf[feature_cols].describe().T[["count", "mean", "std", "min", "max"]]
    )
    np.testing.assert_allclose(
        stats[["n", "mean", "std", "min", "max"]], expected, atol=1e-12
    )
    assert stats.is_constant.tolist() == [False, False, False, True]

    expected_corr = finite_pdf.corr()
    correlations_df = screening.correlate_with_target(df, feature_cols)
    assert collect_rows(correlations_df.select("rank", "feature", "r", "leakage")) == [
        (1, "leak", pytest.approx(-1), True),
        (2, "gappy", pytest.approx(expected_corr.log_price.gappy), False),
        (3, "weak", pytest.approx(expected_corr.log_price.weak), False),
        (4, "flat", None, False),
    ]
    pairs = [("gappy", "weak"), ("leak", "gappy"), ("leak", "weak")]
    actual = collect_rows(
        screening.correlate_pairs(
            df, screening.top_correlated_features(correlations_df)
        )
    )
    assert sorted(actual) == [
        (a, b, pytest.approx(expected_corr[a][b])) for a, b in pairs
    ]


def test_correlate_pairs_uses_pairwise_complete_rows_without_explode(spark):
    rng = np.random.default_rng(4)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    pdf = pd.DataFrame(
        rng.normal(size=(600, 4)).cumsum(axis=1),
        columns=["whole", "far out", "gappy", "late"],
    )
    pdf.loc[rng.random(600) < 0.3, "gappy"], pdf.loc[:499, "late"] = NAN, INF
    pdf["flat when late"] = np.where(pdf.index < 500, pdf.whole, 0.1)
    expected = pdf.corr()
    feature_cols = list(pdf.columns)
    df = session.createDataFrame(
        pdf.assign(**{"far out": pdf["far out"] + 1e8, "huge": pdf.whole * 1e300})
    )

    pairs_df = screening.correlate_pairs(df, [*feature_cols, "huge"])
    assert "Generate" not in explain_plan(pairs_df)
    actual = {(a, b): r for a, b, r in collect_rows(pairs_df)}
    assert [actual.pop((name, "huge")) for name in feature_cols] == [
        None
    ] * 5 and actual.pop(("late", feature_cols[-1])) is None
    assert (
        actual == {(a, b): pytest.approx(expected[a][b], abs=1e-7) for a, b in actual}
        and len(actual) == 9
    )
    assert collect_rows(screening.correlate_pairs(df.limit(0), feature_cols[:2])) == [
        ("whole", "far out", None)
    ]


def test_numeric_overflow_is_not_flagged_as_leakage(spark):
    df = create_df(
        spark,
        "area double, log_price double",
        [(1e300, 1.0), (900.0, 2.0), (1.7e308, 1.5), (800.0, 0.5)],
    )
    assert collect_rows(
        screening.correlate_with_target(df, ["area"]), "r", "leakage"
    ) == [(None, False)]


def test_validate_features_reports_invalid_features(spark):
    df = create_df(
        spark, "sound int, gappy double, text string", [(1, NAN, "2"), (2, 1.0, "3")]
    )
    errors = dict(
        collect_rows(
            screening.validate_features(df, ["sound", "gappy", "text", "gone"])
        )
    )
    assert errors == {
        "sound": None,
        "gappy": "invalid_values",
        "text": "not_numeric",
        "gone": "absent",
    }
