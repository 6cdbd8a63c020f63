import numpy as np
import pandas as pd
import pytest

from plinth.functions.sql import derive_columns
from plinth.operators import profiling, service
from plinth.operators.encoding import with_plausible_target
from plinth.queries.profiling import approx_listing_profile, sample_rows
from plinth.sources.snapshots import as_listings
from tests.support import (
    NAN,
    assert_same_rows,
    create_df,
    listing,
    make_log_row,
    collect_rows,
)


@pytest.fixture(scope="module")
def stored(data) -> pd.DataFrame:
    return pd.read_parquet(data / "sf0.1" / "raw_listings.parquet").replace(
        [np.inf, -np.inf], NAN
    )


@pytest.fixture(scope="module")
def four_homes(spark):
    """Return three listings in Gurgaon (one without a price) and one in Kota."""
    missing_fields = {
        "amenities": " ",
        "nearbylocations": None,
        "lat": 0.0,
        "rera_approved": None,
    }
    rows = [
        listing(1, price=1.0, area=1000.0, bhk=2, rating=3.0),
        listing(2, price=3.0, area=2000.0, bhk=2, rating=None, **missing_fields),
        listing(3, price=NAN, area=6000.0, bhk=6, rating=5.0, property_type="house"),
        listing(
            4,
            folder_city="kota",
            price=7.0,
            area=500.0,
            bhk=None,
            rating=2.0,
            **missing_fields
        ),
    ]
    return as_listings(create_df(spark, "raw_listings", rows))


def test_profile_has_row_per_city_and_grand_total(four_homes):
    assert collect_rows(profiling.profile(four_homes)) == [
        ("ALL", 4, 2, 1, 3, 7, 500, 1500, 6000, *[1 / 2] * 4),
        ("gurgaon", 3, 1, 1, 2, 3, 1000, 2000, 6000, *[2 / 3] * 4),
        ("kota", 1, 1, 7, 7, 7, 500, 500, 500, *[0] * 4),
    ]


def test_category_counts_and_crosstabs_exclude_nulls(four_homes):
    counts_df = profiling.count_categories(four_homes, ["bhk", "city"])
    assert sorted(collect_rows(counts_df)) == [
        ("bhk", "2", 2),
        ("bhk", "6", 1),
        ("city", "gurgaon", 3),
        ("city", "kota", 1),
    ]
    tiered_df = derive_columns(
        four_homes, city_tier="if(area > 1500, 'Tier-1', 'Tier-3')"
    )
    assert collect_rows(profiling.crosstabs(tiered_df)) == [
        ("gurgaon", 2, 0, 1, 0, 2, 0, 0, 0),
        ("kota", 0, 0, 1, *[0] * 5),
    ]


def test_columns_are_ranked_by_descending_null_count(four_homes):
    null_counts_df = profiling.profile_missing_values(four_homes).select(
        "rank", "column_name", "nulls", "null_pct"
    )
    expected_top = [(1, "nearbylocations", 2, 50), (2, "rera_approved", 2, 50)]
    assert collect_rows(null_counts_df) == [
        *expected_top,
        (3, "bhk", 1, 25),
        (4, "price", 1, 25),
        (5, "rating", 1, 25),
    ]


def test_cities_are_ranked_by_price_smoothed_index_amenities_and_rating(
    four_homes, amenity_rules
):
    ranked_df = profiling.rank_cities(with_plausible_target(four_homes), amenity_rules)
    # The values of 1 + price are 2, 4 and 8, so the prior mean is ln(4), with a smoothing weight of ten listings.
    assert collect_rows(ranked_df, "price_index") == pytest.approx(
        [2 ** (23 / 12) - 1, 2 ** (23 / 11) - 1]
    )
    assert collect_rows(ranked_df, "listings", "median_price", "mean_rating") == [
        (2, 2, 2.75),
        (1, 7, 2),
    ]
    assert collect_rows(
        ranked_df, "price_rank", "index_rank", "amenity_rank", "rating_rank"
    ) == [(1, 1, 2, 2), (2, 2, 1, 1)]


def test_histogram_includes_empty_bins_and_maximum_value(spark):
    df = create_df(
        spark,
        "spread double, same double",
        [(0.0, 2.0), (0.1, 2.0), (0.3, 2.0), (0.4, 2.0), (None, None)],
    )
    actual = sorted(
        collect_rows(
            profiling.histograms(df, ["spread", "same"], bins=4),
            "measure",
            "bin",
            "bin_low",
            "n",
        )
    )
    assert [n for *_, n in actual] == [0, 0, 4, 0, 1, 1, 0, 2]
    assert actual[0] == ("same", 0, 1.5, 0)
    assert profiling.histograms(df.limit(0), ["spread"]).isEmpty()


def test_skewness_is_adjusted_for_sample_size(spark):
    df = create_df(
        spark,
        "a double, few double, same double",
        [(1.0, 1.0, 0.1), (2.0, 5.0, 0.1), (9.0, None, 0.1)],
    )
    expected = [
        ("a", 3, pytest.approx(pd.Series([1, 2, 9]).skew())),
        ("few", 2, None),
        ("same", 3, 0),
    ]
    assert collect_rows(profiling.skewness(df, df.columns)) == expected


def test_sample_has_exact_size_and_matches_source_distribution(spark, data, stored):
    sample_pdf = sample_rows(spark, str(data / "sf0.1")).toPandas()
    assert sample_pdf.row_id.nunique() == len(sample_pdf) == 2000
    share_diffs = sample_pdf.city.value_counts(normalize=True).sub(
        stored.folder_city.value_counts(normalize=True), fill_value=0
    )
    assert share_diffs.abs().max() < 0.05
    assert (sample_pdf.row_id > stored.row_id.median()).mean() == pytest.approx(
        0.5, abs=0.05
    )


def test_sample_is_independent_of_partitioning_and_keeps_all_rows_of_small_table(spark):
    df = spark.range(5000).toDF("row_id")
    assert_same_rows(
        profiling.uniform_sample(df.repartition(3), 20),
        profiling.uniform_sample(df, 20),
    )
    assert profiling.uniform_sample(df.limit(7), 20).count() == 7


def test_approx_profile_is_close_to_exact_statistics(spark, data, stored):
    snapshots = stored.groupby(["folder_city", "snapshot_date"])
    profile_rows = approx_listing_profile(spark, str(data / "sf0.1")).collect()
    assert len(profile_rows) == snapshots.ngroups
    for row in profile_rows:
        snapshot_pdf = snapshots.get_group((row.city, row.snapshot_date))
        assert row.n_rows == len(snapshot_pdf)
        assert row.n_ids == pytest.approx(
            snapshot_pdf.property_id.nunique(), rel=0.05, abs=2
        )
        assert row.n_localities == pytest.approx(
            snapshot_pdf.locality.nunique(), rel=0.05, abs=2
        )
        for values, estimate in (
            (snapshot_pdf.price.dropna(), row.price_median),
            (snapshot_pdf.area.dropna(), row.area_median),
        ):
            assert (
                max((values < estimate).sum(), (values > estimate).sum())
                <= 0.501 * len(values) + 1
            )


def test_recent_latency_uses_latest_deduplicated_log_lines(spark):
    log_rows = [
        make_log_row(1, 0, 900.0),
        make_log_row(2, 1, 700.0),
        make_log_row(3, 1, 10.0),
        make_log_row(4, 2, NAN),
    ]
    log_rows.append(make_log_row(5, 3, None, version=None))
    log_df = service.deduplicate_log_lines(
        create_df(spark, "prediction_log", log_rows * 2)
    )
    columns = ("model_version", "served", "recent_latency_ms")
    metrics_df = service.serving_metrics(log_df, recent=2)
    assert collect_rows(metrics_df, *columns) == [
        ("1.0.0", 4, 10.0),
        ("ALL", 5, 0.0),
        ("unknown", 1, 0.0),
    ]
    assert collect_rows(service.serving_metrics(log_df.limit(0)), *columns) == [
        ("ALL", 0, 0.0)
    ]
