"""Tests for the published analytics reports, using nine flats that pass through cleaning unchanged."""

import numpy as np
import pytest

from plinth.plans import explore
from plinth.plans.workspace import Workspace
from plinth.queries import cleaning, profiling
from plinth.queries.upstream import after_featurizing
from tests.support import DAY, listing, collect_rows, write_inputs, write_table

PRICES = np.arange(1, 10) / 2
AREAS = 1000 * PRICES


@pytest.fixture(scope="module")
def workspace(spark, data, tmp_path_factory) -> Workspace:
    flats = [
        listing(n, price=PRICES[n], area=AREAS[n], facing=None if n < 3 else "East")
        for n in range(9)
    ]
    input_dir = write_inputs(tmp_path_factory.mktemp("flats"), data, raw_listings=flats)
    export_schema = "row_id bigint, folder_city string, property_type string, total_price string, carpet_area string"
    write_table(
        input_dir / "text_listings.parquet",
        export_schema,
        [(1, "pune", "flat", "80 L", "1000")],
    )
    return after_featurizing(spark, str(input_dir))


def test_market_summary_combines_snapshots_and_exports(spark, workspace):
    summary = sorted(
        collect_rows(cleaning.market_summary(spark, workspace.inputs.folder.path))
    )
    assert summary == [
        ("gurgaon", "Tier-1", 3, 0, 4.0, 10_000),
        ("gurgaon", "Tier-2", 3, 0, 2.5, 10_000),
        ("gurgaon", "Tier-3", 3, 0, 1.0, 10_000),
        ("pune", "Tier-3", 1, 1, 0.8, 8_000),
    ]


def test_snapshot_reports_use_latest_snapshot_date(spark, workspace):
    entries = profiling.publish_reports(spark, workspace.inputs.folder.path).collect()
    assert {entry.run_date for entry in entries} == {DAY}
    total_counts = dict.fromkeys(
        ["ALL", "gurgaon", "city=gurgaon", "property_type=flat", "bhk=3"], 9
    )
    subset_counts = dict.fromkeys(
        ["facing", "city_tier=Tier-1", "city_tier=Tier-2", "city_tier=Tier-3"], 3
    )
    assert sorted((entry.entry, entry.n) for entry in entries) == sorted(
        (total_counts | subset_counts).items()
    )


def test_explore_cleaned_writes_chart_tables(workspace):
    summary = explore.explore_cleaned(workspace).first()
    read_report = workspace.reports.read
    assert summary[:7] == (9, 1, 0.5, 2.5, 4.5, 500, 4500)
    assert (summary.price_skewness, summary.null_cells) == (pytest.approx(0), 3)
    assert ("bhk", "3", 9) in collect_rows(
        read_report("cleaned_categories"), "dimension", "category", "n"
    )
    assert collect_rows(read_report("cleaned_city_prices"), "city", "median_price") == [
        ("gurgaon", 2.5)
    ]
    assert dict(
        read_report("cleaned_histograms").groupBy("measure").sum("n").collect()
    ) == {"price": 9, "log_price": 9}
    assert collect_rows(
        read_report("cleaned_crosstabs"), "tier_1", "bhk_2", "bhk_3"
    ) == [(3, 0, 9)]
    assert collect_rows(read_report("cleaned_sample"), "price") == PRICES.tolist()
    assert collect_rows(read_report("cleaned_nulls"), "column_name", "nulls") == [
        ("facing", 3)
    ]


def test_analyze_features_writes_reports(workspace):
    summary = explore.analyze_features(workspace).first()
    read_report = workspace.reports.read
    # Only area, tier and the six features derived from them are non-constant.
    assert (
        summary[:4] == (9, 51, 0, 43) and read_report("constant_features").count() == 43
    )
    top_corrs = (
        np.corrcoef(AREAS, np.log1p(PRICES))[0, 1],
        np.corrcoef(np.log1p(AREAS), np.log1p(PRICES))[0, 1],
    )
    assert (summary.top_feature, summary.max_abs_r, summary.n_leaking) == (
        "log_area",
        pytest.approx(top_corrs[1]),
        1,
    )
    assert dict(collect_rows(read_report("target_correlations"), "feature", "r"))[
        "area"
    ] == pytest.approx(top_corrs[0])
    assert read_report("feature_correlations").count() == 8 * 7 / 2
    assert collect_rows(read_report("city_quality"), "city", "mean_rating") == [
        ("gurgaon", 4)
    ]
    assert collect_rows(
        read_report("city_price_index"), "price_index"
    ) == pytest.approx([np.expm1(np.log1p(PRICES).mean())])
