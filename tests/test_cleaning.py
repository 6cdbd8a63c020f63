import datetime
import math

import numpy as np
import pandas as pd
import pytest

from plinth.errors import MissingDataError
from plinth.functions.sql import project
from plinth.operators import cleaning
from plinth.operators.columns import standardize
from plinth.operators.segments import OutlierFilter, with_price_tiers
from plinth.plans.clean import run_cleaning
from plinth.plans.workspace import Workspace
from plinth.queries.cleaning import approx_outlier_fences, approx_price_tiers
from tests.support import (
    DAY,
    NAN,
    assert_same_rows,
    create_df,
    listing,
    collect_rows,
    write_inputs,
)

HOME_SCHEMA = "n int, city string, property_type string, price double, area double"


def with_row_numbers(rows):
    return [(n, *row) for n, row in enumerate(rows)]


def test_alias_is_used_only_when_canonical_column_is_missing(spark):
    export_df = create_df(
        spark,
        "` Total Price` string, washrooms int, BATHS int, area int, sqft int",
        [("1 Cr", 1, 2, 3, 4)],
    )
    row = standardize(export_df).first()
    assert (row.price, row.washrooms, row.bathroom, row.area, row.sqft) == (
        "1 Cr",
        1,
        2,
        3,
        4,
    )
    assert (row.bhk, row.amenities, row.lat, row.rera_approved) == (None, None, 0.0, 0)


def test_inputs_with_different_schemas_are_unioned_by_name(spark):
    typed_df = create_df(
        spark, "raw_listings", [listing(1, price=8_500_000.0, bhk=-3, city="wrong")]
    )
    schema = "row_id bigint, folder_city string, property_type string, total_price string, sqft string, bed string"
    string_typed_df = create_df(
        spark, schema, [(2, "pune", "flat", "90 Lac", "800-900", "2 BHK")]
    )
    assert collect_rows(
        cleaning.pool(typed_df, string_typed_df),
        "city",
        "price",
        "area",
        "bhk",
        "floor_pos",
        "facing",
    ) == [
        ("gurgaon", 0.85, 1500.0, 3, 5, "East"),
        ("pune", 0.9, 850.0, 2, 0, None),
    ]


def test_reports_first_violated_business_rule(spark, rules):
    expected = {
        ("gurgaon", "flat", 1.5, 1500.0, 3): None,
        ("gurgaon", "flat", 0.03, 200.0, 10): None,
        ("gurgaon", "flat", 1.5, 50.0, 25): "bhk",
        ("gurgaon", "flat", 1.5, 1500.0, None): "bhk",
        ("gurgaon", "house", 1.5, 499.0, 3): "area",
        ("gurgaon", "flat", 73.41, 7196.0, 4): "unit_price",
        ("gurgaon", "plot", 0.01, 20000.0, 0): None,
        ("gurgaon", "villa", 99.0, 5.0, 3): None,
        ("atlantis", "flat", 99.0, 300.0, 3): None,
    }
    listings_df = create_df(
        spark, f"{HOME_SCHEMA}, bhk int", with_row_numbers(expected)
    )
    assert collect_rows(
        project(listings_df, "n", reason=cleaning.first_violated_rule(rules)), "reason"
    ) == list(expected.values())


def test_price_tiers_are_per_city_terciles_and_ties_share_a_tier(spark):
    prices = {
        "kota": [1.0, 2.0, 3.0, None],
        "pune": [5.0, 5.0, 5.0, 90.0],
        "noida": [None],
    }
    listings_df = create_df(
        spark,
        HOME_SCHEMA,
        with_row_numbers(
            (city, "flat", price, 1.0) for city in prices for price in prices[city]
        ),
    )
    tiers = collect_rows(
        with_price_tiers(listings_df).select("n", "city_tier"), "city_tier"
    )
    assert [int(tier[-1]) for tier in tiers] == [3, 2, 1, 2, 3, 3, 3, 1, 2]


def test_outlier_filter_keeps_small_segments_and_boundary_values(spark, any_table_size):
    # With these eight areas plus any one lower and one higher value, the IQR fences are 850 and 1250.
    typical_areas = [1000.0] * 4 + [1100.0] * 4
    areas = {
        ("on the fence", "flat"): [850.0, *typical_areas, 1250.0],
        ("outside", "flat"): [849.0, *typical_areas, 1251.0],
        ("nine rows", "flat"): [*typical_areas, 9000.0],
        ("no type", None): [10.0, *typical_areas, 9000.0],
        ("no spread", "flat"): [1000.0] * 9 + [1000.5],
        ("small houses", "house"): [499.0, 500.0, 500.0, 500.0, *[900.0] * 6],
    }
    listings_df = create_df(
        spark,
        HOME_SCHEMA,
        with_row_numbers(
            (*segment, 1.0, area) for segment in areas for area in areas[segment]
        ),
    )
    labeled_rows = OutlierFilter.fit(listings_df).apply(listings_df).collect()
    assert sorted(
        (row.city, row.area) for row in labeled_rows if row.verdict == "outlier"
    ) == [
        ("no spread", 1000.5),
        ("outside", 849.0),
        ("outside", 1251.0),
        ("small houses", 499.0),
    ]
    assert {row.city for row in labeled_rows if row.verdict == "unfenced"} == {
        "nine rows",
        "no type",
    }
    assert len(labeled_rows) == listings_df.count()


def test_coerce_types_normalizes_imputes_and_clips_idempotently(spark):
    dirty_rows = [
        listing(
            1,
            locality="\tSector\u00a09 ",
            facing=" nan",
            bhk=None,
            bathroom=None,
            total_floors=0,
            lat=51.5,
        ),
        listing(
            2,
            locality="",
            facing=None,
            bhk=12,
            bathroom=None,
            total_floors=None,
            rera_approved=2,
            lng=NAN,
        ),
        listing(3, property_type="plot", bathroom=-1, facing="NaN", rera_approved=None),
    ]
    coerced_df = cleaning.coerce_types(create_df(spark, "raw_listings", dirty_rows))
    assert collect_rows(
        coerced_df,
        "locality",
        "facing",
        "bhk",
        "bathroom",
        "total_floors",
        "rera_approved",
        "lat",
        "lng",
    ) == [
        ("Sector 9", None, 2, 2, 1, 1, 0.0, 77.05),
        ("", None, 10, 8, 5, 1, 28.45, 0.0),
        ("Sector 1", "NaN", 0, 0, 12, 0, 28.45, 77.05),
    ]
    assert_same_rows(cleaning.coerce_types(coerced_df), coerced_df)


def test_cleaning_audit_accounts_for_every_row_in_latest_snapshots(
    spark, data, tmp_path, caplog
):
    rows = [listing(n) for n in range(12)] + [
        listing(12, price=None),
        listing(13, bhk=25),
        listing(14, area=50.0),
        listing(15, price=99.0),
        listing(16, area=3000.0),
        listing(17, price=15_000_000.0),
        listing(18, snapshot_date=DAY - datetime.timedelta(7)),
        listing(19, folder_city="atlantis"),
    ]
    workspace = Workspace(
        spark, write_inputs(tmp_path / "in", data, raw_listings=rows), tmp_path / "out"
    )

    cleaned_df = run_cleaning(workspace, ["gurgaon", "pune"])
    assert collect_rows(cleaned_df, "row_id", "log_price") == [
        (n, pytest.approx(math.log(2.5))) for n in [*range(12), 17]
    ]
    assert collect_rows(workspace.reports.read("cleaning_audit").drop("run_date")) == [
        ("gurgaon", 18, 1, 1, 1, 1, 1, 13)
    ]
    assert "no snapshot of pune" in caplog.text
    with pytest.raises(MissingDataError):
        run_cleaning(workspace, ["pune"])


def assert_near_quantile(estimate: float, values: pd.Series, p: float) -> None:
    n = len(values)
    min_rank, max_rank = np.clip(
        [math.floor((p - 0.001) * n - 1), math.ceil((p + 0.001) * n + 1)], 1, n
    )
    assert np.sort(values)[min_rank - 1] <= estimate <= np.sort(values)[max_rank - 1]


def filter_by_tier(listings: pd.DataFrame, tier: int, cutoffs) -> pd.DataFrame:
    return listings[
        3 - (listings.price > cutoffs.cut_low) - (listings.price > cutoffs.cut_high)
        == tier
    ]


@pytest.fixture(scope="module")
def priced(data):
    listings = pd.read_parquet(data / "sf0.1" / "raw_listings.parquet")
    return listings.loc[
        np.isfinite(listings.price), ["folder_city", "property_type", "price", "area"]
    ]


def test_approx_price_tiers_report_exact_counts(spark, data, priced):
    tier_rows = approx_price_tiers(spark, str(data / "sf0.1")).collect()
    assert {row.city for row in tier_rows} == set(priced.folder_city)
    for row in tier_rows:
        city_listings = priced[priced.folder_city == row.city]
        assert_near_quantile(row.cut_low, city_listings.price, 0.33)
        assert_near_quantile(row.cut_high, city_listings.price, 0.67)
        assert [row.tier_1, row.tier_2, row.tier_3] == [
            len(filter_by_tier(city_listings, tier, row)) for tier in (1, 2, 3)
        ]


def test_approx_outlier_fences_report_exact_counts(spark, data, priced):
    valid_listings = priced[
        (priced.price > 0) & (priced.area > 0) & np.isfinite(priced.area)
    ]
    min_areas = {"house": 500, "independent_floor": 300, "plot": 50}
    by_city_and_type = valid_listings.groupby(["folder_city", "property_type"])
    fence_rows = approx_outlier_fences(spark, str(data / "sf0.1")).collect()
    assert sum(row.n_rows for row in fence_rows) > 0.95 * len(valid_listings)
    for row in fence_rows:
        segment = inliers = filter_by_tier(
            by_city_and_type.get_group((row.city, row.property_type)),
            int(row.city_tier[-1]),
            row,
        )
        min_values = {"price": 0.01, "area": min_areas.get(row.property_type, 200)}
        for column in min_values:
            q1, q3 = row[f"{column}_q1"], row[f"{column}_q3"]
            assert_near_quantile(q1, segment[column], 0.25)
            assert_near_quantile(q3, segment[column], 0.75)
            low = max(q1 - 1.5 * (q3 - q1), min_values[column])
            high = q3 + 1.5 * (q3 - q1)
            inliers = inliers[inliers[column].between(low - 1e-9, high + 1e-9)]
        assert (row.n_rows, row.kept) == (len(segment), len(inliers))
