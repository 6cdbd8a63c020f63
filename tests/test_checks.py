import datetime

import pytest

from plinth.operators import checks
from plinth.plans.validate import run_validation
from plinth.plans.workspace import Workspace
from tests.support import DAY, NAN, create_df, listing, collect_rows, write_inputs

# Each case is (number of the 50 valid listings to modify, column overrides, expected violations).
CORRUPTION_CASES = {
    "none": (0, {}, {}),
    "one price missing": (1, {"price": NAN}, {"null_rate_price": "CRITICAL"}),
    "one area missing": (1, {"area": None}, {}),
    "no prices": (
        50,
        {"price": None},
        {
            "null_rate_price": "CRITICAL",
            "price_range": "CRITICAL",
            "numeric_price": "WARNING",
        },
    ),
    "facings at the limit": (20, {"facing": None}, {}),
    "facings over the limit": (21, {"facing": None}, {"null_rate_facing": "WARNING"}),
    "wrong city": (1, {"city": "noida"}, {"city_consistency": "WARNING"}),
    "no source": (1, {"source": None}, {"source_consistency": "WARNING"}),
    "unknown type": (
        1,
        {"property_type": "villa"},
        {"property_type_values": "WARNING"},
    ),
    "absurd bedrooms": (6, {"bhk": 25}, {"bhk_range": "WARNING"}),
    "two null ids": (2, {"property_id": None}, {"duplicates": "WARNING"}),
    "absurd rates": (
        16,
        {"price": 0.06, "area": 5000.0},
        {"price_per_sqft": "WARNING"},
    ),
    "plots with bedrooms": (3, {"property_type": "plot"}, {"plot_bhk_zero": "WARNING"}),
    "approval of two": (1, {"rera_approved": 2}, {"rera_approved_binary": "WARNING"}),
    "unreal dates": (
        3,
        {"scraped_at": "2025-02-30"},
        {"scraped_at_parseable": "WARNING"},
    ),
    "swapped coordinates": (
        11,
        {"lat": 77.05, "lng": 28.45},
        {"lat_lng_in_city_bbox": "WARNING"},
    ),
    "no coordinates": (50, {"lat": 0.0}, {"lat_lng_fill_rate": "WARNING"}),
    "blank amenities": (46, {"amenities": "\u00a0"}, {"amenity_fill_rate": "WARNING"}),
}


def collect_violations(listings_df, rules) -> list:
    return (
        checks.run_checks(listings_df, checks.all_checks(listings_df, rules))
        .filter("status != 'PASS'")
        .collect()
    )


@pytest.fixture(scope="module")
def objections_by_damage(spark, rules):
    """Return the violations for each corruption case. Each case has its own snapshot, so one run checks them all."""
    dates = {
        name: DAY + datetime.timedelta(offset)
        for offset, name in enumerate(CORRUPTION_CASES)
    }
    rows = [
        listing(n, snapshot_date=dates[name], **(overrides if n < count else {}))
        for name, (count, overrides, _) in CORRUPTION_CASES.items()
        for n in range(50)
    ]
    violations = collect_violations(create_df(spark, "raw_listings", rows), rules)
    return {
        name: {
            row.check_name: row.status
            for row in violations
            if row.snapshot_date == dates[name]
        }
        for name in CORRUPTION_CASES
    }


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_each_corruption_case_fails_expected_checks(objections_by_damage, damage):
    assert objections_by_damage[damage] == CORRUPTION_CASES[damage][2]


@pytest.fixture(scope="module")
def sound(spark):
    return create_df(spark, "raw_listings", map(listing, range(50)))


def test_missing_columns_are_reported_and_their_checks_skipped(sound, rules):
    violations = collect_violations(
        sound.drop("price", "lat", "lng", "property_id"), rules
    )
    assert {row.check_name: (row.observed, row.status) for row in violations} == {
        "required_columns": (1, "CRITICAL"),
        "lat_lng_present": (0, "WARNING"),
        "duplicates": (49, "WARNING"),
    }


def test_numeric_strings_are_validated_as_numbers(sound, rules):
    string_typed_df = sound.selectExpr(
        "* EXCEPT (price, rating)", "string(price) AS price", "'good' AS rating"
    )
    assert [row.check_name for row in collect_violations(string_typed_df, rules)] == [
        "numeric_rating"
    ]


def test_validation_checks_latest_snapshots_and_overwrites_only_its_own_reports(
    spark, data, tmp_path
):
    rows = [listing(n) for n in range(10)] + [
        listing(n, folder_city="pune", lat=0.0) for n in range(10, 19)
    ]
    rows.append(listing(19, snapshot_date=DAY - datetime.timedelta(7), price=None))
    workspace = Workspace(
        spark, write_inputs(tmp_path / "in", data, raw_listings=rows), tmp_path / "out"
    )

    validation = run_validation(workspace, ["gurgaon", "pune", "kota"])
    assert (validation.n_rows, validation.failed_cities) == (19, ["pune"])
    assert run_validation(workspace, ["gurgaon"]).failed_cities == []
    assert collect_rows(
        workspace.reports.read("validation"), "city", "overall", "problems"
    ) == [
        ("gurgaon", "PASS", ""),
        ("kota", "SKIP", ""),
        ("pune", "FAIL", "lat_lng_fill_rate,row_count"),
    ]


def test_cleaned_output_violations_are_counted_per_rule(spark):
    schema = (
        "property_type string, price double, area double, bhk int, rera_approved int"
    )
    rows = [
        ("plot", 151.0, None, 2, 0),
        (None, 0.009, 900.0, 2, 2),
        ("flat", 150.0, 1.0, 0, 1),
    ]
    cleaned_df = create_df(spark, schema, rows)
    assert dict(
        collect_rows(
            checks.cleaned_output_violations(cleaned_df), "rule_name", "violations"
        )
    ) == {
        "missing_columns": 5,
        "null_area": 1,
        "null_log_price": 0,
        "null_price": 0,
        "plot_bhk": 1,
        "price_too_high": 1,
        "price_too_low": 1,
        "rera_binary": 1,
        "unknown_type": 1,
    }
