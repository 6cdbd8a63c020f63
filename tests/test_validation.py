"""Tests for validating snapshots whose files have different schemas."""

import datetime

import pyarrow.parquet as pq
import pytest

from plinth.plans.validate import validate_all_snapshots, run_validation
from plinth.plans.workspace import Workspace
from tests.support import DAY, arrow_table, listing, collect_rows, write_inputs

LATER = DAY + datetime.timedelta(7)

MISSING_COLUMNS = {
    ("delhi", DAY): ["price"],
    ("gurgaon", DAY): [],
    ("gurgaon", LATER): ["sector", "age"],
    ("kota", DAY): ["property_id", "lat", "lng"],
    ("pune", DAY): ["sector"],
    ("pune", LATER): [],
}


@pytest.mark.parametrize("place", ["archive", "store"])
def test_each_snapshot_is_validated_using_its_own_schema(spark, data, tmp_path, place):
    workspace = Workspace(spark, write_inputs(tmp_path / "in", data), tmp_path / "out")
    for (city, day), missing_columns in MISSING_COLUMNS.items():
        rows = [
            listing(n, folder_city=city, snapshot_date=day, amenities=None)
            for n in range(10)
        ]
        table = arrow_table("raw_listings", rows).drop_columns(missing_columns)
        if place == "store":
            workspace.snapshots.write(spark.createDataFrame(table))
        else:
            pq.write_to_dataset(table, tmp_path / "in" / "raw_listings.parquet")

    results = sorted(
        validate_all_snapshots(
            workspace.snapshots, workspace.inputs.city_rules
        ).collect()
    )
    assert [
        (row.n_cols, row.missing, row.failures, row.overall) for row in results
    ] == [
        (25, "price", 1, "FAIL"),
        (26, "", 0, "PASS"),
        (24, "age,sector", 1, "FAIL"),
        (23, "", 0, "PASS"),
        (25, "sector", 1, "FAIL"),
        (26, "", 0, "PASS"),
    ]
    assert {"duplicates", "lat_lng_present"} <= set(results[3].problems.split(","))
    validation = run_validation(workspace)
    assert validation.failed_cities == ["delhi", "gurgaon"]
    latest_problems = [row.problems for row in (results[i] for i in (0, 2, 3, 5))]
    assert (
        collect_rows(validation.verdicts.filter("overall != 'SKIP'"), "problems")
        == latest_problems
    )
    assert collect_rows(run_validation(workspace, ["noida"]).verdicts, "overall") == [
        "SKIP"
    ]
