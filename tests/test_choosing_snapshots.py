"""Tests for point-in-time snapshot selection and fallback to earlier snapshots when validation fails."""

import datetime

import pytest
from plinth.functions.sql import derive_columns
from plinth.plans.workspace import Workspace
from tests.support import DAY, create_df, listing, write_inputs


def day(offset: int) -> datetime.date:
    return DAY + datetime.timedelta(offset)


def make_snapshot_rows(
    city: str, day_offset: int, size: int = 12, **overrides
) -> list[dict]:
    """Build the rows of one city's snapshot. Snapshots with fewer than ten rows fail validation."""
    first_row_id = 10_000 * len(city) + 100 * day_offset
    return [
        listing(
            first_row_id + n,
            folder_city=city,
            snapshot_date=day(day_offset),
            **overrides,
        )
        for n in range(size)
    ]


@pytest.fixture
def workspace(spark, data, tmp_path) -> Workspace:
    """Gurgaon has snapshots in all three layers; its last two fail validation. Noida's pass, and Pune's only one fails."""
    input_dir = write_inputs(
        tmp_path / "in",
        data,
        raw_listings=make_snapshot_rows("gurgaon", 1)
        + make_snapshot_rows("pune", 1, size=2),
    )
    workspace = Workspace(spark, input_dir, tmp_path / "out")
    stored_rows = (
        make_snapshot_rows("gurgaon", 0)
        + make_snapshot_rows("gurgaon", 2, price=None)
        + make_snapshot_rows("noida", 0)
        + make_snapshot_rows("noida", 2)
    )
    workspace.snapshots.write(create_df(spark, "raw_listings", stored_rows))
    streamed_df = create_df(
        spark, "raw_listings", make_snapshot_rows("gurgaon", 3, size=4)
    )
    workspace.snapshots.streamed.add(
        derive_columns(streamed_df, displaces_until="date(NULL)"), 0
    )
    return workspace


def test_finds_latest_snapshot_as_of_date_across_layers(workspace):
    for _ in ("logged", "finished"):
        actual = [
            workspace.snapshots.newest(["gurgaon"], day(offset))
            for offset in range(-1, 5)
        ]
        assert actual == [
            set(),
            *({("gurgaon", day(offset))} for offset in (0, 1, 2, 3, 3)),
        ]
        workspace.snapshots.streamed.finish()
