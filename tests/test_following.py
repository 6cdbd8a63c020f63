"""Tests for keeping the listing history in sync as snapshots are added, overwritten and emptied."""

import datetime
import random

import pytest

from plinth.functions.sql import derive_columns, lit
from plinth.plans import history as history_module
from plinth.plans.history import HistoryStore, run_history_merge
from plinth.plans.workspace import Workspace
from plinth.sources.files import Folder
from tests.support import (
    DAY,
    create_df,
    listing,
    corrupt_parquet_files,
    get_parquet_mtimes,
    write_inputs,
)


def day(offset: int) -> datetime.date:
    return DAY + datetime.timedelta(offset)


def make_snapshot_df(
    spark,
    day_offset: int,
    ids,
    city: str = "gurgaon",
    price: float | None = 1.5,
    first_row: int = 0,
):
    common_fields = {
        "folder_city": city,
        "snapshot_date": day(day_offset),
        "price": price,
    }
    rows = (
        listing(n, property_id=property_id, **common_fields)
        for n, property_id in enumerate(ids, first_row)
    )
    return create_df(spark, "raw_listings", rows)


def state(history: HistoryStore) -> dict[tuple, tuple]:
    rows = history.read().collect()
    rows_by_key = {
        (row.city, row.property_id): (
            row.first_seen,
            row.last_seen,
            row.row_id,
            row.price,
        )
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def rebuild_history(workspace: Workspace) -> dict[tuple, tuple]:
    rows_by_key = {}
    for row in sorted(
        workspace.snapshots.read().collect(),
        key=lambda row: (row.snapshot_date, -row.row_id),
    ):
        if row.property_id is not None:
            first_seen, *_ = rows_by_key.get(
                (row.folder_city, row.property_id), [row.snapshot_date]
            )
            rows_by_key[row.folder_city, row.property_id] = (
                first_seen,
                row.snapshot_date,
                row.row_id,
                row.price,
            )
    return rows_by_key


@pytest.fixture
def workspace(spark, data, tmp_path) -> Workspace:
    return Workspace(spark, write_inputs(tmp_path / "in", data), tmp_path / "out")


@pytest.fixture
def never_compacted(monkeypatch):
    monkeypatch.setattr(history_module, "_COMPACT_FROM", 1_000)


def test_incremental_history_matches_full_rebuild_after_random_reruns(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(history_module, "_COMPACT_FROM", 2)
    rng = random.Random(4)
    store = workspace.snapshots
    history = HistoryStore(workspace)
    store.write(
        make_snapshot_df(spark, 0, "abcd")
        .union(make_snapshot_df(spark, 1, "cdef"))
        .union(make_snapshot_df(spark, 2, "adg"))
    )
    for city, offset, count in [
        ("", 0, 5),
        ("gurgaon", 2, 4),
        ("gurgaon", 0, 0),
        ("gurgaon", 1, 7),
        ("", 0, 2),
    ]:
        ids = rng.choices([*"abcdefgh", None], k=count)
        store.write(
            make_snapshot_df(spark, offset, ids, city, rng.random(), rng.randrange(99)),
            replacing=[(city, day(offset))],
        )
        history.follow(store)
        assert state(history) == rebuild_history(workspace)
    assert history.settled.version() > 1 and history.recent.version() > 1


def test_reads_only_changed_snapshots_and_those_containing_removed_listings(
    spark, workspace, tmp_path, never_compacted
):
    store = workspace.snapshots
    history = HistoryStore(workspace)
    store.write(
        make_snapshot_df(spark, 0, "ab")
        .union(make_snapshot_df(spark, 1, "cd"))
        .union(make_snapshot_df(spark, 2, "ace"))
    )
    store.write(make_snapshot_df(spark, 1, "c", "kota"))
    assert len(history.follow(store)) == 4
    corrupt_parquet_files(tmp_path / "out/snapshots", f"snapshot_date={day(0)}")
    corrupt_parquet_files(tmp_path / "out/snapshots", "folder_city=kota/*")

    store.write(make_snapshot_df(spark, 2, "af", price=2.0, first_row=7))
    assert history.follow(store) == {("gurgaon", day(2))}
    assert state(history) == {
        ("gurgaon", "a"): (day(0), day(2), 7, 2.0),
        ("gurgaon", "b"): (day(0), day(0), 1, 1.5),
        ("gurgaon", "c"): (day(1), day(1), 0, 1.5),
        ("gurgaon", "d"): (day(1), day(1), 1, 1.5),
        ("gurgaon", "f"): (day(2), day(2), 8, 2.0),
        ("kota", "c"): (day(1), day(1), 0, 1.5),
    }
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert (
        history.follow(store) == set() and get_parquet_mtimes(tmp_path) == mtimes_before
    )


def test_deleted_listing_stays_deleted_after_merge_and_compaction(
    spark, workspace, monkeypatch
):
    store = workspace.snapshots
    history = HistoryStore(workspace)
    for ids in ("abcdefghijklmnopqrstuvwx", "yz"):
        store.write(make_snapshot_df(spark, len(ids), ids))
    history.follow(store)
    store.write(make_snapshot_df(spark, 2, "y"))
    history.follow(store)
    for compaction_threshold, expected_version in ((1_000, 1), (0, 2)):
        monkeypatch.setattr(history_module, "_COMPACT_FROM", compaction_threshold)
        history.merge(make_snapshot_df(spark, 2, "y"))
        assert (state(history), history.settled.version()) == (
            rebuild_history(workspace),
            expected_version,
        )
    assert history.follow(store) == set()


def test_late_pages_correct_history_before_and_after_log_compaction(
    spark, data, tmp_path, never_compacted
):
    archived_rows = [listing(1, property_id="old", snapshot_date=day(-9))]
    workspace = Workspace(
        spark,
        write_inputs(tmp_path / "in", data, raw_listings=archived_rows),
        tmp_path / "out",
    )
    stream_store = workspace.snapshots.streamed
    history = HistoryStore(workspace)
    stream_store.add(
        derive_columns(make_snapshot_df(spark, 4, "abc"), displaces_until="date(NULL)"),
        0,
        finish_every=1,
    )
    assert run_history_merge(workspace).count() == 4

    late_df = make_snapshot_df(spark, 1, "a", price=0.9).union(
        make_snapshot_df(spark, 1, "b", price=None)
    )
    stream_store.add(derive_columns(late_df, displaces_until=lit(day(4))), 1)
    assert history.follow(workspace.snapshots) == {
        ("gurgaon", day(1)),
        ("gurgaon", day(4)),
    }
    corrected = state(history)
    assert {property_id: row[1] for (_, property_id), row in corrected.items()} == {
        "old": day(-9),
        "a": day(1),
        "c": day(4),
    }
    stream_store.finish()
    history.follow(workspace.snapshots)
    assert state(history) == corrected == rebuild_history(workspace)


def test_recovers_from_interrupted_run_even_with_missing_columns(
    spark, workspace, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    store = workspace.snapshots
    history = HistoryStore(workspace)
    store.write(make_snapshot_df(spark, 0, "ab"))
    history.follow(store)
    before = state(history)
    store.write(make_snapshot_df(spark, 1, "b").drop("price"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_json", crash)
        history.follow(store)
    assert state(history) == before
    assert history.follow(store) == {("gurgaon", day(1))}
    assert state(history) == before | {("gurgaon", "b"): (day(0), day(1), 0, None)}
