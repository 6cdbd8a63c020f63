"""Tests for compacting the streaming log into finished snapshots."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from plinth.errors import ConflictError
from plinth.functions.sql import derive_columns, lit
from plinth.sources.files import StagingFolders
from plinth.sources.partitions import SnapshotFolders
from plinth.sources.streamed import StreamedSnapshots
from plinth.sources.tables import Table
from tests.support import (
    NOON,
    create_df,
    listing,
    explain_plan,
    collect_rows,
    corrupt_parquet_files,
    get_parquet_mtimes,
)


def day(offset: int) -> datetime.date:
    return NOON.date() + datetime.timedelta(offset)


def make_batch_log(
    spark,
    day_offset: int,
    ids: str,
    displacing: int | None = None,
    price: float | None = 1.5,
):
    """Build one day's micro-batch log rows, optionally superseding the same listings up to day `displacing`."""
    rows = (
        listing(0, property_id=property_id, snapshot_date=day(day_offset), price=price)
        for property_id in ids
    )
    until_expr = "date(NULL)" if displacing is None else lit(day(displacing))
    return derive_columns(
        create_df(spark, "raw_listings", rows), displaces_until=until_expr
    )


def read_ids_by_day(store: StreamedSnapshots) -> dict[int, str]:
    ids_by_day = {}
    for property_id, date in collect_rows(
        store.read().select("property_id", "snapshot_date")
    ):
        ids_by_day[(date - day(0)).days] = (
            ids_by_day.get((date - day(0)).days, "") + property_id
        )
    return ids_by_day


def read_file_ids_by_day(store: StreamedSnapshots) -> dict[int, str]:
    tables = {
        date: pq.read_table(folder.path)
        for (_, date), folder in store.finished.held().items()
    }
    return {
        (date - day(0)).days: "".join(sorted(table["property_id"].to_pylist()))
        for date, table in tables.items()
    }


@pytest.fixture
def displaced(spark, folder) -> StreamedSnapshots:
    """Return four compacted daily snapshots plus late rows that empty day 4, remove one row from day 3 and leave day 2 as is."""
    store = StreamedSnapshots(folder)
    day1_df, day2_df, day3_df, day4_df = (
        make_batch_log(spark, offset, ids)
        for offset, ids in enumerate(("a", "bc", "de", "fg"), 1)
    )
    store.add(day1_df.union(day2_df).union(day3_df).union(day4_df), 0)
    store.finish()
    store.add(
        make_batch_log(spark, 2, "df", displacing=4).union(
            make_batch_log(spark, 0, "g", displacing=4, price=None)
        ),
        1,
    )
    store.add(make_batch_log(spark, 1, "df", displacing=4), 2)
    return store


EXPECTED_IDS_BY_DAY = {1: "adf", 2: "bc", 3: "e"}


def test_compaction_rewrites_only_changed_snapshots_and_drops_empty_ones(
    displaced, tmp_path
):
    mtimes_before = get_parquet_mtimes(tmp_path / "finished")
    assert (read_ids_by_day(displaced), displaced.newest(["gurgaon"])) == (
        EXPECTED_IDS_BY_DAY,
        {("gurgaon", day(3))},
    )

    assert displaced.finish() == {("gurgaon", day(offset)) for offset in (1, 3, 4)}
    assert (
        read_ids_by_day(displaced)
        == read_file_ids_by_day(displaced)
        == EXPECTED_IDS_BY_DAY
    )
    assert displaced.newest(["gurgaon"]) == {("gurgaon", day(3))}
    unchanged_files = mtimes_before.items() & get_parquet_mtimes(tmp_path).items()
    assert {file.parent.name for file, _ in unchanged_files} == {
        f"snapshot_date={day(offset)}" for offset in (2, 4)
    }
    assert (
        get_parquet_mtimes(tmp_path / "log")
        == get_parquet_mtimes(tmp_path / "draft")
        == {}
    )
    assert not any(
        node in explain_plan(displaced.read())
        for node in ("Exchange", "Join", "Aggregate")
    )
    assert displaced.finish() == set()


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (StagingFolders, "write", 1),
        (Table, "replace", 1),
        (SnapshotFolders, "write", 1),
        (Table, "replace", 2),
    ],
)
def test_crash_after_any_step_causes_no_data_loss_or_duplicates(
    spark, displaced, folder, monkeypatch, owner, step, call
):
    calls, original = [], getattr(owner, step)

    def crash_after_call(*args, **kwargs):
        calls.append(original(*args, **kwargs))
        if len(calls) == call:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, crash_after_call)
        displaced.finish()
    if owner is not StagingFolders and call == 1:
        # Simulate a crash partway through overwriting this partition.
        corrupt_parquet_files(Path(folder.path), f"snapshot_date={day(1)}")

    restarted = StreamedSnapshots(folder)
    assert (read_ids_by_day(restarted), restarted.newest(["gurgaon"])) == (
        EXPECTED_IDS_BY_DAY,
        {("gurgaon", day(3))},
    )
    restarted.add(make_batch_log(spark, 1, "df", displacing=4), 2)
    restarted.add(make_batch_log(spark, 3, "h"), 3, finish_every=1)
    assert (
        read_ids_by_day(restarted)
        == read_file_ids_by_day(restarted)
        == EXPECTED_IDS_BY_DAY | {3: "eh"}
    )


def test_file_count_stays_bounded_when_each_batch_is_a_separate_run(
    spark, folder, tmp_path
):
    path_counts = []
    for batch_id, property_id in enumerate("abcdefghi"):
        StreamedSnapshots(folder).add(
            make_batch_log(spark, 0, property_id).coalesce(1), batch_id, finish_every=3
        )
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert (
        path_counts[3:6] == path_counts[6:]
        and len(get_parquet_mtimes(tmp_path / "finished")) == 1
    )
    assert read_file_ids_by_day(StreamedSnapshots(folder)) == {0: "abcdefghi"}
    with pytest.raises(ConflictError):
        StreamedSnapshots(folder).add(make_batch_log(spark, 0, "z"), 0)
