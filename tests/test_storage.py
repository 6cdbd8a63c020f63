import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from plinth.errors import ConflictError, MissingDataError, SettingsError
from plinth.operators.encoding import LocationLookup
from plinth.plans.clean import run_cleaning
from plinth.plans.history import (
    HistoryStore,
    compute_history_changes,
    merge_into_history,
    scan_current,
)
from plinth.plans.validate import run_validation
from plinth.plans.workspace import Workspace
from plinth.sources.features import FeatureStore
from plinth.sources.files import spread
from plinth.sources.reports import ReportStore
from plinth.sources.scratch import scratch_folder, materialize_for_join, shared_folder
from plinth.sources.snapshots import SnapshotStore
from plinth.sources.tables import Table
from tests.support import (
    DAY,
    NAN,
    NOON,
    arrow_table,
    assert_same_rows,
    create_df,
    listing,
    explain_plan,
    collect_rows,
    shuffled_columns,
    count_shuffled_rows,
    corrupt_parquet_files,
    get_parquet_mtimes,
    write_inputs,
    write_table,
)

LATER = DAY + datetime.timedelta(7)


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "if(id < 99, id, raise_error('lost')) AS id"
            )
        )
    assert collect_rows(table.read(), "id") == [0, 1, 2]


def test_table_can_be_overwritten_by_query_on_itself(spark, folder):
    table = Table(folder)
    table.replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert (collect_rows(original_df, "id"), collect_rows(table.read(), "id")) == (
        [0, 1, 2],
        [10, 11, 12],
    )


def test_special_partition_values_round_trip(spark, folder):
    # Synthetic city names that have special meaning in paths or glob patterns.
    cities = [
        "a/b",
        "../up",
        "x=y",
        "50% [new]*",
        "पुणे",
        " ",
        "",
        "Pune",
        "pune",
        "007",
    ]
    df = create_df(
        spark,
        "n int, folder_city string, snapshot_date date",
        [(*row, DAY) for row in enumerate(cities)],
    )
    store = SnapshotStore(folder / "with space")
    store.write(df)
    store.write(df.filter("n < 5"))
    assert_same_rows(store.read(), df)
    assert_same_rows(*store.read_by_columns(), df)
    store.write(df.filter("n > 3"), replacing=[(city, DAY) for city in cities])
    assert_same_rows(store.read(), df.filter("n > 3"))
    assert_same_rows(
        ReportStore(folder / "reports").publish("by_city", df, split_by="folder_city"),
        df,
    )


def test_empty_table_keeps_columns_and_missing_table_raises(spark, folder):
    table = Table(folder, ["city"])
    with pytest.raises(MissingDataError):
        table.read()
    table.replace(create_df(spark, "n int, city string", []))
    assert (table.read().columns, table.read().count()) == (["n", "city"], 0)


def test_overwrites_do_not_accumulate_files_or_directories(spark, folder, tmp_path):
    df = create_df(spark, "raw_listings", [listing(1)]).coalesce(1)
    path_counts = []
    for _ in range(4):
        Table(folder / "table").replace(df)
        SnapshotStore(folder / "snapshots").write(df)
        ReportStore(folder / "reports", DAY).publish("listings", df)
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert path_counts[1] == path_counts[2] == path_counts[3]


def test_table_side_tables_and_metadata_commit_atomically(spark, folder):
    table = Table(folder)
    table.replace(spark.range(1), {"run": 1}, labels=spark.range(1))
    failing_df = spark.range(2).selectExpr("int(raise_error('lost')) AS id")
    for _ in range(2):
        with pytest.raises(Exception, match="lost"):
            table.replace(failing_df, {"run": 2}, labels=spark.range(2))
    assert (table.read().count(), table.read("labels").count(), table.notes()) == (
        1,
        1,
        {"run": 1},
    )


def test_commit_file_is_never_overwritten(folder):
    folder.create_json("1.json", {"by": "first"})
    with pytest.raises(ConflictError):
        folder.create_json("1.json", {"by": "second"})
    assert (folder.names(), folder.read_json("1.json")) == (["1.json"], {"by": "first"})


def test_rerun_overwrites_only_its_own_snapshot(spark, folder, tmp_path):
    def create_listings_df(*rows):
        return create_df(spark, "raw_listings", rows)

    write_table(
        tmp_path / "archive.parquet",
        "raw_listings",
        [listing(1), listing(2, folder_city="kota")],
    )
    store = SnapshotStore(folder / "store", archive=folder / "archive.parquet")
    store.write(
        create_listings_df(
            listing(3, snapshot_date=LATER), listing(4, folder_city="kota")
        )
    )
    store.write(
        create_listings_df(listing(5, snapshot_date=LATER, city="wrong", price=NAN))
    )
    assert collect_rows(store.read(), "row_id") == [1, 4, 5]
    latest_df = store.scan_latest(["gurgaon", "kota"])
    assert collect_rows(latest_df, "row_id", "city", "price") == [
        (4, "kota", 1.5),
        (5, "gurgaon", None),
    ]


def test_history_merge_is_idempotent_and_order_independent(spark, tmp_path):
    old_df = create_df(
        spark,
        "raw_listings",
        [listing(1, property_id="a"), listing(2, property_id="gone")],
    )
    changes = [
        {"property_id": "a", "price": None},
        {"property_id": "a", "price": 9.0},
        {"property_id": None},
    ]
    changes.append({"property_id": "a", "folder_city": "pune"})
    new_df = create_df(
        spark,
        "raw_listings",
        [listing(n, snapshot_date=LATER, **row) for n, row in enumerate(changes, 3)],
    )
    for scenario, batches in {
        "in order": [old_df, new_df],
        "late and twice": [new_df, old_df, new_df],
    }.items():
        for batch_df in batches:
            history_df = merge_into_history(
                Workspace(spark, tmp_path, tmp_path / scenario), batch_df
            )
        assert collect_rows(
            history_df.select(
                "row_id", "city", "property_id", "first_seen", "last_seen", "price"
            )
        ) == [
            (2, "gurgaon", "gone", DAY, DAY, 1.5),
            (3, "gurgaon", "a", DAY, LATER, None),
            (6, "pune", "a", LATER, LATER, 1.5),
        ]


def test_small_batch_does_not_shuffle_or_rewrite_history(spark, tmp_path):
    history = HistoryStore(Workspace(spark, tmp_path, tmp_path / "out"))
    history.merge(create_df(spark, "raw_listings", map(listing, range(200))))
    mtimes_before = get_parquet_mtimes(tmp_path)
    changes_df = compute_history_changes(
        history.read().filter("row_id < 3"), history.read()
    )
    assert (
        "BroadcastHashJoin LeftSemi" in explain_plan(changes_df)
        and len(shuffled_columns(changes_df)) == 1
    )
    assert count_shuffled_rows(changes_df) <= 6

    history.merge(
        create_df(
            spark,
            "raw_listings",
            [listing(1), listing(2, snapshot_date=LATER), listing(500)],
        )
    )
    recent_df = history.recent.read().select("row_id", "first_seen", "last_seen")
    assert collect_rows(recent_df) == [(2, DAY, LATER), (500, DAY, DAY)]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert history.read().count() == 201
    assert (
        "Aggregate" not in explain_plan(history.read())
        and count_shuffled_rows(history.read()) <= 3
    )


def test_history_compaction_bounds_file_count(spark, tmp_path):
    history = HistoryStore(Workspace(spark, tmp_path, tmp_path / "out"))
    file_counts = []
    rows = [listing(n, folder_city=["gurgaon", "", "007"][n % 3]) for n in range(30)]
    history.merge(create_df(spark, "raw_listings", rows))
    for n in range(1, 8):
        day = DAY + datetime.timedelta(n if n % 2 else -n)
        rows += [
            rows[n // 2] | {"row_id": 100 + n, "snapshot_date": day},
            listing(200 + n),
        ]
        history.merge(create_df(spark, "raw_listings", rows[-2:]))
        file_counts.append(len(get_parquet_mtimes(tmp_path)))
    assert 1 < history.settled.version() < 4 and max(file_counts) <= 8
    single_batch_df = merge_into_history(
        Workspace(spark, tmp_path, tmp_path / "at once"),
        create_df(spark, "raw_listings", rows),
    )
    assert_same_rows(history.read(), single_batch_df)


def test_validation_and_cleaning_read_only_latest_partitions(spark, data, tmp_path):
    def create_snapshots_df(city: str, *days: datetime.date):
        rows = (
            listing(100 * day.day + n, folder_city=city, snapshot_date=day)
            for day in days
            for n in range(day.day)
        )
        return create_df(spark, "raw_listings", rows)

    inputs = write_inputs(tmp_path / "in", data)
    archived_df = create_snapshots_df("gurgaon", DAY, LATER).union(
        create_snapshots_df("noida", DAY)
    )
    archived_df.write.parquet(
        str(inputs / "raw_listings.parquet"),
        partitionBy=["folder_city", "snapshot_date"],
    )
    workspace = Workspace(spark, inputs, tmp_path / "out")
    deleted_date = LATER + datetime.timedelta(1)
    workspace.snapshots.write(create_snapshots_df("noida", DAY, LATER, deleted_date))
    workspace.snapshots.write(
        create_snapshots_df("noida"), replacing=[("noida", deleted_date)]
    )
    for day in (DAY, deleted_date):
        corrupt_parquet_files(tmp_path, f"snapshot_date={day}")

    assert workspace.snapshots.newest(["gurgaon", "noida", "kota"]) == {
        ("gurgaon", LATER),
        ("noida", LATER),
    }
    assert (
        run_validation(workspace).n_rows
        == run_cleaning(workspace).count()
        == 2 * LATER.day
    )
    assert all(
        f"={LATER}/" in file
        for file in workspace.snapshots.scan_latest(["gurgaon", "noida"]).inputFiles()
    )
    corrupt_parquet_files(tmp_path, "snapshot_date=*")
    assert Workspace(spark, inputs, tmp_path / "out").snapshots.newest(["noida"]) == {
        ("noida", LATER)
    }


def test_scan_current_returns_latest_record_per_listing(spark):
    old_rows = [
        listing(1, property_id="a"),
        listing(2),
        listing(3, property_id=None),
        listing(4, folder_city="kota"),
    ]
    new_rows = [
        listing(5, property_id="a", snapshot_date=LATER),
        listing(6, property_id=None, snapshot_date=LATER),
    ]
    assert collect_rows(
        scan_current(
            create_df(spark, "raw_listings", old_rows + new_rows), ["gurgaon"]
        ),
        "row_id",
    ) == [2, 3, 5, 6]


def test_republishing_overwrites_only_matching_report_and_date(spark, folder):
    report_df = create_df(
        spark,
        "entry string, at timestamp, share double",
        [(" नगर\t\n", NOON, 1 / 3), ("", None, None)],
    )
    ReportStore(folder, DAY).publish("profile", report_df)
    later_store = ReportStore(folder, LATER)
    later_store.publish("counts", report_df)
    later_store.publish("profile", report_df)
    later_store.publish("profile", report_df.limit(0))

    assert (later_store.names(), later_store.dates("profile")) == (
        ["counts", "profile"],
        [DAY, LATER],
    )
    assert (
        later_store.read("profile").count(),
        later_store.read("counts").count(),
    ) == (0, 2)
    assert_same_rows(later_store.read("profile", DAY).drop("run_date"), report_df)
    with pytest.raises(MissingDataError, match=r"\['counts', 'profile'\]"):
        later_store.read("absent")
    with pytest.raises(MissingDataError, match=str(LATER)):
        later_store.read("counts", DAY)


@pytest.mark.parametrize("name", ["../outside", "a/b", "/absolute", "..", ""])
def test_report_name_rejects_path_traversal(folder, name):
    with pytest.raises(SettingsError):
        ReportStore(folder).read(name)


@pytest.mark.parametrize(
    ("listed", "used"),
    [(["bhk", "gone", "area"], ("bhk", "area")), (None, ("area", "bhk"))],
)
def test_feature_names_use_stored_list_or_fall_back_to_column_types(
    spark, folder, listed, used
):
    features_df = create_df(
        spark,
        "row_id bigint, area double, bhk int, price double, log_price double, city string",
        [],
    )
    store = FeatureStore(folder)
    store.write(features_df, listed, spark.range(1))
    assert store.read().names == used


def test_only_small_tables_are_broadcast(spark, any_table_size):
    joined_df = spark.range(10**9).join(materialize_for_join(spark.range(3)), "id")
    assert ("BroadcastHashJoin" in explain_plan(joined_df)) == (
        any_table_size == "broadcast"
    )


def test_materialize_for_join_computes_input_once(spark, any_table_size):
    batches_read = spark.sparkContext.accumulator(0)

    def count_batches(batches):
        for batch in batches:
            batches_read.add(1)
            yield batch

    assert (
        materialize_for_join(
            spark.range(0, 30, 1, 3).mapInArrow(count_batches, "id bigint")
        ).count()
        == 30
    )
    assert batches_read.value == 3


@pytest.mark.parametrize("is_cached", [False, True])
def test_encodings_without_source_files_are_split_above_broadcast_threshold(
    spark, any_table_size, is_cached
):
    encodings_df = spark.range(100).selectExpr(
        "'locality' AS feature", "string(id) AS category", "1L AS n"
    )
    lookup = LocationLookup.of(encodings_df.cache() if is_cached else encodings_df)
    assert (lookup.rare is None, encodings_df.storageLevel.useMemory) == (
        any_table_size == "broadcast",
        is_cached,
    )
    encodings_df.unpersist()


def test_scratch_folders_are_unique_and_under_session_shared_folder(spark):
    assert scratch_folder(spark).path.startswith(shared_folder(spark).path + "/")
    assert scratch_folder(spark).path != scratch_folder(spark).path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session).path == "hdfs:///shared"


def test_table_with_enough_row_groups_is_not_repartitioned(spark, tmp_path: Path):
    parallelism = spark.sparkContext.defaultParallelism
    table = arrow_table("n int", [(n,) for n in range(parallelism)])
    pq.write_table(table, tmp_path / "whole.parquet")
    pq.write_table(table, tmp_path / "split.parquet", row_group_size=1)
    single_group_df, multi_group_df = (
        spread(spark.read.parquet(f"{tmp_path}/{name}.parquet"), "n")
        for name in ("whole", "split")
    )
    assert (
        "Exchange" in explain_plan(single_group_df),
        "Exchange" in explain_plan(multi_group_df),
    ) == (parallelism > 1, False)
