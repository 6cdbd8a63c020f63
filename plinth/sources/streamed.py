"""Storage for streamed listings: a short log of micro-batches, periodically compacted into finalized snapshots.

    log/0, log/1, ...           micro-batches written since the last compaction
    finished/folder_city=X/snapshot_date=Y
    ledger                      the last compacted batch id, and the snapshots that the compaction changed
    draft                       the new rows of those snapshots, staged until they are published

A late-arriving advert may supersede one that is already stored. It then carries `displaces_until`, the latest
possible snapshot date of the superseded row, and acts as its tombstone, even if it is invalid itself. Only the
snapshots between the two dates are scanned, and only those that actually change are rewritten.

A compaction commits with a single ledger write once the draft is complete. Until a second write marks the draft
as published, readers load the affected snapshots from the draft, and any later writer retries the publish.
"""

import datetime
from collections.abc import Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.errors import ConflictError
from plinth.functions.sql import derive_columns, project, aggregate_by
from plinth.sources.files import StagingFolders, Folder
from plinth.sources.partitions import (
    MAX_DATE,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
    Snapshot,
    SnapshotFolders,
    Wanted,
    get_latest_snapshots,
    only,
    collect_snapshot_keys,
)
from plinth.sources.schemas import SCHEMAS
from plinth.sources.scratch import materialize_for_join, create_small_table
from plinth.sources.tables import Table

# Compact the log once it has this many batches. Lower values make reads cheaper but rewrite partitions more often.
FINALIZE_INTERVAL = 32

_SCHEMA = SCHEMAS["raw_listings"]

# Commit marker, written after a batch's data files. Log folders without it are ignored.
_BATCH_MARKER = "_batch.json"

# Row ids decrease with each batch, so a tombstone deletes the rows of its listing that have greater ids.
_TOMBSTONE_CONDITION = (
    "folder_city = buried_city AND property_id = buried_id AND row_id > standing_row"
)


class _PendingChanges(NamedTuple):
    """The snapshots whose partitions are stale, and their up-to-date rows."""

    snapshots: set[Snapshot]
    rows: DataFrame | None


class StreamedSnapshots:
    """The snapshots of one stream. Like `Table`, supports one writer at a time: the stream or a finalization job."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.finished = SnapshotFolders(folder / "finished")
        self._ledger = Table(folder / "ledger")
        self._drafts = StagingFolders()
        self._resolved: dict[tuple[int, int], _PendingChanges] = {}

    def add(
        self, adverts: DataFrame, batch_id: int, finish_every: int = FINALIZE_INTERVAL
    ) -> None:
        """Append a micro-batch of typed adverts, each the earliest of its listing, to the log. Idempotent on replay."""
        self._move_draft()
        pending = self._pending()
        last_batch_id = max(pending, default=self._notes()["through"])
        if batch_id < last_batch_id:
            raise ConflictError(
                f"{self.folder.path} has batches up to {last_batch_id}, but the stream is at {batch_id}"
            )
        if batch_id == last_batch_id:
            # Spark commits a batch's state only if all its rows are consumed.
            adverts.write.save(format="noop", mode="overwrite")
            return
        # Row ids encode the batch id, partition id and row index, and are negative to avoid colliding with batch jobs.
        offset_expr = f"shiftleft(bigint(spark_partition_id()), 25) + monotonically_increasing_id() % {2**33}"
        batch_df = derive_columns(
            adverts,
            row_id=f"-1 - {batch_id << 40}L - ({offset_expr})",
            folder_city="city",
        )
        batch_folder = self.folder / "log" / str(len(pending))
        self._drafts.write(
            project(batch_df, *SNAPSHOT_COLUMNS, "displaces_until"), batch_folder
        )
        batch_folder.create_json(_BATCH_MARKER, {"batch": batch_id})
        if len(pending) + 1 >= finish_every:
            self.finish()

    def finish(self) -> set[Snapshot]:
        """Compact the log into the finalized snapshots, and return those that were changed or emptied."""
        published = self._move_draft()
        if not (pending := self._pending()):
            return published
        snapshots, changes_df = self._changes()
        if snapshots:
            self._drafts.write(
                changes_df.hint("rebalance", *SNAPSHOT_KEY), self.folder / "draft"
            )
        self._record(max(pending), snapshots, is_moving=True)
        self._move_draft()
        self._drafts.free()
        return snapshots

    def read(self, selection: Wanted = None) -> DataFrame | None:
        """Return finalized and pending listings whose earliest streamed advert has a price and an area, or None."""
        changed, changes_df = self._changes()
        dfs = [
            self.finished.read(
                (
                    self.finished.held(selection).keys() - changed
                    if changed
                    else selection
                ),
                _SCHEMA,
            )
        ]
        if changed and (selection is None or not changed.isdisjoint(selection)):
            dfs.append(only(changes_df, selection))
        return _union_non_null(*dfs)

    def held(self, selection: Wanted = None) -> set[Snapshot]:
        changed, changes_df = self._changes()
        return self.finished.held(selection).keys() - changed | (
            collect_snapshot_keys(only(changes_df, selection)) if changed else set()
        )

    def newest(
        self, cities: Collection[str], as_of: datetime.date = MAX_DATE
    ) -> set[Snapshot]:
        changed = self._changes().snapshots
        return get_latest_snapshots(
            self.finished.newest(cities, as_of, ignoring=changed) | self.held(changed),
            cities,
            as_of,
        )

    def versions(self) -> dict[Snapshot, str]:
        """Return each snapshot's version. Stale partitions are versioned by the last batch that may affect them."""
        changed = self._changes().snapshots
        last_batch_id = max(self._pending(), default=self._notes()["through"])
        unchanged_versions = {
            snapshot: version
            for snapshot, version in self.finished.versions().items()
            if snapshot not in changed
        }
        return unchanged_versions | dict.fromkeys(
            self.held(changed), f"batch {last_batch_id}"
        )

    def columns(self, selection: Wanted = None) -> dict[Snapshot, set[str]]:
        return {snapshot: set(SNAPSHOT_COLUMNS) for snapshot in self.held(selection)}

    def _notes(self) -> dict:
        return (
            self._ledger.notes()
            if self._ledger.exists()
            else {"through": -1, "moving": []}
        )

    def _record(
        self, last_batch_id: int, changed: set[Snapshot], is_moving: bool
    ) -> None:
        changed_keys_df = create_small_table(
            self.folder.spark, changed, "folder_city string, snapshot_date date"
        ).coalesce(1)
        staged = [(city, day.isoformat()) for city, day in sorted(changed) if is_moving]
        self._ledger.replace(
            changed_keys_df, {"through": last_batch_id, "moving": staged}
        )

    def _pending(self) -> dict[int, Folder]:
        """Return the folders of uncompacted batches by id. Compacted batches remain until their folder is reused."""
        log_folder = self.folder / "log"
        last_compacted_id = self._notes()["through"]
        batch_folders = (
            log_folder / name
            for name in log_folder.names()
            if (log_folder / name / _BATCH_MARKER).exists()
        )
        return {
            batch_id: folder
            for folder in batch_folders
            if (batch_id := folder.read_json(_BATCH_MARKER)["batch"])
            > last_compacted_id
        }

    def _draft(self) -> _PendingChanges:
        staged = {
            (city, datetime.date.fromisoformat(day))
            for city, day in self._notes()["moving"]
        }
        read_parquet = self.folder.spark.read.schema(_SCHEMA).parquet
        return _PendingChanges(
            staged, read_parquet((self.folder / "draft").path) if staged else None
        )

    def _move_draft(self) -> set[Snapshot]:
        snapshots, staged_df = self._draft()
        if snapshots:
            self.finished.write(staged_df, replacing=snapshots, is_laid_out=True)
            self._record(self._notes()["through"], snapshots, is_moving=False)
        return snapshots

    def _changes(self) -> _PendingChanges:
        """Return the pending changes from either the draft or the log, resolving the log once per batch range.

        The two never coexist, because a draft is published before any new batch is logged.
        """
        if not (pending := self._pending()):
            return self._draft()
        if (batch_range := (min(pending), max(pending))) not in self._resolved:
            self._resolved = {batch_range: self._resolve(pending.values())}
        return self._resolved[batch_range]

    def _resolve(self, batch_folders: Collection[Folder]) -> _PendingChanges:
        log_df = self.folder.spark.read.schema(
            f"{_SCHEMA}, displaces_until date"
        ).parquet(*(folder.path for folder in batch_folders))
        valid_df = log_df.filter("price IS NOT NULL AND area IS NOT NULL")
        superseding_df = log_df.filter("displaces_until IS NOT NULL")
        date_ranges = aggregate_by(
            superseding_df,
            ["folder_city"],
            since="min(snapshot_date)",
            until="max(displaces_until)",
        )
        if not (date_ranges := date_ranges.collect()):
            changed = collect_snapshot_keys(valid_df)
            return _PendingChanges(
                changed, _union_non_null(valid_df, self.finished.read(changed, _SCHEMA))
            )

        tombstones = aggregate_by(
            superseding_df, ["folder_city", "property_id"], row_id="min(row_id)"
        )
        tombstones = materialize_for_join(
            tombstones.toDF("buried_city", "buried_id", "standing_row")
        )
        day_offsets = (
            (city, since, n)
            for city, since, until in date_ranges
            for n in range((until - since).days + 1)
        )
        candidates_df = self.finished.read(
            {(city, since + datetime.timedelta(n)) for city, since, n in day_offsets},
            _SCHEMA,
        )
        deleted_df = (
            None
            if candidates_df is None
            else candidates_df.join(
                tombstones, F.expr(_TOMBSTONE_CONDITION), "left_semi"
            )
        )
        changed = collect_snapshot_keys(
            _union_non_null(
                valid_df.join(tombstones, F.expr(_TOMBSTONE_CONDITION), "left_anti"),
                deleted_df,
            )
        )
        merged_df = _union_non_null(valid_df, self.finished.read(changed, _SCHEMA))
        return _PendingChanges(
            changed,
            merged_df.join(tombstones, F.expr(_TOMBSTONE_CONDITION), "left_anti"),
        )


def _union_non_null(*dfs: DataFrame | None) -> DataFrame | None:
    projected_dfs = [project(df, *SNAPSHOT_COLUMNS) for df in dfs if df is not None]
    return reduce(DataFrame.union, projected_dfs) if projected_dfs else None
