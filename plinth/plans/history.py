"""Listing history: maintain one current row per listing across all crawls.

Snapshots are incremental, so reading only the latest one misses listings from earlier crawls.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plinth.domain import LISTING_KEY
from plinth.errors import MissingDataError
from plinth.functions.sql import derive_columns, lit, is_in, project, aggregate_by
from plinth.operators.membership import KeyBloomFilter, semi_join_history, upsert
from plinth.operators.ordering import first_per_key
from plinth.plans.workspace import Workspace
from plinth.sources.partitions import Snapshot, snapshot_filter
from plinth.sources.schemas import SCHEMAS
from plinth.sources.scratch import stash
from plinth.sources.snapshots import SnapshotStore, as_listings

_DETAIL_COLUMNS = ("row_id", "property_type", "locality", "price", "area")
_HISTORY_COLUMNS = (*LISTING_KEY, "first_seen", "last_seen", *_DETAIL_COLUMNS)
_NOT_TOMBSTONE = "last_seen IS NOT NULL"

# Compact once the cumulative rows written to the delta table reach this fraction of the base table's row count.
_COMPACT_FROM = 0.5


class HistoryStore:
    """Merge-on-read store with a base table partitioned by city (`settled`) and a small delta table (`recent`).

    Both have one row per listing, so reads need no aggregation. Each batch rewrites only the delta table
    until the cumulative write cost approaches that of rewriting the base table, which triggers compaction.
    Writes to either table are atomic, and the delta applies only to the base version it was written against.
    A delta row with null dates is a tombstone for a listing that no longer appears in any snapshot.
    """

    def __init__(self, workspace: Workspace):
        self.settled = workspace.table("listing_history/settled", partition_by=["city"])
        self.recent = workspace.table("listing_history/recent")

    def read(self) -> DataFrame:
        """Return one row per listing with its first and last snapshot dates and its latest attributes."""
        base, *deltas = self._layers()
        return (
            upsert(base, *deltas, LISTING_KEY).filter(_NOT_TOMBSTONE)
            if deltas
            else base
        )

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert the snapshots' listings into the history.

        Each listing takes its attributes from its latest snapshot. Dates are merged with min and max, so
        out-of-order, duplicate and partial batches are all safe.
        """
        incoming = _to_history_rows(snapshots)
        if not self.settled.exists():
            return self.settled.replace(_merge_by_listing_key(incoming))

        city_counts = dict(aggregate_by(incoming, ["city"], n="count(*)").collect())
        written = self._written_after(sum(city_counts.values()))
        followed = self._followed()
        if self._should_compact(written):
            return self.settled.replace(
                _merge_by_listing_key(_union_by_name(incoming, self.read())),
                _to_metadata(followed),
            )
        changes = compute_history_changes(
            incoming, self.read().filter(is_in("city", city_counts))
        )
        self._amend(stash(changes), written, followed)

    def follow(self, store: SnapshotStore) -> set[Snapshot]:
        """Sync with the snapshots added, rewritten or deleted since the last call, and return those snapshots.

        Unlike `merge`, this retracts rows that a rerun or late-arriving page removed from a snapshot, so the result
        matches a full rebuild. Snapshot versions are committed with the rows, so an interrupted run loses no data.
        """
        versions = store.versions()
        changed = {
            snapshot for snapshot, _ in versions.items() ^ self._followed().items()
        }
        if not self.settled.exists():
            self.settled.replace(
                _merge_by_listing_key(_to_history_rows(store.read())),
                _to_metadata(versions),
            )
        elif changed:
            existing = self.read().filter(is_in("city", {city for city, _ in changed}))
            changes = stash(
                _compute_corrections(
                    existing, store, changed, versions.keys() - changed
                )
            )
            if self._should_compact(written := self._written_after(changes.count())):
                self.settled.replace(
                    upsert(self.read(), changes, LISTING_KEY).filter(_NOT_TOMBSTONE),
                    _to_metadata(versions),
                )
            else:
                self._amend(changes, written, versions)
        return changed

    def _amend(
        self, changes: DataFrame, written: int, followed: Mapping[Snapshot, str]
    ) -> None:
        _, *deltas = self._layers()
        metadata = {
            "on": self.settled.version(),
            "written": written,
            **_to_metadata(followed),
        }
        self.recent.replace(
            (
                upsert(*deltas, changes, LISTING_KEY).hint("rebalance")
                if deltas
                else changes
            ),
            metadata,
        )

    def _written_after(self, n_rows: int) -> int:
        """Return the cumulative rows written to the delta table if it is rewritten with `n_rows` more rows."""
        return n_rows + (
            self.recent.notes()["written"] + self.recent.read().count()
            if self._has_recent()
            else 0
        )

    def _should_compact(self, written: int) -> bool:
        return written >= _COMPACT_FROM * self.settled.read().count()

    def _followed(self) -> dict[Snapshot, str]:
        """Return the last synced version of each snapshot."""
        metadata = (
            (self.recent if self._has_recent() else self.settled).notes()
            if self.settled.exists()
            else {}
        )
        return {
            (city, datetime.date.fromisoformat(day)): version
            for city, day, version in metadata.get("followed", ())
        }

    def _has_recent(self) -> bool:
        return (
            self.recent.exists() and self.recent.notes()["on"] == self.settled.version()
        )

    def _layers(self) -> list[DataFrame]:
        # Spark reads an empty-string partition value back as null.
        base = project(
            derive_columns(self.settled.read(), city="coalesce(city, '')"),
            *_HISTORY_COLUMNS,
        )
        return [base, self.recent.read()] if self._has_recent() else [base]


def scan_current(snapshots: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Return the latest full record of each listing in the cities. Rows with a null property_id are all kept."""
    listings = as_listings(snapshots.filter(is_in("folder_city", cities)))
    keyed = derive_columns(listings, nameless="if(property_id IS NULL, row_id, NULL)")
    latest = first_per_key(
        keyed, [*LISTING_KEY, "nameless"], ["-unix_date(snapshot_date)", "row_id"]
    )
    current = stash(project(latest, *listings.columns))
    if current.isEmpty():
        raise MissingDataError(f"there is no snapshot of any of {list(cities)}")
    return current


def run_history_merge(
    workspace: Workspace, since: datetime.date | None = None
) -> DataFrame:
    """Sync the history with all snapshots or, if `since` is given, only upsert the snapshots from that date on."""
    if since:
        return merge_into_history(
            workspace,
            workspace.snapshots.read().filter(f"snapshot_date >= {lit(since)}"),
        )
    history = HistoryStore(workspace)
    history.follow(workspace.snapshots)
    return history.read()


def merge_into_history(workspace: Workspace, snapshots: DataFrame) -> DataFrame:
    """Upsert a batch of snapshots into the workspace's history and return the updated history."""
    history = HistoryStore(workspace)
    history.merge(snapshots)
    return history.read()


def compute_history_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows that a batch inserts or updates. A Bloom filter prunes most other rows before the shuffle."""
    candidates = KeyBloomFilter.of(incoming, LISTING_KEY).passing(existing)
    combined = derive_columns(incoming, is_news="true").unionByName(
        derive_columns(candidates, is_news="false")
    )
    merged = _merge_by_listing_key(
        combined, "is_news", known_since="min(if(is_news, NULL, first_seen))"
    )
    return project(
        merged.filter("is_news OR first_seen < known_since"), *_HISTORY_COLUMNS
    )


def _compute_corrections(
    existing: DataFrame,
    store: SnapshotStore,
    changed: set[Snapshot],
    unchanged: set[Snapshot],
) -> DataFrame:
    """Return an updated row or a tombstone for each listing affected by the changed snapshots.

    An existing row remains valid for the unchanged snapshots unless its listing was removed from its first or
    last snapshot. Only those stale rows are recomputed, reading just the snapshots between their dates.
    """
    incoming = stash(
        first_per_key(
            _to_history_rows(store.read(changed)),
            [*LISTING_KEY, "last_seen"],
            ["row_id"],
        )
    )
    endpoints = derive_columns(
        existing, snapshot_date="explode(array(first_seen, last_seen))"
    ).filter(snapshot_filter(changed, "city"))
    incoming_keys = project(incoming, *LISTING_KEY, snapshot_date="last_seen")
    removed = endpoints.join(incoming_keys, incoming_keys.columns, "left_anti")
    stale = stash(project(removed, *LISTING_KEY, "first_seen", "last_seen").distinct())

    date_ranges = aggregate_by(
        stale, ["city"], since="min(first_seen)", until="max(last_seen)"
    ).collect()
    to_rescan = {
        (city, day)
        for city, since, until in date_ranges
        for _, day in unchanged
        if since <= day <= until
    } & unchanged
    rescanned = (
        [semi_join_history(_to_history_rows(store.read(to_rescan)), stale, LISTING_KEY)]
        if to_rescan
        else []
    )

    valid_existing = semi_join_history(existing, incoming, LISTING_KEY).join(
        stale, list(LISTING_KEY), "left_anti"
    )
    rows = derive_columns(
        _union_by_name(incoming, *rescanned), is_old="false"
    ).unionByName(derive_columns(valid_existing, is_old="true"))
    rows = rows.unionByName(project(stale, *LISTING_KEY), allowMissingColumns=True)
    order_by = ["last_seen IS NULL", "-unix_date(last_seen)", "is_old", "row_id"]
    return project(
        first_per_key(rows, LISTING_KEY, order_by, first_seen="min(first_seen)"),
        *_HISTORY_COLUMNS,
    )


def _to_history_rows(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot row that has a property_id to a history row, filling missing columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS["raw_listings"])
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in snapshots.columns
    }
    listings = as_listings(snapshots.withColumns(missing_cols)).filter(
        "property_id IS NOT NULL"
    )
    return project(
        derive_columns(listings, first_seen="snapshot_date", last_seen="snapshot_date"),
        *_HISTORY_COLUMNS,
    )


def _to_metadata(followed: Mapping[Snapshot, str]) -> dict:
    return {
        "followed": [
            (city, day.isoformat(), version)
            for (city, day), version in sorted(followed.items())
        ]
    }


def _union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    return first.unionByName(_union_by_name(*others)) if others else first


def _merge_by_listing_key(
    rows: DataFrame, *tiebreakers: str, **totals: str
) -> DataFrame:
    order_by = ["-unix_date(last_seen)", "row_id", *tiebreakers]
    merged = first_per_key(
        rows, LISTING_KEY, order_by, first_seen="min(first_seen)", **totals
    )
    return project(merged, *rows.columns, *totals)
