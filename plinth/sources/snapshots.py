"""Storage for crawled listings, with one snapshot per city and crawl date."""

import datetime
import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from plinth.errors import MissingDataError
from plinth.functions.numbers import finite
from plinth.functions.sql import derive_columns, ident, project, aggregate_by
from plinth.sources.files import Folder
from plinth.sources.partitions import (
    MAX_DATE,
    Snapshot,
    SnapshotFolders,
    Wanted,
    snapshot_filter,
    get_latest_snapshots,
    only,
    open_snapshots,
)
from plinth.sources.streamed import StreamedSnapshots

log = logging.getLogger(__name__)


class SnapshotStore:
    """Snapshots written to a folder by batch and streaming jobs, layered over a read-only `archive`.

    The archive is never copied. A snapshot in the folder overrides the archived one for the same city and date.
    """

    def __init__(self, folder: Folder, archive: Folder | None = None):
        self.folder = folder
        self.stored = SnapshotFolders(folder / "stored")
        self.streamed = StreamedSnapshots(folder / "streamed")
        self.archive = open_snapshots(archive) if archive and archive.exists() else None
        self._layers = [
            layer for layer in (self.archive, self.stored, self.streamed) if layer
        ]

    def write(
        self,
        listings: DataFrame,
        replacing: Collection[Snapshot] = (),
        is_laid_out: bool = False,
    ) -> None:
        """Overwrite the stored snapshots present in `listings`, plus those in `replacing` even if they get no rows."""
        self.stored.write(listings, replacing, is_laid_out)

    def batch_folders(self) -> list[Folder]:
        """Return the root folders of the archived and batch-written snapshots."""
        return [layer.folder for layer in self._layers if layer is not self.streamed]

    def newest(
        self, cities: Collection[str], as_of: datetime.date = MAX_DATE
    ) -> set[Snapshot]:
        """Return each city's latest snapshot up to `as_of`, if any. Partitioned layers only need folder names."""
        return get_latest_snapshots(
            (
                snapshot
                for layer in self._layers
                for snapshot in layer.newest(cities, as_of)
            ),
            cities,
        )

    def versions(self) -> dict[Snapshot, str]:
        """Map each snapshot to a version string that changes whenever its rows may have changed."""
        layer_versions = defaultdict(list)
        for layer in self._layers:
            for snapshot, version in layer.versions().items():
                layer_versions[snapshot].append(version)
        return {
            snapshot: "+".join(versions)
            for snapshot, versions in layer_versions.items()
        }

    def read(self, selection: Wanted = None) -> DataFrame:
        """Read the selected snapshots (all by default) with a merged schema. Other partitions are not opened."""
        dfs = [self.stored.read(selection), self.streamed.read(selection)]
        if self.archive and (archived_df := self.archive.read(selection)) is not None:
            dfs.insert(
                0, archived_df.filter(f"NOT {snapshot_filter(self._own(selection))}")
            )
        if dfs := [df for df in dfs if df is not None]:
            return reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                dfs,
            )
        if selection is None:
            raise MissingDataError(f"there are no snapshots in {self.folder.path}")
        return self.read().limit(0)

    def scan_latest(
        self, cities: Sequence[str], as_of: datetime.date = MAX_DATE
    ) -> DataFrame:
        """Read each city's latest snapshot up to `as_of`. See `scan`."""
        return self.scan(self.newest(cities, as_of), cities)

    def scan(self, snapshots: Collection[Snapshot], cities: Sequence[str]) -> DataFrame:
        """Read the snapshots selected for `cities` into one DataFrame of listings.

        Cities without a snapshot are logged and skipped. Raises `MissingDataError` if `snapshots` is empty.
        """
        if not snapshots:
            raise MissingDataError(f"there is no snapshot of any of {list(cities)}")
        if missing_cities := [city for city in cities if city not in dict(snapshots)]:
            log.warning("no snapshot of %s", ", ".join(missing_cities))
        return as_listings(self.read(snapshots))

    def read_by_columns(self, selection: Wanted = None) -> list[DataFrame]:
        """Read the selected snapshots (all by default) as one DataFrame per distinct column set in their files."""
        columns_by_snapshot = defaultdict(set)
        snapshots_by_columns = defaultdict(list)
        for layer in (self.stored, self.streamed):
            for snapshot, columns in layer.columns(selection).items():
                columns_by_snapshot[snapshot] |= columns
        df = self.read(selection)
        for snapshot, columns in sorted(
            (
                (self.archive.columns(selection) if self.archive else {})
                | columns_by_snapshot
            ).items()
        ):
            snapshots_by_columns[
                tuple(name for name in df.columns if name in columns)
            ].append(snapshot)
        return [
            project(only(df, group), *columns)
            for columns, group in snapshots_by_columns.items()
        ]

    def inventory(self) -> DataFrame:
        """Return the row count, distinct listing count and row id range of each snapshot."""
        return aggregate_by(
            as_listings(self.read()),
            ["city", "snapshot_date"],
            n_rows="count(*)",
            n_ids="count(DISTINCT property_id)",
            first_row_id="min(row_id)",
            last_row_id="max(row_id)",
        )

    def _own(self, selection: Wanted) -> set[Snapshot]:
        return self.stored.held(selection).keys() | self.streamed.held(selection)


def as_listings(df: DataFrame) -> DataFrame:
    """Overwrite `city` with the partition value, and replace NaN and infinite values with null."""
    finite_exprs = {
        name: finite(ident(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    return derive_columns(df, city="folder_city", **finite_exprs).drop("folder_city")
