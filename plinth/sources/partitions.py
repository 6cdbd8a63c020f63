"""Snapshot storage layouts: one partition folder per snapshot, or a single table whose files mix snapshots."""

import datetime
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plinth.functions.sql import Sql, any_of, derive_columns, is_in, aggregate_by
from plinth.session import run_concurrently
from plinth.sources.files import Folder, partition_overwrite_writer, short_digest
from plinth.sources.schemas import LISTING_COLUMNS

SNAPSHOT_KEY = ("folder_city", "snapshot_date")
SNAPSHOT_COLUMNS = ("row_id", *SNAPSHOT_KEY, *LISTING_COLUMNS)

# Marks a snapshot that was overwritten with zero rows, since Spark leaves the old files in place in that case.
_EMPTY_MARKER = "_void.json"

# The folder name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# An as-of date that includes every snapshot.
MAX_DATE = datetime.date.max

type Snapshot = tuple[str, datetime.date]

# A selection of snapshots, or None for all snapshots.
type Wanted = Collection[Snapshot] | None


def snapshot_filter(snapshots: Iterable[Snapshot], city: Sql = "folder_city") -> Sql:
    """Build a predicate for the given snapshots that allows partition and Parquet row group pruning."""
    cities_by_date = defaultdict(list)
    for city_name, date in snapshots:
        cities_by_date[date].append(city_name)
    dates_by_cities = defaultdict(list)
    for date, city_names in sorted(cities_by_date.items()):
        dates_by_cities[tuple(sorted(city_names))].append(date)
    return any_of(
        f"{is_in(city, city_names)} AND {is_in('snapshot_date', dates)}"
        for city_names, dates in dates_by_cities.items()
    )


def collect_snapshot_keys(listings: DataFrame) -> set[Snapshot]:
    return set(map(tuple, listings.select(*SNAPSHOT_KEY).distinct().collect()))


def only(listings: DataFrame, snapshots: Wanted) -> DataFrame:
    return (
        listings if snapshots is None else listings.filter(snapshot_filter(snapshots))
    )


def get_latest_snapshots(
    snapshots: Iterable[Snapshot],
    cities: Collection[str],
    as_of: datetime.date = MAX_DATE,
) -> set[Snapshot]:
    """Return the latest snapshot on or before `as_of` for each of the given cities that has one."""
    return set(
        {
            city: date
            for city, date in sorted(snapshots)
            if city in cities and date <= as_of
        }.items()
    )


class SnapshotFolders:
    """Snapshots partitioned by city and date. They are discovered from folder names, and only requested ones are read."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def newest(
        self,
        cities: Collection[str],
        as_of: datetime.date = MAX_DATE,
        ignoring: Collection[Snapshot] = (),
    ) -> set[Snapshot]:
        latest_by_city = {}
        for (city, date), folder in sorted(self._folders(cities).items(), reverse=True):
            if (
                city not in latest_by_city
                and date <= as_of
                and (city, date) not in ignoring
                and _has_rows(folder)
            ):
                latest_by_city[city] = date
        return set(latest_by_city.items())

    def held(self, snapshots: Wanted = None) -> dict[Snapshot, Folder]:
        folders = self._folders(
            None if snapshots is None else {city for city, _ in snapshots}
        )
        selected = folders if snapshots is None else folders.keys() & snapshots
        return {
            snapshot: folders[snapshot]
            for snapshot in sorted(selected)
            if _has_rows(folders[snapshot])
        }

    def versions(self) -> dict[Snapshot, str]:
        """Return a hash of each snapshot's file names. Spark generates new names on every write, so this detects rewrites."""
        return {
            snapshot: short_digest(*folder.names())
            for snapshot, folder in self.held().items()
        }

    def read(
        self, snapshots: Wanted = None, schema: str | None = None
    ) -> DataFrame | None:
        """Read snapshots with `schema`, defaulting to the merged schema of their files. Return None if there are none."""
        if not (partitions := self.held(snapshots)):
            return None
        paths = (
            [self.folder.path]
            if snapshots is None
            else [folder.pattern for folder in partitions.values()]
        )
        # Partition type inference would read a city named 007 as a number and one named '' as null.
        schema = schema or self._fields(*paths).add("folder_city", "string").add(
            "snapshot_date", "date"
        )
        df = (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return only(
            derive_columns(df, folder_city="coalesce(folder_city, '')"), partitions
        )

    def columns(self, snapshots: Wanted = None) -> dict[Snapshot, set[str]]:
        """Return the columns in each snapshot's own files, plus the partition columns."""
        partitions = self.held(snapshots)
        schemas = run_concurrently(
            self.folder.spark,
            *(partial(self._fields, folder.pattern) for folder in partitions.values()),
        )
        return {
            snapshot: {*schema.names, *SNAPSHOT_KEY}
            for snapshot, schema in zip(partitions, schemas)
        }

    def write(
        self,
        listings: DataFrame,
        replacing: Collection[Snapshot] = (),
        is_laid_out: bool = False,
    ) -> None:
        """Overwrite the snapshots present in `listings`, and those in `replacing` even if they have no new rows.

        Unless `is_laid_out` is set, rows are rebalanced so that a small snapshot is written as one file and
        a large one is split across many tasks.
        """
        files_before_write = [
            (folder, folder.names()) for folder in self.held(replacing).values()
        ]
        output_df = (
            listings if is_laid_out else listings.hint("rebalance", *SNAPSHOT_KEY)
        )
        partition_overwrite_writer(output_df, *SNAPSHOT_KEY).parquet(self.folder.path)
        for folder, file_names in files_before_write:
            if folder.names() == file_names:
                folder.create_json(_EMPTY_MARKER, {})

    def _folders(self, cities: Collection[str] | None) -> dict[Snapshot, Folder]:
        folders = {}
        for city_dir in self.folder.names():
            city = _parse_partition_value(city_dir)
            for date_dir in (
                (self.folder / city_dir).names()
                if cities is None or city in cities
                else ()
            ):
                folders[
                    city, datetime.date.fromisoformat(_parse_partition_value(date_dir))
                ] = (self.folder / city_dir / date_dir)
        return folders

    def _fields(self, *paths: str) -> StructType:
        merged_schema = _read_with_merged_schema(
            self.folder, paths, recursiveFileLookup=True
        ).schema
        return StructType(
            [field for field in merged_schema if field.name not in SNAPSHOT_KEY]
        )


class SnapshotTable:
    """An immutable snapshot table in any other layout. Snapshots are discovered by one key-column scan and cached."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def newest(
        self, cities: Collection[str], as_of: datetime.date = MAX_DATE
    ) -> set[Snapshot]:
        return get_latest_snapshots(self._held, cities, as_of)

    def versions(self) -> dict[Snapshot, str]:
        return dict.fromkeys(self._held, self.folder.fingerprint())

    def read(self, snapshots: Wanted = None) -> DataFrame:
        return only(self._rows, snapshots)

    def columns(self, snapshots: Wanted = None) -> dict[Snapshot, set[str]]:
        """Return the table's columns for each snapshot, excluding those found only in other snapshots' files."""
        df = self.read(snapshots)
        spark = self.folder.spark
        files_df = aggregate_by(
            df, SNAPSHOT_KEY, files="sort_array(collect_set(_metadata.file_path))"
        )
        files_by_snapshot = {
            (city, date): tuple(files) for city, date, files in files_df.collect()
        }
        file_groups = list(set(files_by_snapshot.values()))

        def read_column_names(*uris: str) -> set[str]:
            paths = [Folder(spark, unquote(uri)).pattern for uri in uris]
            return set(
                _read_with_merged_schema(
                    self.folder, paths, recursiveFileLookup=True
                ).columns
            )

        all_columns, *group_columns = run_concurrently(
            spark,
            read_column_names,
            *(partial(read_column_names, *files) for files in file_groups),
        )
        missing_columns = {
            files: all_columns - columns
            for files, columns in zip(file_groups, group_columns)
        }
        return {
            snapshot: set(df.columns) - missing_columns[files]
            for snapshot, files in files_by_snapshot.items()
        }

    @cached_property
    def _rows(self) -> DataFrame:
        return _read_with_merged_schema(self.folder)

    @cached_property
    def _held(self) -> set[Snapshot]:
        return collect_snapshot_keys(self._rows.dropna(subset=SNAPSHOT_KEY))


def open_snapshots(folder: Folder) -> SnapshotFolders | SnapshotTable:
    """Detect the layout of an existing file or folder and return the matching reader."""
    current_folder = folder
    for column in SNAPSHOT_KEY:
        if not (names := current_folder.names()) or not all(
            name.startswith(f"{column}=") for name in names
        ):
            return SnapshotTable(folder)
        current_folder /= names[0]
    return SnapshotFolders(folder)


def _parse_partition_value(dir_name: str) -> str:
    value = unquote(dir_name.partition("=")[2])
    return "" if value == _HIVE_DEFAULT_PARTITION else value


def _has_rows(folder: Folder) -> bool:
    return not (folder / _EMPTY_MARKER).exists() and bool(folder.names())


def _read_with_merged_schema(
    folder: Folder, paths: Sequence[str] = (), **options: object
) -> DataFrame:
    return folder.spark.read.options(mergeSchema=True, **options).parquet(
        *(paths or [folder.path])
    )
