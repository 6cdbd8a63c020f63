"""JSON reports, stored by name and partitioned by run date."""

import datetime
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from plinth.errors import MissingDataError, SettingsError
from plinth.functions.sql import Sql, derive_columns, ident, lit
from plinth.session import run_concurrently
from plinth.sources.files import Folder, partition_overwrite_writer

# Report names are used as folder names, so restrict them to prevent path traversal.
_VALID_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")

# Preserve microseconds and null fields, which JSON output drops by default. The schema is stored in a sidecar file.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
_SCHEMA_FILE = "_schema.json"
_EMPTY_MARKER = "_empty.json"

# Partition value for reports published without `split_by`.
_DEFAULT_PARTITION = "all"


class ReportStore:
    """Reads and writes reports in a folder. New reports are stored under `run_date`, which defaults to today in UTC."""

    def __init__(self, folder: Folder, run_date: datetime.date | None = None):
        self.folder = folder
        self.run_date = run_date or datetime.datetime.now(datetime.UTC).date()

    def publish(
        self, name: str, report_df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Write a report, overwriting only the one with the same name and run date, and return the stored rows.

        With `split_by`, the report is partitioned by that column and each partition is overwritten independently.
        """
        report_df = report_df.drop("run_date")
        date_folder = self._day(name, self.run_date)
        output_df = derive_columns(
            report_df,
            run_date=lit(self.run_date),
            report_part=ident(split_by) if split_by else lit(_DEFAULT_PARTITION),
        )
        partition_overwrite_writer(output_df, "run_date", "report_part").options(
            **_JSON_OPTIONS
        ).json(self._report(name).path)
        default_partition = date_folder / f"report_part={_DEFAULT_PARTITION}"
        # Spark does not write or overwrite any partition for an empty report, so add a marker file.
        if (
            not split_by
            and (
                not default_partition.exists()
                or (default_partition / _SCHEMA_FILE).exists()
            )
            and not (default_partition / _EMPTY_MARKER).exists()
        ):
            default_partition.create_json(_EMPTY_MARKER, {})
        for partition in (date_folder / dir_name for dir_name in date_folder.names()):
            if not (partition / _SCHEMA_FILE).exists():
                partition.create_json(_SCHEMA_FILE, report_df.schema.jsonValue())
        return (
            self._rows(name, self.run_date)
            if date_folder.names()
            else report_df.limit(0)
        )

    def publish_all(
        self, report_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Compute and publish multiple reports concurrently."""

        def build_and_publish(name: str) -> DataFrame:
            return self.publish(name, report_builders[name]())

        return dict(
            zip(
                report_builders,
                run_concurrently(
                    self.folder.spark,
                    *(partial(build_and_publish, name) for name in report_builders),
                ),
            )
        )

    def names(self) -> list[str]:
        valid_names = filter(_VALID_NAME.fullmatch, self.folder.names())
        return [name for name in valid_names if self.dates(name)]

    def dates(self, name: str) -> list[datetime.date]:
        """Return the run dates for which a report was published, oldest first."""
        return [
            datetime.date.fromisoformat(dir_name.partition("=")[2])
            for dir_name in self._report(name).names()
        ]

    def read(self, name: str, run_date: datetime.date | None = None) -> DataFrame:
        """Read a report with its `run_date` column. Defaults to the latest run date."""
        if not (dates := self.dates(name)):
            raise MissingDataError(
                f"there is no report {name!r}; available are {self.names()}"
            )
        if run_date and run_date not in dates:
            raise MissingDataError(
                f"there is no report {name!r} of {run_date}; its newest is of {dates[-1]}"
            )
        return derive_columns(
            self._rows(name, run_date or dates[-1]), run_date=lit(run_date or dates[-1])
        )

    def newest_row(self, name: str, condition: Sql) -> Row | None:
        """Return a row matching `condition` from the latest run date that has one, or None if no row matches."""
        matches = (
            self.read(name, run_date).filter(condition).first()
            for run_date in reversed(self.dates(name))
        )
        return next(filter(None, matches), None)

    def _rows(self, name: str, run_date: datetime.date) -> DataFrame:
        """Read and union a report's partitions for a run date. Partitions may have different schemas."""
        date_folder = self._day(name, run_date)
        paths_by_schema = defaultdict(list)
        for partition in (date_folder / dir_name for dir_name in date_folder.names()):
            if (partition / _SCHEMA_FILE).exists():
                paths = paths_by_schema[
                    StructType.fromJson(partition.read_json(_SCHEMA_FILE))
                ]
                paths += (
                    [] if (partition / _EMPTY_MARKER).exists() else [partition.pattern]
                )
        if not paths_by_schema:
            raise MissingDataError(
                f"the report {name!r} of {run_date} was not finished"
            )
        read_json = self.folder.spark.read.options(**_JSON_OPTIONS).json
        dfs = [read_json(paths, schema) for schema, paths in paths_by_schema.items()]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def _day(self, name: str, run_date: datetime.date) -> Folder:
        return self._report(name) / f"run_date={run_date}"

    def _report(self, name: str) -> Folder:
        if not _VALID_NAME.fullmatch(name):
            raise SettingsError(
                f"{name!r} is not a report name: use letters, digits, '_' and '-'"
            )
        return self.folder / name
