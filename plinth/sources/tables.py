"""Output tables with atomic overwrites.

Spark's overwrite mode clears a folder before the new files are complete, so an interrupted job would lose
the table. Each table therefore alternates its writes between two folders. A commit marker, written last,
marks a folder as complete, and readers use the one with the higher version. A table supports one writer
at a time, and a DataFrame read from it stays valid until the second subsequent write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plinth.errors import MissingDataError
from plinth.sources.files import Folder

_SLOTS = ("even", "odd")
_DATA_FOLDER = "rows"
_COMMIT_MARKER = "_complete.json"


class Table:
    """A versioned Parquet table in a folder. The table may not exist yet."""

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.partition_by = list(partition_by)

    def version(self) -> int:
        """Return the number of committed writes."""
        return max((marker["version"] for marker in self._markers()), default=0)

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict:
        """Return the metadata committed with the current version."""
        return self._current()["notes"]

    def read(self, dataset: str = _DATA_FOLDER) -> DataFrame:
        """Read the table's rows, or one of the auxiliary tables committed with them."""
        marker = self._current()
        reader = self.folder.spark.read.schema(
            StructType.fromJson(marker["schemas"][dataset])
        )
        return reader.parquet((self._slot(marker["version"]) / dataset).path)

    def replace(
        self, rows: DataFrame, notes: dict | None = None, **aux_tables: DataFrame
    ) -> None:
        """Atomically replace the rows, the `notes` metadata and any small auxiliary tables."""
        version = self.version() + 1
        slot = self._slot(version)
        for name, aux_df in aux_tables.items():
            aux_df.write.parquet((slot / name).path, mode="overwrite")
        rows.write.parquet(
            (slot / _DATA_FOLDER).path, mode="overwrite", partitionBy=self.partition_by
        )
        schemas = {
            name: df.schema.jsonValue()
            for name, df in {**aux_tables, _DATA_FOLDER: rows}.items()
        }
        (slot / _DATA_FOLDER).create_json(
            _COMMIT_MARKER,
            {"version": version, "notes": notes or {}, "schemas": schemas},
        )

    def _slot(self, version: int) -> Folder:
        return self.folder / _SLOTS[version % len(_SLOTS)]

    def _markers(self) -> list[dict]:
        folders = (self.folder / slot / _DATA_FOLDER for slot in _SLOTS)
        return [
            folder.read_json(_COMMIT_MARKER)
            for folder in folders
            if (folder / _COMMIT_MARKER).exists()
        ]

    def _current(self) -> dict:
        if not (markers := self._markers()):
            raise MissingDataError(f"nothing has been written to {self.folder.path}")
        return max(markers, key=lambda marker: marker["version"])
