"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from plinth.errors import ConflictError

# Maximum number of input files to inspect individually.
_MAX_LISTED_FILES = 64


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def pattern(self) -> str:
        """A glob pattern that matches only this path, with special characters escaped."""
        parent, _, name = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path).rpartition("/")
        return f"{parent}/{{{name.replace(',', r'\,')}}}"

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.getFileStatus(path).isFile()

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        entry_names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def fingerprint(self) -> str | None:
        """Return a fingerprint of the recursive file listing for change detection. File contents are not read."""
        if not self.exists():
            return None
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        file_hash_expr = "xxhash64(_metadata.file_name, length, modificationTime)"
        return files_df.selectExpr(
            f"concat_ws(':', count(*), bit_xor({file_hash_expr}))"
        ).first()[0]

    def read_json(self, name: str) -> dict:
        fs, path = (self / name)._locate()
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, document: dict) -> None:
        """Create a JSON file atomically. Raise `ConflictError` instead of overwriting an existing file."""
        fs, path = (self / name)._locate()
        _, temp_path = (self / f"_{uuid.uuid4().hex}")._locate()
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(document, indent=2).encode())
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise ConflictError(f"{self.path}/{name} was written by another job")

    def new_temporary_folder(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}{uuid.uuid4().hex}"
        fs, path = folder._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def temporary_subfolder(self) -> Iterator["Folder"]:
        """Yield a uniquely named subfolder and delete it when the context exits."""
        folder = self / uuid.uuid4().hex
        folder.create()
        try:
            yield folder
        finally:
            fs, path = folder._locate()
            fs.delete(path, True)

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class StagingFolders:
    """Tracks a run's staging folders. Cleanup deletes only the folders written through this instance."""

    def __init__(self):
        self._written: dict[str, Folder] = {}

    def write(self, df: DataFrame, folder: Folder) -> None:
        df.write.parquet(folder.path, mode="overwrite")
        self._written[folder.path] = folder

    def free(self) -> None:
        while self._written:
            fs, path = self._written.popitem()[1]._locate()
            fs.delete(path, True)


def short_digest(*values: object) -> str:
    """Return a short hash of the values, for storing in metadata to detect changes."""
    return hashlib.blake2b(repr(values).encode(), digest_size=12).hexdigest()


def partition_overwrite_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in `df`, after all tasks succeed."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a Parquet scan across all cores if it has too few row groups to use them.

    Each row group is read by one task, so CPU-heavy work on a few row groups would leave most cores idle.
    Large tables have enough row groups and are not shuffled. Hash partitioning on unique `keys` avoids a sort.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    files = _list_input_files(df)
    if (
        files
        and 2 * len(files) <= num_cores
        and 2 * sum(map(_count_row_groups, files)) <= num_cores
    ):
        return df.repartition(num_cores, *keys)
    return df


def _list_input_files(df: DataFrame) -> list[Folder] | None:
    """Return the input files of `df`, or None if there are too many paths to fetch from the JVM."""
    uris = df._jdf.inputFiles()
    return (
        [Folder(df.sparkSession, unquote(uri)) for uri in uris]
        if len(uris) <= _MAX_LISTED_FILES
        else None
    )


def _count_row_groups(file: Folder) -> int:
    parquet = file.spark._jvm.org.apache.parquet.hadoop
    fs, path = file._locate()
    input_file = parquet.util.HadoopInputFile.fromPath(path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()
