"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared folder configured in `spark.checkpoint.dir`. Only local sessions
fall back to a temporary folder when that option is not set.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plinth.errors import SettingsError
from plinth.sources.files import Folder

# Maximum size of a broadcast table. The threshold can be overridden per session.
BROADCAST_BYTES_OPTION = "spark.plinth.broadcast.maxBytes"
BROADCAST_BYTES = 10 * 2**20

# Maps each shared folder path to the subfolder that this process created in it.
_application_folders: dict[str, str] = {}


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="plinth-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, _get_local_temp_dir().name)


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch folder that is deleted when the application exits."""
    return _get_application_folder(spark) / uuid.uuid4().hex


def _get_application_folder(spark: SparkSession) -> Folder:
    shared_root = shared_folder(spark)
    if shared_root.path not in _application_folders:
        _application_folders[shared_root.path] = shared_root.new_temporary_folder(
            "plinth-"
        ).path
    return Folder(spark, _application_folders[shared_root.path])


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so that MLlib can truncate lineage in iterative algorithms."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark).path)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Return a context manager that creates a scratch folder and deletes it on exit."""
    return _get_application_folder(spark).temporary_subfolder()


def stash(frame: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in a new folder (in scratch storage by default) and read it back."""
    path = (folder or scratch_folder(frame.sparkSession)).path
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of the context, so Spark knows its size when planning joins."""
    already_cached = frame.storageLevel != StorageLevel.NONE
    try:
        (frame if already_cached else frame.persist(level)).count()
        yield frame
    finally:
        if not already_cached:
            frame.unpersist()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size statistic: measured if cached, otherwise estimated, and very large if unknown."""
    return int(
        frame.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def broadcast_if_small(cached_df: DataFrame) -> DataFrame | None:
    """Return a copy of a cached DataFrame with a broadcast hint, or None if its measured size exceeds the threshold."""
    spark = cached_df.sparkSession
    if estimate_size_bytes(cached_df) > int(
        spark.conf.get(BROADCAST_BYTES_OPTION, str(BROADCAST_BYTES))
    ):
        return None
    return F.broadcast(
        spark.createDataFrame(cached_df.select("*").toArrow(), cached_df.schema)
    )


def materialize_for_join(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregate with a few rows per group and choose a join strategy from its measured size.

    A small table is broadcast, so the other side of the join is not shuffled. A large one is written
    to scratch storage and uses a regular shuffle join, where AQE splits skewed partitions.
    """
    with cached(summary_df):
        broadcast_df = broadcast_if_small(summary_df)
        return stash(summary_df) if broadcast_df is None else broadcast_df


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids needing a Python worker on each evaluation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
