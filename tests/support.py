"""Test helpers for building small DataFrames and comparing results."""

import contextlib
import datetime
import io
import re
import shutil
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plinth.plans.workspace import Workspace
from plinth.sources.schemas import SCHEMAS

NAN, INF = float("nan"), float("inf")
DAY = datetime.date(2025, 3, 4)
NOON = datetime.datetime(2025, 3, 24, 12, tzinfo=datetime.UTC)

type Rows = Iterable[Sequence | Mapping]


def arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or an input table name. Rows given as mappings may omit columns."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_table(path: Path, name: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)


def write_inputs(input_dir: Path, data_dir: Path, **tables: Rows) -> Path:
    """Write the given tables and the sample rule tables to `input_dir`, and return its path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in ("city_rules.parquet", "amenity_rules.parquet"):
        shutil.copyfile(data_dir / "sf0.001" / name, input_dir / name)
    for name, rows in tables.items():
        write_table(input_dir / f"{name}.parquet", name, rows)
    return input_dir


def listing(row_id: int, **changes) -> dict:
    """Build a valid raw_listings row for a flat in Gurgaon, then apply `changes`. All test listings are synthetic."""
    defaults = {
        "row_id": row_id,
        "folder_city": "gurgaon",
        "snapshot_date": DAY,
        "property_id": f"p{row_id}",
        "city": changes.get("folder_city", "gurgaon"),
        "property_type": "flat",
        "price": 1.5,
        "area": 1500.0,
        "bhk": 3,
        "bathroom": 2,
        "balcony": 1,
        "floor": "5 out of 12",
        "floor_pos": 5,
        "total_floors": 12,
        "age": "1-5 years",
        "furnish": "semi-furnished",
        "locality": "Sector 1",
        "sector": "Green Court",
        "amenities": "Gym,Lift",
        "nearbylocations": "Metro Station",
        "parking": 1,
        "facing": "East",
        "rating": 4.0,
        "lat": 28.45,
        "lng": 77.05,
        "is_near_coaching": 0,
        "rera_approved": 1,
        "source": "portal",
        "scraped_at": "2025-03-04T10:00:00",
    }
    return defaults | changes


def make_log_row(
    log_id: int, minutes: int, latency_ms: float | None, version: str | None = "1.0.0"
) -> dict:
    """Build a prediction_log row served `minutes` minutes after NOON."""
    served_at = NOON + datetime.timedelta(minutes=minutes)
    return {
        "log_id": log_id,
        "served_at": served_at,
        "model_version": version,
        "latency_ms": latency_ms,
    }


def collect_rows(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as tuples, sorted by the first column of `df`. Naming one column returns scalars."""
    records = sorted(df.toArrow().to_pylist(), key=lambda record: record[df.columns[0]])
    values = [
        tuple(record[name] for name in columns or df.columns) for record in records
    ]
    return [value for (value,) in values] if len(columns) == 1 else values


def r2(pdf: pd.DataFrame, prediction_col: str) -> float:
    return 1 - ((pdf[prediction_col] - pdf.log_price) ** 2).mean() / pdf.log_price.var(
        ddof=0
    )


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle (Exchange) in the physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", explain_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))
    return total


def drop_last_commit(workspace: Workspace, job: str) -> None:
    """Simulate a stream that crashed after writing its last batch but before committing it to the checkpoint."""
    commits_dir = Path(workspace.folder.path, "progress", job, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        file.unlink(missing_ok=True)


def corrupt_parquet_files(directory: Path, pattern: str) -> None:
    """Overwrite the matching Parquet files with invalid bytes so that any attempt to read them fails."""
    files = list(directory.rglob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoilt for the test")


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under `directory`, recursively."""
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def run_in_duckdb(sql: str, input_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in input_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    ]
    left, right = (
        table.cast(schema).sort_by(sort_keys).to_pandas()
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(left, right, rtol=1e-9, atol=1e-9)
