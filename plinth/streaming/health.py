"""Hourly metrics for the prediction service, updated incrementally from its log.

Metrics are stored in one table per UTC month. In update mode each micro-batch emits only the hours that
changed and rewrites only their months, so its cost does not grow with the service's history.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plinth.errors import MissingDataError
from plinth.functions.sql import derive_columns, lit, project
from plinth.functions.times import to_utc_date
from plinth.operators.ordering import first_per_key
from plinth.operators.service import hourly_metrics, clean_log_lines
from plinth.plans.workspace import Workspace
from plinth.sources.files import Folder
from plinth.sources.schemas import SCHEMAS
from plinth.sources.scratch import cached, create_small_table
from plinth.sources.tables import Table
from plinth.streaming.landing import Landing

_FOLDER = "service_health_by_month"
_KEY_COLUMNS = ["hour_start", "model_version"]
_MONTH_EXPR = (
    f"coalesce(string(trunc({to_utc_date('hour_start')}, 'month')), 'undated')"
)


def read_service_health(workspace: Workspace) -> DataFrame:
    """Return the prediction count and the mean and maximum latency per UTC hour and model version."""
    folder = workspace.folder / _FOLDER
    if not folder.exists():
        raise MissingDataError(f"nothing has been written to {folder.path}")
    empty_df = hourly_metrics(
        clean_log_lines(
            create_small_table(workspace.spark, [], SCHEMAS["prediction_log"])
        )
    )
    monthly_tables = (Table(folder / name) for name in folder.names())
    return reduce(
        DataFrame.unionByName,
        (table.read() for table in monthly_tables if table.exists()),
        empty_df,
    )


def start_health_monitor(workspace: Workspace, log: Landing) -> StreamingQuery:
    """Start the hourly aggregation, counting each prediction once no matter how late it or its duplicates arrive."""
    metrics_df = hourly_metrics(
        clean_log_lines(log.read(workspace, "prediction_log")).dropDuplicates(
            ["log_id"]
        )
    )
    folder = workspace.folder / _FOLDER
    folder.create()
    writer = log.writer(metrics_df, workspace, "health_by_month").outputMode("update")
    return writer.foreachBatch(partial(_upsert_monthly_partitions, folder)).start()


def _upsert_monthly_partitions(folder: Folder, changed: DataFrame, _: int) -> None:
    """Upsert changed rows into the monthly tables. They are running totals, so full or partial replays are safe."""
    with cached(changed):
        for (month,) in project(changed, month=_MONTH_EXPR).distinct().collect():
            table, month_df = Table(folder / month), changed.filter(
                f"{_MONTH_EXPR} = {lit(month)}"
            )
            if table.exists():
                combined_df = derive_columns(month_df, is_stored="false").unionByName(
                    derive_columns(table.read(), is_stored="true")
                )
                month_df = project(
                    first_per_key(combined_df, _KEY_COLUMNS, ["is_stored"]),
                    *changed.columns,
                )
            table.replace(month_df.repartition(1))
