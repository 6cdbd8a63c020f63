"""Serving metrics computed from the prediction service's log."""

from pyspark.sql import DataFrame

from plinth.domain import TOTAL_LABEL
from plinth.functions.numbers import finite
from plinth.functions.sql import (
    derive_columns,
    lit,
    project,
    aggregate_by,
    explode_rows,
)
from plinth.functions.times import truncate_to_utc_hour

RECENT_PREDICTIONS = 100


def clean_log_lines(log: DataFrame) -> DataFrame:
    """Fill missing model versions with 'unknown' and replace non-finite latencies with null."""
    return project(
        log,
        "log_id",
        "served_at",
        model_version="coalesce(model_version, 'unknown')",
        latency_ms=finite("latency_ms"),
    )


def deduplicate_log_lines(log: DataFrame) -> DataFrame:
    """Return one cleaned row per prediction. Assumes lines with the same log_id are exact duplicates."""
    return clean_log_lines(log).distinct()


def serving_metrics(
    log_lines: DataFrame, recent: int = RECENT_PREDICTIONS
) -> DataFrame:
    """Compute the prediction count and the mean latency of the latest predictions, per model version and overall."""
    group_keys = ["is_total", "model_version"]
    version_group = {"is_total": "false", "model_version": "model_version"}
    total_group = {"is_total": "true", "model_version": lit(TOTAL_LABEL)}
    exploded = explode_rows(
        log_lines, ["log_id", "served_at", "latency_ms"], [version_group, total_group]
    )
    totals = aggregate_by(
        exploded, group_keys, served="count(*)", last_served_at="max(served_at)"
    )
    # A constant limit lets each task keep only its latest rows per group before the shuffle.
    recency_rank = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY served_at DESC, log_id DESC)"
    latest = derive_columns(exploded, age=recency_rank).filter(f"age <= {recent}")
    empty_total = project(log_lines.sparkSession.range(1), **total_group, served="0L")
    combined = totals.unionByName(latest, allowMissingColumns=True).unionByName(
        empty_total, allowMissingColumns=True
    )
    return aggregate_by(
        combined,
        group_keys,
        served="sum(served)",
        last_served_at="max(last_served_at)",
        recent_latency_ms="coalesce(avg(latency_ms), 0D)",
    ).drop("is_total")


def hourly_metrics(log_lines: DataFrame) -> DataFrame:
    """Compute the prediction count and the mean and max latency per UTC hour and model version."""
    return aggregate_by(
        derive_columns(log_lines, hour_start=truncate_to_utc_hour("served_at")),
        ["hour_start", "model_version"],
        served="count(*)",
        mean_latency_ms="avg(latency_ms)",
        max_latency_ms="max(latency_ms)",
    )
