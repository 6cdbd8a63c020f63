"""Ingest the backlog of result pages and rebuild the cleaned table in a single run."""

from dataclasses import replace

from pyspark.sql import DataFrame

from plinth.functions.sql import aggregate_by
from plinth.operators.quantiles import exact_quantiles
from plinth.plans.clean import run_cleaning
from plinth.plans.validate import run_validation
from plinth.plans.workspace import Workspace
from plinth.settings import Settings
from plinth.sources.partitions import SNAPSHOT_KEY
from plinth.sources.scratch import create_small_table
from plinth.streaming.ingest import start_ingestion
from plinth.streaming.landing import Landing

_SUMMARY_SCHEMA = """
    city string, streamed bigint, snapshot_date date, from_stream boolean, n_rows bigint, problems string,
    overall string, kept bigint, median_price double, median_area double
"""


def catch_up(
    workspace: Workspace, pages: Landing, settings: Settings = Settings()
) -> DataFrame:
    """Ingest pending pages into finalized snapshots, validate and clean them, and return a per-city summary.

    If any city fails validation, the previous cleaned table is left unchanged, and `kept` and the medians are null.
    """
    start_ingestion(workspace, replace(pages, interval=None)).awaitTermination()
    workspace.snapshots.streamed.finish()
    listings = workspace.snapshots.streamed.read()
    snapshot_counts = (
        []
        if listings is None
        else aggregate_by(listings, SNAPSHOT_KEY, n="count(*)").collect()
    )

    validation = run_validation(workspace, settings.cities)
    stats_by_city = {}
    default_stats = (None, None, None)
    if not validation.failed_cities:
        cleaned_df = run_cleaning(workspace, settings.cities, settings.cleaning)
        medians = exact_quantiles(
            cleaned_df, ["city"], {"price": ("price", 0.5), "area": ("area", 0.5)}
        ).collect()
        stats_by_city = {
            row.city: (row.n_values, row.price, row.area) for row in medians
        }
        default_stats = (0, None, None)

    summary_rows = []
    for city, day, *validation_fields in validation.verdicts[
        "city", "snapshot_date", "n_rows", "problems", "overall"
    ].collect():
        counts_by_day = {
            row.snapshot_date: row.n
            for row in snapshot_counts
            if row.folder_city == city
        }
        summary_rows.append(
            (
                city,
                sum(counts_by_day.values()),
                day,
                day in counts_by_day,
                *validation_fields,
                *stats_by_city.get(city, default_stats),
            )
        )
    return create_small_table(workspace.spark, summary_rows, _SUMMARY_SCHEMA)
