"""Outlier screening of incoming listings, using tier cut points and IQR fences fitted on earlier snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plinth.functions.sql import aggregate_by
from plinth.operators.segments import (
    IQR_MULTIPLIER,
    OutlierFilter,
    filter_positive_price_and_area,
)
from plinth.plans.workspace import Workspace
from plinth.session import run_concurrently
from plinth.sources.scratch import materialize_for_join
from plinth.sources.snapshots import as_listings
from plinth.streaming.landing import Landing

_FOLDER = "screened_listings"
_OUTPUT_TYPES = {
    "row_id": "bigint",
    "city": "string",
    "property_type": "string",
    "city_tier": "string",
    "verdict": "string",
}


def fit_screen(workspace: Workspace, multiplier: float = IQR_MULTIPLIER) -> None:
    """Fit and save an outlier filter, excluding each city's latest snapshot because it may be incomplete."""
    listings = as_listings(workspace.snapshots.read())
    start_dates = materialize_for_join(
        aggregate_by(listings, ["city"], screen_from="max(snapshot_date)")
    )
    history_df = (
        filter_positive_price_and_area(listings)
        .join(start_dates, "city")
        .filter("snapshot_date < screen_from")
    )
    outlier_filter = OutlierFilter.fit(history_df, multiplier)
    workspace.table("screen").replace(
        start_dates.join(outlier_filter.cuts, "city", "left"),
        fences=outlier_filter.fences,
    )


def has_screen(workspace: Workspace) -> bool:
    return workspace.table("screen").exists()


def start_screening(workspace: Workspace, listings: Landing) -> StreamingQuery:
    """Assign each incoming listing a tier and a verdict, and write the results partitioned by verdict.

    Rows from the snapshots used to fit the saved filter are skipped. Incoming rows never update
    the filter, so the query is stateless.
    """
    filter_table = workspace.table("screen")
    cuts, fences = run_concurrently(
        workspace.spark,
        lambda: materialize_for_join(filter_table.read()),
        lambda: materialize_for_join(filter_table.read("fences")),
    )
    incoming_df = filter_positive_price_and_area(
        as_listings(listings.read(workspace, "raw_listings"))
    )
    joined_df = incoming_df.join(cuts.select("city", "screen_from"), "city", "left")
    unseen_df = joined_df.filter(
        "screen_from IS NULL OR snapshot_date >= screen_from"
    ).drop("screen_from")
    screened_df = OutlierFilter(cuts, fences).apply(unseen_df)
    writer = listings.writer(screened_df.select(*_OUTPUT_TYPES), workspace, "screen")
    return (
        writer.partitionBy("verdict")
        .format("parquet")
        .start((workspace.folder / _FOLDER).path)
    )


def screened_listings(workspace: Workspace) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_TYPES.items())
    return workspace.spark.read.schema(schema).parquet(
        (workspace.folder / _FOLDER).path
    )
