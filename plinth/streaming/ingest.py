"""Streaming ingestion of result pages.

Spark's state store holds the earliest advert of every listing. Ids from existing snapshots are loaded into it
once, as adverts that sort before all others. The cost of a micro-batch therefore depends only on its own size:
it looks up its keys and logs the adverts that became the earliest, without reading or rewriting stored data.
The log is periodically compacted into finalized snapshots.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plinth.domain import CRAWL_ORDER_COLUMNS, LISTING_KEY
from plinth.functions.sql import derive_columns, project, aggregate_by
from plinth.operators.ordering import first_per_key
from plinth.plans.ingest import extract_adverts, listings_or_empty, normalize_adverts
from plinth.plans.workspace import Workspace
from plinth.sources.snapshots import as_listings
from plinth.sources.streamed import FINALIZE_INTERVAL
from plinth.streaming.landing import Landing, follow_files

log = logging.getLogger(__name__)


def start_ingestion(
    workspace: Workspace, pages: Landing, finish_every: int = FINALIZE_INTERVAL
) -> StreamingQuery:
    """Stream new listings from incoming pages into the workspace's snapshots, matching batch ingestion.

    There is no watermark, so late pages are never dropped: an earlier advert supersedes the current one whenever
    it arrives. A listing's date can only decrease, so a superseded advert is dated no later than the first one logged.
    """
    supported_pages = pages.read(workspace, "result_pages").filter(
        workspace.inputs.city_rules.supports("city")
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    adverts_df = derive_columns(
        normalize_adverts(extract_adverts(supported_pages)),
        arrived_at="current_timestamp()",
    )
    candidates_df = adverts_df.unionByName(
        _stream_stored_keys(workspace), allowMissingColumns=True
    )
    order_columns = [*CRAWL_ORDER_COLUMNS, "arrived_at"]
    earliest_df = first_per_key(
        candidates_df,
        LISTING_KEY,
        order_columns,
        logged="min(struct(arrived_at, snapshot_date))",
    )
    updates_df = derive_columns(
        earliest_df.filter("arrived_at = current_timestamp()"),
        displaces_until="if(logged.arrived_at < arrived_at, logged.snapshot_date, NULL)",
    )
    writer = pages.writer(updates_df, workspace, "ingest").outputMode("update")
    return writer.foreachBatch(
        partial(workspace.snapshots.streamed.add, finish_every=finish_every)
    ).start()


def run_finalization(workspace: Workspace) -> DataFrame:
    """Finalize the snapshots of a stopped stream, and publish per-snapshot statistics computed from their files."""
    streamed = workspace.snapshots.streamed
    log.info("finishing changed %d snapshots", len(streamed.finish()))
    totals = aggregate_by(
        as_listings(listings_or_empty(workspace, streamed.finished.read())),
        ["city", "snapshot_date"],
        n_rows="count(*)",
        n_ids="count(DISTINCT property_id)",
        total_price="sum(price)",
        total_area="sum(area)",
        first_scraped="min(scraped_at)",
        last_scraped="max(scraped_at)",
    )
    report = derive_columns(
        totals, is_newest="snapshot_date = max(snapshot_date) OVER (PARTITION BY city)"
    )
    return workspace.reports.publish("finished_snapshots", report)


def _stream_stored_keys(workspace: Workspace) -> DataFrame:
    """Stream the keys of archived and batch-ingested listings, reading each file once."""
    workspace.snapshots.stored.folder.create()
    key_streams = (
        follow_files(
            folder,
            "property_id string, folder_city string, snapshot_date date",
            ignoreMissingFiles=True,
        )
        for folder in workspace.snapshots.batch_folders()
    )
    return project(
        reduce(DataFrame.unionByName, key_streams), "property_id", city="folder_city"
    )
