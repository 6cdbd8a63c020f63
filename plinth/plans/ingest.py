"""Ingestion job: parse stored result pages into dated snapshots of previously unseen listings."""

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from plinth.domain import CRAWL_ORDER_COLUMNS, LISTING_KEY, TOTAL_LABEL
from plinth.functions.sql import derive_columns, is_in, project, aggregate_by
from plinth.functions.times import to_utc_date
from plinth.operators.membership import anti_join_history
from plinth.operators.ordering import first_per_key
from plinth.operators.pages import extract_page_records
from plinth.operators.profiling import crawl_summary
from plinth.operators.records import (
    with_property_id,
    extract_listing_fields,
    filter_usable_listings,
)
from plinth.plans.workspace import Workspace
from plinth.sources.files import spread
from plinth.sources.partitions import SNAPSHOT_COLUMNS, Snapshot, snapshot_filter
from plinth.sources.schemas import LISTING_COLUMNS, SCHEMAS
from plinth.sources.scratch import create_small_table
from plinth.sources.snapshots import as_listings


@dataclass(frozen=True)
class IngestionResult:
    listings: DataFrame
    """The snapshots that were written."""
    n_rows: int
    empty_cities: list[str]
    """Requested cities with no new listings, which indicates a failed crawl."""


def extract_adverts(pages: DataFrame) -> DataFrame:
    """Return one row per advert with its raw `record`, listing key and crawl order columns."""
    return project(
        with_property_id(extract_page_records(pages)),
        *LISTING_KEY,
        *CRAWL_ORDER_COLUMNS,
        "record",
    )


def normalize_adverts(adverts: DataFrame) -> DataFrame:
    """Convert adverts to the listing schema and add the snapshot date."""
    return project(
        extract_listing_fields(adverts),
        *CRAWL_ORDER_COLUMNS,
        *LISTING_COLUMNS,
        snapshot_date=to_utc_date("fetched_at"),
    )


def extract_listings(pages: DataFrame) -> DataFrame:
    """Return the listings whose first advert has a price and an area. Deduplication runs before type casting."""
    return filter_usable_listings(
        normalize_adverts(
            first_per_key(extract_adverts(pages), LISTING_KEY, CRAWL_ORDER_COLUMNS)
        )
    )


def build_new_listings(pages: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return snapshot rows for the listings not in `known_keys`, partitioned by city and snapshot date.

    Row ids continue from the highest known id. Allowing gaps between partitions avoids an extra pass over the data.
    """
    new_listings = anti_join_history(
        extract_listings(pages), known_keys, LISTING_KEY
    ).hint("rebalance", "city", "snapshot_date")
    max_row_id = (
        aggregate_by(known_keys, [], last="greatest(max(row_id), 0)").first().last
    )
    with_row_ids = derive_columns(
        new_listings.sortWithinPartitions("city", "snapshot_date", "property_id"),
        row_id=f"{max_row_id}L + 1 + monotonically_increasing_id()",
        folder_city="city",
    )
    return project(with_row_ids, *SNAPSHOT_COLUMNS)


def read_pages(
    workspace: Workspace, cities: Sequence[str], since: datetime.date | None = None
) -> DataFrame:
    """Read the cities' result pages, optionally only those fetched on or after the UTC date `since`."""
    pages = workspace.inputs.read("result_pages").filter(is_in("city", cities))
    return (
        pages.filter(f"fetched_at >= TIMESTAMP'{since} 00:00:00Z'") if since else pages
    )


def list_crawled_snapshots(pages: DataFrame) -> list[Snapshot]:
    """Return the distinct (city, crawl date) pairs in the pages, sorted."""
    return sorted(
        map(
            tuple,
            project(pages, "city", day=to_utc_date("fetched_at")).distinct().collect(),
        )
    )


def run_ingestion(
    workspace: Workspace,
    cities: Iterable[str] | None = None,
    since: datetime.date | None = None,
) -> IngestionResult:
    """Write one snapshot per city and crawl date, and publish a summary report.

    Within a run, deduplication keeps each listing's first advert, even if it lacks a price or an area.
    The job is idempotent: a rerun ignores and overwrites the snapshots it previously wrote.
    """
    cities = workspace.inputs.city_rules.choose(cities)
    pages = read_pages(workspace, cities, since)
    crawled_snapshots = list_crawled_snapshots(pages)
    listings = build_new_listings(
        spread(pages), read_known_listing_keys(workspace, ignoring=crawled_snapshots)
    )
    workspace.snapshots.write(listings, replacing=crawled_snapshots, is_laid_out=True)

    written = listings_or_empty(
        workspace,
        workspace.snapshots.stored.read(crawled_snapshots, SCHEMAS["raw_listings"]),
    )
    record_counts = dict(
        _publish_summary(workspace, written, cities).select("city", "records").collect()
    )
    return IngestionResult(
        written,
        record_counts.get(TOTAL_LABEL, 0),
        [city for city in cities if not record_counts[city]],
    )


def summarize_latest_crawl(workspace: Workspace) -> DataFrame:
    """Publish and return a summary of the latest snapshot of each supported city."""
    store = workspace.snapshots
    cities = workspace.inputs.city_rules.cities
    return _publish_summary(workspace, store.read(store.newest(cities)), cities)


def read_known_listing_keys(
    workspace: Workspace, ignoring: Iterable[Snapshot] = ()
) -> DataFrame:
    """Return the row_id, property_id and city of all listings, excluding the batch-ingested snapshots in `ignoring`."""
    store = workspace.snapshots
    layers = (store.archive, store.streamed, store.stored)
    archived, streamed, batch = (
        listings_or_empty(workspace, layer and layer.read()) for layer in layers
    )
    dfs = (archived, streamed, batch.filter(f"NOT {snapshot_filter(ignoring)}"))
    return reduce(
        DataFrame.union,
        (project(df, "row_id", "property_id", city="folder_city") for df in dfs),
    )


def listings_or_empty(workspace: Workspace, df: DataFrame | None) -> DataFrame:
    return (
        create_small_table(workspace.spark, [], SCHEMAS["raw_listings"])
        if df is None
        else df
    )


def _publish_summary(
    workspace: Workspace, snapshots: DataFrame, cities: Sequence[str]
) -> DataFrame:
    return workspace.reports.publish(
        "ingest_summary", crawl_summary(as_listings(snapshots), cities)
    )
