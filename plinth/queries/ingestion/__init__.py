"""Queries for ingesting result pages and portal records into listing snapshots."""

from pyspark.sql import DataFrame, SparkSession

from plinth.domain import LISTING_KEY
from plinth.functions.sql import project
from plinth.operators import pages, records
from plinth.operators.cards import CARD_FIELDS
from plinth.operators.membership import anti_join_history
from plinth.operators.ordering import first_per_key
from plinth.plans.ingest import run_ingestion, summarize_latest_crawl
from plinth.plans.workspace import Workspace
from plinth.sources.files import spread
from plinth.sources.inputs import InputReader
from plinth.sources.schemas import LISTING_COLUMNS


def ingest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new listings from the stored pages and read them back from the written snapshots."""
    return project(
        run_ingestion(Workspace.scratch(spark, folder)).listings,
        "snapshot_date",
        *LISTING_COLUMNS
    )


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the latest crawl of each supported city, with totals."""
    return summarize_latest_crawl(Workspace.scratch(spark, folder))


def scan_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of every supported city into one DataFrame."""
    workspace = Workspace.scratch(spark, folder)
    latest_df = workspace.snapshots.scan_latest(workspace.inputs.city_rules.cities)
    return project(
        latest_df,
        "row_id",
        "snapshot_date",
        *(name for name in LISTING_COLUMNS if name in latest_df.columns)
    )


def extract_embedded_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the JSON records embedded in the stored pages."""
    return pages.embedded_listings(
        spread(InputReader(spark, folder).read("result_pages"))
    )


def extract_listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the HTML cards from pages without embedded records, with the fields parsed from their titles."""
    cards_df = pages.listing_cards(
        spread(InputReader(spark, folder).read("result_pages"))
    )
    return project(
        cards_df,
        "page_id",
        "pos",
        "city",
        *CARD_FIELDS,
        "bedrooms",
        "type_code",
        "locality"
    )


def assign_listing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each portal record a listing ID, derived from its content if the portal provided none."""
    return project(
        records.with_property_id(_read_records(spark, folder)),
        "record_id",
        *LISTING_KEY,
        "built"
    )


def dedupe_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate records by listing key, keeping the first in crawl order and counting the copies."""
    order_columns = ("fetched_at", "page_num", "pos", "record_id")
    keyed_df = project(
        records.with_property_id(_read_records(spark, folder)),
        *LISTING_KEY,
        *order_columns
    )
    deduplicated_df = first_per_key(
        keyed_df, LISTING_KEY, order_columns, copies="count(*)"
    )
    return project(deduplicated_df, *LISTING_KEY, "record_id", "fetched_at", "copies")


def exclude_seen_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the portal records whose listing is not in any stored snapshot of their city."""
    keyed_df = project(
        records.with_property_id(_read_records(spark, folder)),
        "record_id",
        *LISTING_KEY
    )
    return anti_join_history(
        keyed_df, InputReader(spark, folder).listings(), LISTING_KEY
    )


def classify_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each record's property type and report whether its code, display name or title determined it."""
    return project(
        _read_classified_records(spark, folder),
        "record_id",
        "property_type",
        "decided_by",
    )


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each record's price to crore."""
    return project(
        records.read_price(_read_records(spark, folder)), "record_id", "price"
    )


def normalize_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each record's area to square feet."""
    return project(
        records.read_area(_read_classified_records(spark, folder)), "record_id", "area"
    )


def split_floors(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record's floor number and total floor count."""
    return project(
        records.read_floors(_read_classified_records(spark, folder)),
        "record_id",
        "floor",
        "floor_pos",
        "total_floors",
    )


def extract_room_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's bedroom, bathroom and balcony counts."""
    return project(
        records.read_rooms(_read_classified_records(spark, folder)),
        "record_id",
        "bhk",
        "bathroom",
        "balcony",
    )


def flatten_coded_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each record's amenities and landmarks into comma-separated names."""
    return project(
        records.read_lists(_read_records(spark, folder)),
        "record_id",
        "amenities",
        "nearbylocations",
    )


def locate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's coordinates and flag whether it is near an exam coaching centre."""
    located_df = records.locate(records.read_lists(_read_records(spark, folder)))
    return project(located_df, "record_id", "lat", "lng", "is_near_coaching")


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize portal records to the 26-column listing schema, keeping those with a price and an area."""
    return project(
        records.filter_usable_listings(
            records.to_listings(_read_records(spark, folder))
        ),
        "record_id",
        *LISTING_COLUMNS
    )


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_bodies(
        spread(InputReader(spark, folder).read("portal_records"), "record_id")
    )


def _read_classified_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.classify(_read_records(spark, folder))
