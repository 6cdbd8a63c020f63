"""Queries for the cleaning job and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from plinth.domain import TARGET
from plinth.functions import measures
from plinth.functions.sql import (
    derive_columns,
    filter_without_pushdown,
    lit,
    project,
    aggregate_by,
)
from plinth.operators import cleaning, segments
from plinth.operators.checks import cleaned_output_violations
from plinth.operators.columns import standardize
from plinth.operators.profiling import TIER_COUNTS
from plinth.operators.quantiles import approx_quantiles
from plinth.plans.clean import plan_cleaning, run_cleaning
from plinth.plans.explore import summarize_market
from plinth.plans.workspace import Workspace
from plinth.sources.files import spread
from plinth.sources.inputs import InputReader
from plinth.sources.schemas import LISTING_COLUMNS


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each city's latest snapshot, assign price tiers, remove outliers and add the training target."""
    cleaned_df = run_cleaning(Workspace.scratch(spark, folder))
    return project(
        cleaned_df, "row_id", "snapshot_date", *LISTING_COLUMNS, "city_tier", TARGET
    )


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows removed by each cleaning stage, per city."""
    return plan_cleaning(Workspace.scratch(spark, folder)).audit()


def check_cleaned_output(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cleaned listings' violations of each data quality rule that training relies on."""
    return cleaned_output_violations(
        plan_cleaning(Workspace.scratch(spark, folder)).cleaned()
    )


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, median price and median unit price of cleaned typed and text listings, by city and tier."""
    inputs = InputReader(spark, folder)
    snapshots_df = inputs.read("raw_listings")
    exports_df = inputs.read_as_stored("text_listings")
    return summarize_market(
        spread(snapshots_df, "row_id"), spread(exports_df, "row_id"), inputs.city_rules
    )


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text exports with standardized column names."""
    return standardize(InputReader(spark, folder).read_as_stored("text_listings"))


def parse_text_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each text listing's price into crore."""
    price_exprs = measures.build_price_exprs("price", measures.EXPORT_PRICE_FORMAT)
    return project(
        derive_columns(standardize_columns(spark, folder), **price_exprs),
        "row_id",
        "price",
    )


def parse_text_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each text listing's area into square feet."""
    area_exprs = measures.build_area_exprs("area", measures.EXPORT_AREA_FORMAT)
    return project(
        derive_columns(standardize_columns(spark, folder), **area_exprs),
        "row_id",
        "area",
    )


def parse_listing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the core numeric columns of the text listings, keeping rows that have a price and an area."""
    valid_df = filter_without_pushdown(
        cleaning.parse_columns(standardize_columns(spark, folder)),
        cleaning.HAS_PRICE_AND_AREA,
    )
    numeric_columns = ("price", "area", "bhk", "floor_pos", "total_floors")
    return project(
        valid_df, "row_id", "city", "property_id", "property_type", *numeric_columns
    )


def filter_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Label each listing that has a positive price and area with the first business rule it violates, if any."""
    inputs = InputReader(spark, folder)
    return project(
        segments.filter_positive_price_and_area(inputs.listings()),
        "row_id",
        "city",
        "property_type",
        unit_price=cleaning.UNIT_PRICE,
        reject_reason=cleaning.first_violated_rule(inputs.city_rules),
        kept="reject_reason IS NULL",
    )


def price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each listing a budget, middle or luxury tier within its city, and include the city's cut points."""
    tiered_df = segments.with_price_tiers(InputReader(spark, folder).listings())
    return project(
        tiered_df, "row_id", "city", "price", "cut_low", "cut_high", "city_tier"
    )


def approx_price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's approximate cut points and the exact listing count in each resulting tier."""
    priced_df = InputReader(spark, folder).listings().filter("price IS NOT NULL")
    tiered_df = segments.with_price_tiers(priced_df, approx_quantiles)
    return aggregate_by(
        tiered_df,
        ["city"],
        n="count(*)",
        cut_low="max(cut_low)",
        cut_high="max(cut_high)",
        **TIER_COUNTS,
    )


def remove_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Remove listings whose price or area is an IQR outlier for their city, property type and tier."""
    listings_df = segments.filter_positive_price_and_area(
        InputReader(spark, folder).listings()
    )
    inliers_df = (
        segments.OutlierFilter.fit(listings_df)
        .apply(listings_df)
        .filter(f"verdict != {lit(segments.OUTLIER)}")
    )
    return project(inliers_df, "row_id", *segments.SEGMENT_COLUMNS, "price", "area")


def outlier_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market segment's IQR fences and the number of listings removed as outliers."""
    listings_df = segments.filter_positive_price_and_area(
        InputReader(spark, folder).listings()
    )
    audit_df = segments.OutlierFilter.fit(listings_df).audit(listings_df)
    return project(
        audit_df,
        *segments.SEGMENT_COLUMNS,
        "n_rows",
        *segments.FENCE_COLUMNS,
        "removed",
    )


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market segment's approximate quartiles and the number of listings within its IQR fences."""
    listings_df = segments.filter_positive_price_and_area(
        InputReader(spark, folder).listings()
    )
    audit_df = segments.OutlierFilter.fit(
        listings_df, quantiles=approx_quantiles
    ).audit(listings_df)
    quartile_columns = ("price_q1", "price_q3", "area_q1", "area_q3")
    return project(
        audit_df,
        *segments.SEGMENT_COLUMNS,
        "cut_low",
        "cut_high",
        "n_rows",
        *quartile_columns,
        "kept",
    )


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize text, fill and clip counts, and validate the coordinates of each listing."""
    count_columns = (
        "bhk",
        "bathroom",
        "balcony",
        "parking",
        "floor_pos",
        "total_floors",
        "rera_approved",
        "is_near_coaching",
    )
    coerced_df = cleaning.coerce_types(InputReader(spark, folder).read("raw_listings"))
    return project(
        coerced_df, "row_id", *cleaning.TEXT_COLUMNS, *count_columns, "lat", "lng"
    )
