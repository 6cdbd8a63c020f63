"""Queries that profile the listings for analysts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from plinth.functions.sql import lit, project
from plinth.operators import profiling
from plinth.operators.encoding import with_plausible_target
from plinth.operators.segments import with_price_tiers
from plinth.plans.explore import (
    explore_cleaned,
    publish_snapshot_reports,
    report_affordability,
)
from plinth.plans.trends import run_price_trends, write_price_revisions
from plinth.plans.workspace import Workspace
from plinth.queries.upstream import prepare_cleaned_workspace
from plinth.sources.inputs import InputReader

# SQL expressions for the row key and main count of each snapshot report.
_REPORT_ENTRIES = {
    "listing_profile": {"entry": "city", "n": "n_rows"},
    "category_counts": {"entry": "concat(dimension, '=', category)", "n": "n"},
    "null_profile": {"entry": "column_name", "n": "nulls"},
}


def listing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize prices, areas and fill rates per city and overall."""
    return profiling.profile(InputReader(spark, folder).listings())


def approx_listing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each snapshot's row count, approximate medians and approximate distinct counts."""
    return profiling.sketch_profile(
        InputReader(spark, folder).listings(), ["city", "snapshot_date"]
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings by city, property type, price tier and bedroom count."""
    return profiling.count_categories(
        with_price_tiers(InputReader(spark, folder).listings())
    )


def city_crosstabs(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate each city's listings by price tier and by bedroom count."""
    return profiling.crosstabs(with_price_tiers(InputReader(spark, folder).listings()))


def city_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cities by median price, smoothed price index, amenities and rating."""
    inputs = InputReader(spark, folder)
    return profiling.rank_cities(
        with_plausible_target(inputs.listings()), inputs.amenity_rules
    )


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of price and log price, each with 60 equal-width bins."""
    return profiling.histograms(
        with_plausible_target(InputReader(spark, folder).listings())
    )


def price_skewness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the skewness of prices before and after the log transform."""
    return profiling.skewness(
        with_plausible_target(InputReader(spark, folder).listings())
    )


def track_price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each asking price revision between snapshots as a cut, a rise, unchanged or a likely data entry error."""
    return write_price_revisions(Workspace.scratch(spark, folder))


def repeat_listing_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a price index per supported city and crawl date from the price changes of repeat listings."""
    return run_price_trends(Workspace.scratch(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that have missing values, highest null count first."""
    return profiling.profile_missing_values(
        InputReader(spark, folder).read("raw_listings")
    )


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic uniform sample of 2,000 listings for plotting."""
    return profiling.uniform_sample(
        project(
            InputReader(spark, folder).listings(), "row_id", "city", "price", "area"
        )
    )


def explore_cleaned_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chart tables for the cleaned listings and return a one-row summary."""
    return explore_cleaned(prepare_cleaned_workspace(spark, folder))


def affordability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the median home's loan instalment with household income, per city and price tier."""
    return report_affordability(prepare_cleaned_workspace(spark, folder))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of all snapshot reports. Each is published twice, since publishing must be idempotent."""
    reports = publish_snapshot_reports(Workspace.scratch(spark, folder))
    reports.publish_all(
        {name: lambda name=name: reports.read(name) for name in reports.names()}
    )
    report_dfs = (
        project(
            reports.read(name),
            report=lit(name),
            run_date="run_date",
            **_REPORT_ENTRIES[name]
        )
        for name in reports.names()
    )
    return reduce(DataFrame.union, report_dfs)
