"""Data quality checks for snapshots and text exports."""

from pyspark.sql import DataFrame, SparkSession

from plinth.operators import checks
from plinth.plans.validate import run_validation, validate_with_fallback
from plinth.plans.workspace import Workspace
from plinth.sources.inputs import InputReader
from plinth.sources.snapshots import as_listings

NUMERIC_EXPORT_COLUMNS = (
    "total_price",
    "carpet_area",
    "bedrooms",
    "baths",
    "total_floors",
    "rating",
)


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the latest snapshot of each supported city and report whether cleaning can proceed."""
    return run_validation(Workspace.scratch(spark, folder)).verdicts.drop("checks")


def find_sound_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each supported city's latest snapshot that does not fail validation, plus any newer failed ones."""
    workspace = Workspace.scratch(spark, folder)
    rules = workspace.inputs.city_rules
    return validate_with_fallback(workspace.snapshots, rules, rules.cities).drop(
        "n_cols", "missing"
    )


def check_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check each snapshot's size, required columns, numeric validity and null rates."""
    snapshots_df = InputReader(spark, folder).read_as_stored("raw_listings")
    return checks.run_checks(snapshots_df, checks.completeness_checks(snapshots_df))


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each snapshot's prices, areas, bedroom counts and rates are within plausible ranges."""
    inputs = InputReader(spark, folder)
    snapshots_df = inputs.read_as_stored("raw_listings")
    return checks.run_checks(
        snapshots_df, checks.range_checks(snapshots_df, inputs.city_rules)
    )


def check_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check each snapshot for unexpected constant values, unknown types, duplicate IDs and unparseable timestamps."""
    snapshots_df = InputReader(spark, folder).read_as_stored("raw_listings")
    return checks.run_checks(snapshots_df, checks.consistency_checks(snapshots_df))


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check each snapshot's fill rates for coordinates, amenities and landmarks."""
    inputs = InputReader(spark, folder)
    snapshots_df = inputs.read_as_stored("raw_listings")
    return checks.run_checks(
        snapshots_df, checks.coverage_checks(snapshots_df, inputs.city_rules)
    )


def check_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per city, the fraction of each numeric text export column that parses as a number without cleaning."""
    exports_df = as_listings(InputReader(spark, folder).read_as_stored("text_listings"))
    return checks.numeric_text_shares(exports_df, NUMERIC_EXPORT_COLUMNS)
