"""Geospatial queries that match listings to nearby facilities."""

from pyspark.sql import DataFrame, SparkSession

from plinth.domain import DISTANCE_FEATURES
from plinth.functions.sql import project
from plinth.operators import facilities
from plinth.sources.inputs import InputReader


def facilities_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facilities within each city's spatial extent, by type. Extents are derived from the listings."""
    inputs = InputReader(spark, folder)
    return facilities.facilities_in_extents(
        facilities.city_extents(inputs.listings()), inputs.read("map_points")
    )


def nearest_facility_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance in km from each listing to its city's nearest hospital, school, metro, market and park."""
    distances_df = facilities.with_distances(
        InputReader(spark, folder).listings(), facilities_by_city(spark, folder)
    )
    return project(distances_df, "row_id", *DISTANCE_FEATURES.values())


def nearest_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and distance of each listing's nearest facility of each type within the search radius."""
    inputs = InputReader(spark, folder)
    return facilities.nearest_within_reach(
        inputs.read("raw_listings"), inputs.read("map_points")
    )
