"""Feature engineering job: build the feature table, feature order and encodings from the cleaned table."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from plinth.domain import FEATURES
from plinth.functions.sql import derive_columns, lit
from plinth.operators.facilities import (
    city_extents,
    facilities_in_extents,
    with_distances,
)
from plinth.operators.features import FeaturizerConfig
from plinth.operators.profiling import count_categories
from plinth.operators.screening import describe_features, validate_features
from plinth.plans.workspace import Workspace
from plinth.settings import FeatureSettings
from plinth.sources.features import StoredFeatures

log = logging.getLogger(__name__)


def run_featurization(
    workspace: Workspace, settings: FeatureSettings = FeatureSettings()
) -> StoredFeatures:
    """Overwrite the stored features, then publish feature statistics and row counts by city and property type.

    Feature validation failures are logged but do not fail the job.
    """
    features = write_features(workspace, settings)
    row_counts = derive_columns(
        count_categories(features.table, ["city", "property_type"]),
        enriched=lit(settings.enrich),
    )
    reports = workspace.reports.publish_all(
        {
            "feature_rows": lambda: row_counts,
            "feature_stats": lambda: describe_features(features.table, features.names),
        }
    )
    for violation in (
        validate_features(features.table, FEATURES, reports["feature_stats"])
        .dropna()
        .collect()
    ):
        log.warning("feature %s: %s", violation.feature, violation.fault)
    return features


def write_features(
    workspace: Workspace, settings: FeatureSettings = FeatureSettings()
) -> StoredFeatures:
    """Compute features from the cleaned table and write them to the feature store."""
    cleaned = workspace.cleaned.read()
    featurizer = FeaturizerConfig.fit(
        cleaned, workspace.inputs.amenity_rules, settings.smoothing
    )
    if settings.enrich:
        cleaned = with_distances(cleaned, get_or_build_facilities(workspace, cleaned))
    table = featurizer.apply(cleaned)
    workspace.features.write(
        table, FEATURES, featurizer.encodings.table, **asdict(settings)
    )
    return workspace.features.read()


def get_or_build_facilities(workspace: Workspace, listings: DataFrame) -> DataFrame:
    """Return the facilities near the listings, partitioned by city and kind.

    The result is cached as a table and rebuilt only when the map data or a city's extent changes.
    """
    table = workspace.table("facilities", partition_by=["city", "kind"])
    extents = city_extents(listings)
    cache_key = {
        "map": workspace.inputs.fingerprint("map_points"),
        "extents": sorted(map(list, extents.collect())),
    }
    if not table.exists() or table.notes() != cache_key:
        table.replace(
            facilities_in_extents(extents, workspace.inputs.read("map_points")),
            cache_key,
        )
    return table.read()
