"""Queries for the feature job, individual feature groups and feature screening."""

from pyspark.sql import DataFrame, SparkSession

from plinth.domain import FEATURES, NUM_FOLDS
from plinth.functions import homes
from plinth.functions.sql import derive_columns, project
from plinth.operators import features, screening
from plinth.operators.columns import standardize
from plinth.operators.encoding import (
    TargetEncodings,
    OutOfFoldEncoder,
    with_locality_key,
    with_plausible_target,
)
from plinth.plans import explore
from plinth.plans.featurize import run_featurization
from plinth.plans.workspace import Workspace
from plinth.queries.upstream import prepare_cleaned_workspace, after_featurizing
from plinth.settings import FeatureSettings
from plinth.sources.files import spread
from plinth.sources.inputs import InputReader


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 51 model features for the cleaned listings and read them back from the feature table."""
    return _run_feature_job(spark, folder, enrich=False)


def enrich_features_with_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table with actual distances to the nearest hospital, school, metro, market and park."""
    return _run_feature_job(spark, folder, enrich=True)


def layout_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the property type flags, room ratios and floor position of each listing."""
    return project(
        InputReader(spark, folder).read("raw_listings"), "row_id", **homes.layout()
    )


def condition_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each listing's age, furnishing and rating as ordinal features."""
    features_df = features.with_condition_features(
        InputReader(spark, folder).read("raw_listings")
    )
    return project(features_df, "row_id", "age_bucket", "furnish_score", "avg_rating")


def normalize_text_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each text listing's rating to a five-point scale, imputing missing ratings with the median."""
    rated_df = features.with_filled_rating(
        InputReader(spark, folder).read_as_stored("text_listings")
    )
    return project(rated_df, "row_id", "avg_rating", "imputed")


def amenity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Match each listing against the amenity catalogue and compute its amenity count, score and tier."""
    inputs = InputReader(spark, folder)
    matched_df = derive_columns(
        spread(inputs.read("raw_listings"), "row_id"),
        **homes.amenities(inputs.amenity_rules),
    )
    return project(
        matched_df,
        "row_id",
        "flags",
        "amenity_count",
        "amenity_score",
        "amenity_tier",
        *homes.KEY_AMENITIES,
    )


def nearby_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the facility types near each listing and compute its nearby score."""
    listings_df = InputReader(spark, folder).read_as_stored("raw_listings")
    flagged_df = derive_columns(listings_df, **homes.nearby_flags(listings_df.columns))
    return project(
        flagged_df, "row_id", *homes.NEARBY_FLAGS.values(), **homes.nearby_score()
    )


def impute_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values, using zero for room counts and the median for the other columns."""
    median_columns = ("area", "floor_pos", "total_floors", "rating")
    imputed_df = features.fill_with_medians(
        InputReader(spark, folder).read("raw_listings"), median_columns
    )
    return project(
        features.fill_room_counts(imputed_df),
        "row_id",
        *features.ROOM_COUNTS,
        *median_columns,
        "n_imputed",
    )


def fit_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and read back the smoothed mean log price of each city and locality."""
    workspace = Workspace.scratch(spark, folder)
    workspace.table("encodings").replace(
        TargetEncodings.fit(_read_keyed_targets(workspace.inputs)).table
    )
    return workspace.table("encodings").read()


def apply_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stored target encodings to the text listings. Unseen cities and localities get the global mean."""
    exports_df = with_locality_key(
        standardize(InputReader(spark, folder).read_as_stored("text_listings"))
    )
    encoded_df = TargetEncodings(fit_target_encoding(spark, folder)).apply(exports_df)
    return project(
        encoded_df,
        "row_id",
        "locality_key",
        "city_encoded",
        "locality_encoded",
        "city_seen",
        "locality_seen",
    )


def out_of_fold_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode each listing's city and locality from the other folds only, to avoid target leakage."""
    folds_df = derive_columns(
        _read_keyed_targets(InputReader(spark, folder)),
        fold=f"int(pmod(row_id, {NUM_FOLDS}))",
    )
    encoded_df = OutOfFoldEncoder.fit(folds_df).apply(folds_df)
    return project(
        encoded_df, "row_id", "fold", "locality_key", "city_encoded", "locality_encoded"
    )


def feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's count, mean, standard deviation and range, and flag constant features."""
    return screening.describe_features(_build_feature_table(spark, folder), FEATURES)


def check_features(spark: SparkSession, folder: str) -> DataFrame:
    """Report for each feature whether it is missing, non-numeric or has non-finite values."""
    return screening.validate_features(_build_feature_table(spark, folder), FEATURES)


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features by correlation with the target and flag likely leakage."""
    return screening.correlate_with_target(
        _build_feature_table(spark, folder), FEATURES
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the 15 features most correlated with the target."""
    features_df = _build_feature_table(spark, folder)
    top_features = screening.top_correlated_features(
        screening.correlate_with_target(features_df, FEATURES)
    )
    return screening.correlate_pairs(features_df, top_features)


def analyze_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of the leakage, constant feature and redundancy reports."""
    return explore.analyze_features(after_featurizing(spark, folder))


def _run_feature_job(spark: SparkSession, folder: str, enrich: bool) -> DataFrame:
    stored_features = run_featurization(
        prepare_cleaned_workspace(spark, folder), FeatureSettings(enrich=enrich)
    )
    return project(
        stored_features.table,
        *features.ID_COLUMNS,
        *stored_features.names,
        *features.LABEL_COLUMNS,
    )


def _build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return after_featurizing(spark, folder).features.table.read()


def _read_keyed_targets(inputs: InputReader) -> DataFrame:
    return with_locality_key(with_plausible_target(inputs.listings()))
