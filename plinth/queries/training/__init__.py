"""Queries for training the price models.

These queries fit full-size models by default. For a faster run, pass `plinth.settings.QUICK_TRAINING`.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from plinth.domain import FEATURES, TARGET
from plinth.functions.sql import derive_columns, lit, project, translate
from plinth.models.ensemble import blend_families, max_prediction_diffs, rank_features
from plinth.models.validation import fit_folds
from plinth.operators.encoding import with_plausible_target
from plinth.operators.folds import assign_stratified_folds, with_weights
from plinth.operators.segments import with_price_tiers
from plinth.plans import train
from plinth.plans.refresh import run_refresh
from plinth.plans.workspace import Workspace
from plinth.queries.upstream import after_featurizing
from plinth.session import run_concurrently
from plinth.settings import FULL_TRAINING, Settings, TrainingSettings
from plinth.sources.inputs import InputReader


def sample_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listing's sample weight from its price tier, normalized to a mean of one."""
    return project(
        with_weights(with_price_tiers(InputReader(spark, folder).listings())),
        "row_id",
        "city_tier",
        "weight",
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign listings to five deterministic folds, stratified by city, property type and price level."""
    return assign_stratified_folds(
        with_plausible_target(InputReader(spark, folder).listings())
    )


def ridge_baseline(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Return out-of-fold predictions of the ridge regression baseline."""
    return _predict_out_of_fold(spark, folder, settings, "ridge")


def boost_log_loss(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Return out-of-fold predictions of the first model family: boosted trees with squared-log loss."""
    return _predict_out_of_fold(spark, folder, settings, "log_loss")


def boost_squared_loss(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Return out-of-fold predictions of the second model family: boosted trees with squared loss."""
    return _predict_out_of_fold(spark, folder, settings, "squared_loss")


def boost_percentage_loss(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Return out-of-fold predictions of the third model family: boosted trees with percentage loss and early stopping."""
    return _predict_out_of_fold(spark, folder, settings, "percentage_loss")


def tune_hyperparameters(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Tune the first model family and return each trial's hyperparameters and cross-validated error."""
    return _run_tuning_trials(spark, folder, settings, race=False)


def race_tuning_trials(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Tune with trial pruning. Per round, return each trial's error with a fraction of its trees and whether it advances."""
    return _run_tuning_trials(spark, folder, settings, race=True)


def train_ensemble(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Return out-of-fold predictions of the three model families and their blend with tuned weights."""
    workspace = after_featurizing(spark, folder)
    ensemble, oof_df = train.fit_ensemble(
        workspace, train.load_training_set(workspace, settings), settings
    )
    workspace.bundles.save(ensemble, workspace.features.read().encodings)
    family_columns = (
        f"{prefix}_{family}" for prefix in ("pred", "weight") for family in "abc"
    )
    return project(oof_df, "row_id", "fold", TARGET, *family_columns, "prediction")


def feature_importance(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Rank the features by their importance in the first model family."""
    workspace = after_featurizing(spark, folder)
    models = fit_folds(
        train.load_training_set(workspace, settings), {"a": settings.log_loss}
    )["a"]
    return workspace.reports.publish(
        "feature_importance", rank_features(spark, models, FEATURES)
    )


def leak_free_evaluation(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Return out-of-fold predictions from features rebuilt without the holdout prices, to avoid target leakage."""
    oof_df = train.run_leak_free_evaluation(after_featurizing(spark, folder), settings)
    rebuilt_features = ("city_tier_num", "city_encoded", "locality_encoded")
    return project(oof_df, "row_id", "fold", *rebuilt_features, TARGET, "prediction")


def model_bundle(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Save one ensemble as two versions and describe each after reloading, with its maximum prediction differences."""
    workspace = after_featurizing(spark, folder)
    training_set = train.load_training_set(workspace, settings)
    ensemble, _ = blend_families(
        training_set, fit_folds(training_set, settings.families)
    )
    versions = [
        workspace.bundles.save(ensemble, workspace.features.read().encodings)
        for _ in range(2)
    ]

    def describe_version(version: str) -> DataFrame:
        bundle = workspace.bundles.load(version)
        prediction_diffs = max_prediction_diffs(
            ensemble, bundle.ensemble, training_set.rows
        )
        is_newest = version == workspace.bundles.versions()[-1]
        return derive_columns(
            bundle.describe(),
            is_newest=lit(is_newest),
            reload_gap=translate("family", prediction_diffs),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(describe_version, version) for version in versions)
        ),
    )


def train_and_gate(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Compare all models on the same folds. The ensemble's quality gate determines whether it is released."""
    return train.run_training(after_featurizing(spark, folder), settings).comparison


def model_report(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Train a model and describe it from its stored bundle and metrics, with one row per supported city."""
    workspace = after_featurizing(spark, folder)
    return train.describe_model(
        workspace,
        workspace.bundles.load(train.run_training(workspace, settings).version),
    )


def refresh_all_stages(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Run a full refresh, from ingestion to training, and return the outcome of each stage."""
    return run_refresh(
        Workspace.scratch(spark, folder), Settings(training=settings)
    ).stages


def _run_tuning_trials(
    spark: SparkSession, folder: str, settings: TrainingSettings, race: bool
) -> DataFrame:
    workspace = after_featurizing(spark, folder)
    settings = replace(settings, search=replace(settings.search, race=race))
    return train.run_tuning(
        workspace, train.load_training_set(workspace, settings), settings
    ).trials


def _predict_out_of_fold(
    spark: SparkSession, folder: str, settings: TrainingSettings, learner: str
) -> DataFrame:
    workspace = after_featurizing(spark, folder)
    training_set = train.load_training_set(workspace, settings)
    oof_df = train.cross_validate(
        workspace, training_set, learner, getattr(settings, learner)
    )
    return project(oof_df, "row_id", "fold", TARGET, "prediction")
