"""Queries for serving price estimates, explanations and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from plinth.functions.sql import project
from plinth.operators import service
from plinth.plans.valuation import run_valuation, train_valuation
from plinth.plans.workspace import Workspace
from plinth.queries.upstream import (
    prepare_cleaned_workspace,
    after_featurizing,
    train_and_reload_bundle,
    round_trip_encodings,
)
from plinth.settings import FULL_TRAINING, Settings, TrainingSettings
from plinth.sources.inputs import InputReader


def value_new_listings(
    spark: SparkSession, folder: str, settings: TrainingSettings = FULL_TRAINING
) -> DataFrame:
    """Value the latest listings with a model trained on earlier snapshots, and classify their asking prices."""
    workspace = prepare_cleaned_workspace(spark, folder)
    bundle = train_valuation(workspace, Settings(training=settings))
    return run_valuation(workspace, workspace.cleaned.read(), bundle).drop(
        "model_version"
    )


def prediction_log_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count predictions served and compute the mean latency of the latest 100, per model version and overall."""
    return service.serving_metrics(
        service.deduplicate_log_lines(InputReader(spark, folder).read("prediction_log"))
    )


def _move_verdict_first(validated_df: DataFrame) -> DataFrame:
    verdict_columns = ["request_id", "accepted", "errors"]
    return project(
        validated_df,
        *verdict_columns,
        *validated_df.drop(*verdict_columns, "received_at").columns
    )
