"""Queries that evaluate past training runs from their stored holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from plinth.functions.sql import derive_columns, project
from plinth.operators import metrics
from plinth.plans.workspace import Workspace
from plinth.sources.files import spread
from plinth.sources.inputs import InputReader


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross-validated MAPE and R2 of each run and model."""
    prediction_columns = {
        name: f"pred_{name}" for name in ("ridge", *metrics.DEFAULT_BLEND_WEIGHTS)
    }
    return metrics.compare_models(
        _read_holdout_scores(spark, folder), prediction_columns, ["run_id"]
    )


def error_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MAPE of the blended prediction per run and city."""
    return metrics.city_errors(
        derive_columns(_read_holdout_scores(spark, folder), prediction=metrics.blend()),
        ["run_id"],
    )


def search_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Find the blend weights of the three model families that minimize each run's holdout MAPE."""
    return metrics.find_best_blend(
        spread(_read_holdout_scores(spark, folder), "score_id"), ["run_id"]
    )


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each holdout score to a price in crore, with its city's band and a price per square foot."""
    quotes_df = derive_columns(
        _read_holdout_scores(spark, folder),
        n_families=metrics.count_valid_predictions(list(metrics.DEFAULT_BLEND_WEIGHTS)),
        **metrics.price_quote(
            metrics.weighted_mean(metrics.DEFAULT_BLEND_WEIGHTS),
            "area",
            InputReader(spark, folder).city_rules,
        ),
    )
    return project(
        quotes_df,
        "score_id",
        "n_families",
        "band",
        "prediction_cr",
        "low",
        "high",
        "price_per_sqft",
    )


def _read_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    return InputReader(spark, folder).read("holdout_scores")
