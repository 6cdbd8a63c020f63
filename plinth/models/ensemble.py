"""A weighted ensemble of the per-fold models of up to three tree model families: 'a', 'b' and 'c'.

All fold models are kept and averaged. None is refitted on the full dataset, so the out-of-fold errors
describe the same models that are released.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from plinth.functions.sql import derive_columns, lit, aggregate_by
from plinth.models.boosting import BoostedModel
from plinth.models.validation import TrainingSet, predict_held_out, with_feature_vector
from plinth.operators.metrics import find_best_blend, weighted_mean
from plinth.sources.scratch import create_small_table, stash


@dataclass(frozen=True)
class Ensemble:
    features: tuple[str, ...]
    models: Mapping[str, Sequence[BoostedModel]]
    weights: Mapping[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each family's mean pred_X and the blended `prediction`. Requires the feature columns."""
        family_means_df = self.family_means(
            with_feature_vector(df, self.features), "pred"
        )
        return derive_columns(
            family_means_df, prediction=weighted_mean(self.weights)
        ).drop("features")

    def family_means(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add PREFIX_X, the mean prediction of family X's fold models. Requires a `features` vector."""
        mean_exprs, temp_cols = {}, []
        for family, models in self.models.items():
            fold_cols = [f"{prefix}_{family}_{fold}" for fold in range(len(models))]
            for model, column in zip(models, fold_cols):
                df = model.predict(df, column)
            mean_exprs[f"{prefix}_{family}"] = (
                f"({' + '.join(fold_cols)}) / {len(fold_cols)}"
            )
            temp_cols += fold_cols
        return derive_columns(df, **mean_exprs).drop(*temp_cols)


def max_prediction_diffs(
    first: Ensemble, second: Ensemble, df: DataFrame
) -> dict[str, float]:
    """Return two ensembles' maximum absolute prediction difference per family. Requires a `features` vector."""
    predictions_df = second.family_means(first.family_means(df, "first"), "second")
    diff_exprs = {
        family: f"max(abs(first_{family} - second_{family}))" for family in first.models
    }
    return aggregate_by(predictions_df, [], **diff_exprs).first().asDict()


def blend_families(
    data: TrainingSet, models: Mapping[str, Sequence[BoostedModel]]
) -> tuple[Ensemble, DataFrame]:
    """Choose blend weights for the fitted families based on out-of-fold error.

    Returns the ensemble and the held-out rows with pred_X, weight_X and the blended `prediction`.
    If family 'c' is absent, its weight is reassigned to family 'b'.
    """
    held_out_df = stash(predict_held_out(data, models))
    if "c" not in models:
        held_out_df = derive_columns(held_out_df, pred_c="double(NULL)")
    best_blend = find_best_blend(held_out_df).first()
    weights = {
        "a": best_blend.weight_a,
        "b": best_blend.weight_b,
        "c": best_blend.weight_c,
    }
    if "c" not in models:
        weights |= {"b": best_blend.weight_b + best_blend.weight_c, "c": 0.0}

    active_weights = {family: weights[family] for family in models}
    weight_exprs = {
        f"weight_{family}": lit(weight) for family, weight in weights.items()
    }
    return Ensemble(data.features, models, active_weights), derive_columns(
        held_out_df, **weight_exprs, prediction=weighted_mean(active_weights)
    )


def rank_features(
    spark: SparkSession, models: Sequence[BoostedModel], features: Sequence[str]
) -> DataFrame:
    """Rank features by importance (share of total split gain), averaged across the models."""
    importance_matrix = np.zeros((len(models), len(features)))
    for row, model in zip(importance_matrix, models):
        importances = model.trees.featureImportances.toArray()
        row[: len(importances)] = importances
    ranked = sorted(
        zip(features, importance_matrix.mean(axis=0).tolist()),
        key=lambda item: (-item[1], item[0]),
    )
    rows = [(*item, rank) for rank, item in enumerate(ranked, 1)]
    return create_small_table(
        spark, rows, "feature string, importance double, rank int"
    )
