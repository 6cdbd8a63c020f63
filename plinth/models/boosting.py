"""Gradient-boosted trees with three loss functions, whose errors differ enough to blend well.

MLlib supports only squared and absolute loss, so the other two are expressed in terms of those: squared-log loss
is squared loss on ln(1 + target), and percentage loss is absolute loss with each row's weight divided
by its target.

MLlib's built-in early stopping halts at the first tree that does not improve the loss, and it has no warm start.
When `patience` is set, the model is therefore fitted in stages, each on the residuals of the previous stages.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from enum import StrEnum

from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from plinth.domain import TARGET
from plinth.errors import SettingsError
from plinth.functions.sql import derive_columns, lit, project
from plinth.models.validation import TrainingSet
from plinth.sources.scratch import cached

# One in this many training rows is held out as the validation set for early stopping.
_VALIDATION_INTERVAL = 10

# Under absolute loss, a tree predicts the mean sign of the residuals. Scale it by this typical log-price error.
_TYPICAL_ERROR = 0.15

# MLlib starts every fit with a full-weight tree on the labels, which later stages must avoid. Scaling residuals
# by this factor keeps every split below the minimum gain, so that tree is a single leaf that only centres them.
# Subsequent trees learn from the signs of the residuals, which scaling does not affect.
_SCALE_FACTOR = 2.0**-40
_MIN_INFO_GAIN = 1e-12


class Loss(StrEnum):
    LOG = "log"
    SQUARED = "squared"
    PERCENTAGE = "percentage"


@dataclass(frozen=True)
class BoostedModel:
    trees: GBTRegressionModel
    loss: Loss

    def predict(self, rows: DataFrame, into: str) -> DataFrame:
        prediction_expr = "expm1(prediction)" if self.loss == Loss.LOG else "prediction"
        return self.trees.transform(rows).selectExpr(
            "* EXCEPT (prediction)", f"{prediction_expr} AS {into}"
        )


@dataclass(frozen=True)
class BoostingLearner:
    loss: Loss
    trees: int
    depth: int
    learning_rate: float
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_rows: int = 1
    min_leaf_weight: float = 0.0
    bins: int = 128
    patience: int | None = None
    """Stop early after this many consecutive trees fail to improve the validation loss."""
    stage_trees: int = 25
    """Minimum trees per stage with early stopping. Training overshoots the stopping point by fewer than this."""

    def __post_init__(self):
        if self.stage_trees < 2:
            raise SettingsError("a stage needs at least two trees")
        if (
            self.trees < 1
            or not 0 < self.learning_rate <= 1
            or (self.patience is not None and self.patience < 1)
        ):
            raise SettingsError(
                f"trees and patience must be at least 1, and the learning rate in (0, 1]: {self}"
            )

    def fit(self, data: TrainingSet, fold: int) -> BoostedModel:
        train_df = project(
            data.training_rows(fold),
            "features",
            label=f"log1p({TARGET})" if self.loss == Loss.LOG else TARGET,
            weight=f"weight / {TARGET}" if self.loss == Loss.PERCENTAGE else "weight",
            set_aside=f"pmod(hash(row_id, {data.splitting.seed}L), {_VALIDATION_INTERVAL}) = 0",
        )
        estimator = self._estimator(data)
        # MLlib scans the input three times. Cache fold-specific vectors on disk to leave memory for training.
        with (
            cached(train_df, StorageLevel.DISK_ONLY)
            if data.varies_by_fold
            else nullcontext()
        ):
            if self.patience is None:
                return BoostedModel(estimator.fit(train_df), self.loss)
            return BoostedModel(self._fit_with_patience(estimator, train_df), self.loss)

    def _estimator(self, data: TrainingSet) -> GBTRegressor:
        is_absolute = self.loss == Loss.PERCENTAGE
        # Sample weights have mean 1, so the total training weight is approximately the training row count.
        training_weight = data.n_rows * (1 - 1 / data.splitting.folds)
        return GBTRegressor(
            weightCol="weight",
            lossType="absolute" if is_absolute else "squared",
            maxIter=self.trees,
            maxDepth=self.depth,
            # MLlib's gradient of the squared loss is twice the residual.
            stepSize=self.learning_rate * (_TYPICAL_ERROR if is_absolute else 0.5),
            subsamplingRate=self.row_sampling,
            featureSubsetStrategy=(
                "all" if self.feature_sampling >= 1 else str(self.feature_sampling)
            ),
            minInstancesPerNode=self.min_leaf_rows,
            minWeightFractionPerNode=min(self.min_leaf_weight / training_weight, 0.49),
            maxBins=self.bins,
            seed=data.splitting.seed,
        )

    def _fit_with_patience(
        self, estimator: GBTRegressor, rows: DataFrame
    ) -> GBTRegressionModel:
        """Fit stages until early stopping triggers or the tree limit is reached, then truncate to the best iteration."""
        if rows.filter("NOT set_aside").isEmpty() or rows.filter("set_aside").isEmpty():
            return estimator.fit(rows)
        trees = []
        weights = []
        losses = []
        last_checkpoint = 0
        while True:
            stage_size = max(
                best_tree_count(losses, self.patience) + self.patience - len(trees),
                self.stage_trees,
            )
            stage = self._fit_stage(
                estimator, rows.filter("NOT set_aside"), len(trees), stage_size
            )
            trees += stage._java_obj.trees()
            weights += stage.treeWeights
            losses += stage.evaluateEachIteration(
                rows.filter("set_aside"), estimator.getLossType()
            )
            best_count = best_tree_count(losses, self.patience)
            if len(trees) >= min(best_count + self.patience, self.trees):
                return _build_gbt_model(
                    rows.sparkSession,
                    stage.uid,
                    trees[:best_count],
                    weights[:best_count],
                )
            rows = derive_columns(
                stage.transform(rows), label="label - prediction"
            ).drop("prediction")
            if len(trees) - last_checkpoint >= self.stage_trees:
                rows = rows.checkpoint()
                last_checkpoint = len(trees)

    def _fit_stage(
        self,
        estimator: GBTRegressor,
        residuals_df: DataFrame,
        n_fitted: int,
        count: int,
    ) -> GBTRegressionModel:
        """Fit up to `count` more trees, continuing from the `n_fitted` trees of earlier stages."""
        estimator = (
            estimator.copy()
            .setMaxIter(min(count, self.trees - n_fitted))
            .setSeed(estimator.getSeed() + n_fitted)
        )
        if not n_fitted:
            return estimator.fit(residuals_df)
        if self.loss == Loss.PERCENTAGE:
            estimator.setStepSize(
                estimator.getStepSize() * _SCALE_FACTOR
            ).setMinInfoGain(_MIN_INFO_GAIN)
            stage, scale = (
                estimator.fit(
                    derive_columns(residuals_df, label=f"label * {lit(_SCALE_FACTOR)}")
                ),
                1 / _SCALE_FACTOR,
            )
        else:
            # Under squared loss, the first tree of a new fit is the correct next tree and only needs reweighting.
            stage, scale = estimator.setMaxIter(1).fit(residuals_df), self.learning_rate
        weights = [scale * weight for weight in stage.treeWeights]
        model = _build_gbt_model(
            residuals_df.sparkSession, stage.uid, stage._java_obj.trees(), weights
        )
        return model.copy({model.weightCol: "weight"})


def best_tree_count(losses: Sequence[float], patience: int) -> int:
    """Return the tree count with the lowest loss, stopping after `patience` consecutive trees without improvement."""
    best_idx = 0
    for i, loss in enumerate(losses):
        if loss < losses[best_idx]:
            best_idx = i
        elif i - best_idx >= patience:
            break
    return best_idx + 1


def _build_gbt_model(
    spark: SparkSession, uid: str, trees: Sequence, weights: Sequence[float]
) -> GBTRegressionModel:
    """Build a GBT model from JVM trees and their weights, using a public constructor that PySpark does not wrap."""
    regression = spark._jvm.org.apache.spark.ml.regression
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    java_weights = gateway.new_array(spark._jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        java_trees[i], java_weights[i] = tree, weight
    return GBTRegressionModel(
        regression.GBTRegressionModel(uid, java_trees, java_weights)
    )
