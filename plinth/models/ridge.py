"""Ridge regression, the linear baseline for the tree models.

A ridge fit needs only the Gram matrix of the training data. A single scan computes one matrix per fold,
and each fit then solves a linear system with one equation per feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from plinth.domain import TARGET
from plinth.functions.sql import derive_columns, lit, project, aggregate_by
from plinth.models.validation import TrainingSet

# A column whose variance is below this fraction of its mean square is constant up to rounding error.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RidgeModel:
    intercept: float
    coefficients: tuple[float, ...]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = (
            f"feature_list[{i}] * {lit(coef)}"
            for i, coef in enumerate(self.coefficients)
        )
        array_df = df.withColumn("feature_list", vector_to_array("features"))
        return derive_columns(
            array_df, **{output_col: " + ".join([lit(self.intercept), *terms])}
        ).drop("feature_list")


@dataclass(frozen=True)
class RidgeLearner:
    """Minimizes the sum of squared errors plus `penalty` times the squared standardized coefficients."""

    penalty: float = 10.0

    def fit(self, data: TrainingSet, fold: int) -> RidgeModel:
        origin, gram_matrices = _gram_matrices_by_fold(
            data.training_rows(fold), data.splitting.folds
        )
        return self._solve(origin, gram_matrices.sum(axis=0))

    def fit_all(self, data: TrainingSet) -> list[RidgeModel]:
        """Fit one model per fold, using a single scan unless the features vary by fold."""
        folds = range(data.splitting.folds)
        if data.varies_by_fold:
            return [self.fit(data, fold) for fold in folds]
        origin, gram_matrices = _gram_matrices_by_fold(data.rows, len(folds))
        return [
            self._solve(origin, np.delete(gram_matrices, fold, axis=0).sum(axis=0))
            for fold in folds
        ]

    def _solve(self, origin: np.ndarray, gram: np.ndarray) -> RidgeModel:
        count = gram[0, 0]
        shifted_means = gram[0, 1:] / gram[0, 0]
        scatter = gram[1:, 1:] - count * np.outer(shifted_means, shifted_means)
        nonconstant_idx = np.flatnonzero(
            scatter.diagonal()[:-1] > _TOLERANCE * gram.diagonal()[1:-1]
        )
        std = np.sqrt(scatter.diagonal()[nonconstant_idx] / count)
        normal_matrix = scatter[np.ix_(nonconstant_idx, nonconstant_idx)] / np.outer(
            std, std
        ) + self.penalty * np.eye(len(nonconstant_idx))
        coefficients = np.zeros(len(shifted_means) - 1)
        coefficients[nonconstant_idx] = (
            np.linalg.lstsq(normal_matrix, scatter[nonconstant_idx, -1] / std)[0] / std
        )
        means = origin + shifted_means
        return RidgeModel(
            float(means[-1] - means[:-1] @ coefficients), tuple(coefficients.tolist())
        )


def _gram_matrices_by_fold(
    df: DataFrame, n_folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an origin row and each fold's Gram matrix of (1, features, target), shifted by it for numerical stability."""
    array_df = df.withColumn("listed", vector_to_array("features"))
    values_df = project(array_df, "fold", columns=f"array_append(listed, {TARGET})")
    origin = np.array(values_df.first().columns)
    shape = (n_folds, len(origin) + 1, len(origin) + 1)

    def accumulate_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            values = (
                batch["columns"].flatten().to_numpy().reshape(-1, len(origin)) - origin
            )
            values = np.insert(values, 0, 1, axis=1)
            fold_ids = batch["fold"].to_numpy()
            for fold in range(n_folds):
                fold_values = values[fold_ids == fold]
                sums[fold] += fold_values.T @ fold_values
        yield pa.record_batch({"place": np.arange(sums.size), "product": sums.ravel()})

    totals_df = aggregate_by(
        values_df.mapInArrow(accumulate_gram_matrices, "place bigint, product double"),
        ["place"],
        product="sum(product)",
    )
    return origin, totals_df.toArrow().sort_by("place")["product"].to_numpy().reshape(
        shape
    )
