"""Cross-validation: training set preparation, per-fold fitting and out-of-fold prediction for any learner."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from statistics import median
from threading import Semaphore
from typing import ClassVar, Protocol, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.domain import NUM_FOLDS, SEED, TARGET
from plinth.errors import MissingDataError, SettingsError
from plinth.functions.sql import Sql, array, case_when, derive_columns, ident, project
from plinth.operators.folds import TIER_WEIGHTS, assign_stratified_folds, with_weights
from plinth.session import run_concurrently
from plinth.sources.files import short_digest
from plinth.sources.scratch import enable_checkpoints

# About 100 MB of feature vectors.
_ROWS_PER_PARTITION = 250_000

# Each tree level waits for its slowest task and then for the driver. This many concurrent fits fill that idle time.
_MAX_CONCURRENT_FITS = 3

# Cache size per training row of a running tree fit, and the fraction of storage memory available to all fits.
_CACHED_BYTES_PER_ROW = 224
_CACHED_BYTES_PER_FEATURE = 4
_CACHE_MEMORY_FRACTION = 0.75


@dataclass(frozen=True)
class Splitting:
    folds: int = NUM_FOLDS
    seed: int = SEED
    tier_weights: Mapping[str, float] = field(default_factory=TIER_WEIGHTS.copy)

    def __post_init__(self):
        if self.folds < 2:
            raise SettingsError("cross-validation needs at least two folds")


@dataclass(frozen=True)
class TrainingSet:
    """Training data with row_id, city, fold, weight, the target and the `features` vector."""

    rows: DataFrame
    features: tuple[str, ...]
    n_rows: int
    splitting: Splitting
    varies_by_fold: ClassVar[bool] = False
    """Whether a row's features depend on which fold is held out."""
    room: Semaphore = field(init=False, repr=False, compare=False)
    """Limits concurrent fits across all callers to what the executors can cache, but always allows at least one."""

    def __post_init__(self):
        n_training_rows = self.n_rows * (1 - 1 / self.splitting.folds)
        bytes_per_fit = n_training_rows * (
            _CACHED_BYTES_PER_ROW + _CACHED_BYTES_PER_FEATURE * len(self.features)
        )
        max_fits = int(
            _CACHE_MEMORY_FRACTION
            * _storage_bytes(self.rows.sparkSession)
            / max(bytes_per_fit, 1)
        )
        object.__setattr__(self, "room", Semaphore(max(max_fits, 1)))

    @classmethod
    def prepare(
        cls,
        feature_df: DataFrame,
        features: Sequence[str],
        split_config: Splitting = Splitting(),
    ) -> Self:
        """Split a feature table into folds and materialize it once for reuse by all fits."""
        folded_df, n_rows = with_folds_and_weights(feature_df, split_config)
        training_df = project(
            with_compressed_feature_vector(folded_df, features),
            "row_id",
            "city",
            "fold",
            "weight",
            TARGET,
            "features",
        )
        return cls(
            checkpoint_in_stable_order(training_df, n_rows),
            tuple(features),
            n_rows,
            split_config,
        )

    def training_rows(self, fold: int) -> DataFrame:
        return self._as_seen_in(fold, self.rows.filter(f"fold != {fold}"))

    def held_out_rows(self, fold: int) -> DataFrame:
        return self._as_seen_in(fold, self.rows.filter(f"fold = {fold}"))

    def all_held_out_rows(self) -> DataFrame:
        """Return all rows, each with the feature values it has when its own fold is held out."""
        return self._as_seen_in("fold", self.rows)

    def fingerprint(self) -> str:
        """Return a digest of the inputs that determine the fitted models, including the rows, folds and seed."""
        df = self._as_seen_in(0, self.rows)
        (checksum,) = df.selectExpr(
            f"bit_xor(xxhash64(row_id, fold, weight, {TARGET}, features))"
        ).first()
        return short_digest(
            checksum,
            self.n_rows,
            self.splitting.seed,
            self.varies_by_fold,
            self.rows.sparkSession.version,
        )

    def _as_seen_in(self, fold: int | Sql, df: DataFrame) -> DataFrame:
        """Return `df` with the feature values that apply when `fold` is held out."""
        return df


class Model(Protocol):
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted target as `output_col`. Requires a `features` vector."""


class Learner(Protocol):
    def fit(self, data: TrainingSet, fold: int) -> Model:
        """Fit on all folds except `fold`."""


def with_folds_and_weights(
    df: DataFrame, split_config: Splitting
) -> tuple[DataFrame, int]:
    """Add `fold` and `weight` columns, and return the result with its row count.

    The join uses the same partitioning as `checkpoint_in_stable_order`, which avoids a second shuffle.
    """
    folds_df, weighted_df = run_concurrently(
        df.sparkSession,
        lambda: assign_stratified_folds(
            df, split_config.folds, split_config.seed
        ).select("row_id", "fold"),
        lambda: with_weights(df, split_config.tier_weights),
    )
    n_rows = folds_df.count()
    if n_rows < split_config.folds:
        raise MissingDataError(
            f"{n_rows} rows are too few for {split_config.folds} folds"
        )
    # If both join sides came directly from a shuffle, Spark would increase their partition count to its default.
    partitioned_folds_df = project(
        _repartition_by_row_id(folds_df.toDF("row_id", "dealt"), n_rows),
        "row_id",
        fold="dealt",
    )
    return (
        _repartition_by_row_id(weighted_df, n_rows).join(
            partitioned_folds_df, "row_id"
        ),
        n_rows,
    )


def checkpoint_in_stable_order(df: DataFrame, n_rows: int) -> DataFrame:
    """Checkpoint `df`, partitioned and sorted deterministically by row_id.

    MLlib samples by partition and row position, so this makes a seeded fit reproducible on another
    cluster or after an executor is lost.
    """
    enable_checkpoints(df.sparkSession)
    return (
        _repartition_by_row_id(df, n_rows).sortWithinPartitions("row_id").checkpoint()
    )


def feature_array(features: Sequence[str]) -> Sql:
    """Build a SQL expression that combines the features into an array."""
    return array(map(_feature_value, features))


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the `features` vector column that MLlib expects."""
    return df.withColumn("features", array_to_vector(F.expr(feature_array(features))))


def with_compressed_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like `with_feature_vector`, but use a sparse vector for rows with many zeros.

    A tree fit scans its input three times, and MLlib validates every stored value on each scan.
    """
    value_exprs = {
        f"feature_value_{i}": _feature_value(name) for i, name in enumerate(features)
    }
    assembler = VectorAssembler(
        inputCols=list(value_exprs), outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(derive_columns(df, **value_exprs)).drop(*value_exprs)


def fit_folds(
    data: TrainingSet, learners: Mapping[str, Learner]
) -> dict[str, list[Model]]:
    """Fit one model per learner and fold.

    Every running fit caches its own copy of the data, so concurrency is limited to what keeps the cores busy
    and fits in memory. A learner that implements `fit_all` shares work across its folds.
    """

    def fit_fold(learner: Learner, fold: int) -> Model:
        with data.room:
            return learner.fit(data, fold)

    spark = data.rows.sparkSession
    folds = range(data.splitting.folds)
    concurrency = max(
        math.ceil(
            2 * spark.sparkContext.defaultParallelism / _num_partitions(data.n_rows)
        ),
        _MAX_CONCURRENT_FITS,
    )
    batch_models = {
        name: learner.fit_all(data)
        for name, learner in learners.items()
        if hasattr(learner, "fit_all")
    }
    fit_tasks = [
        partial(fit_fold, learners[name], fold)
        for name in learners
        if name not in batch_models
        for fold in folds
    ]
    models = iter(run_concurrently(spark, *fit_tasks, at_once=concurrency))
    return {
        name: batch_models.get(name) or [next(models) for _ in folds]
        for name in learners
    }


def predict_held_out(
    data: TrainingSet, models: Mapping[str, Sequence[Model]]
) -> DataFrame:
    """Return all rows with an out-of-fold prediction column, pred_NAME, for each name in `models`.

    One scan covers all folds. Spark inlines each model call into its CASE branch, so a row is scored only by its own fold's models.
    """
    df = data.all_held_out_rows()
    for name, fold_models in models.items():
        pred_cols = {
            f"fold = {fold}": f"pred_{name}_{fold}"
            for fold in range(data.splitting.folds)
        }
        for model, pred_col in zip(fold_models, pred_cols.values(), strict=True):
            df = model.predict(df, pred_col)
        df = derive_columns(df, **{f"pred_{name}": case_when(pred_cols.items())}).drop(
            *pred_cols.values()
        )
    return df.drop("features")


def _feature_value(name: str) -> Sql:
    """Cast a feature to double, replacing nulls with 0. An all-null feature has no median to impute."""
    return f"coalesce(double({ident(name)}), 0D)"


def _repartition_by_row_id(df: DataFrame, n_rows: int) -> DataFrame:
    return df.repartition(_num_partitions(n_rows), "row_id")


def _num_partitions(n_rows: int) -> int:
    return math.ceil(n_rows / _ROWS_PER_PARTITION)


def _storage_bytes(spark: SparkSession) -> float:
    """Estimate total executor storage memory. Spark also lists the driver, which caches only if there are no executors."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [executor.totalOnHeapStorageMemory() for executor in executor_infos]
    return sum(sizes[:1]) if len(sizes) < 2 else median(sizes) * (len(sizes) - 1)
