"""Tests for the learners, using a small synthetic dataset with a known price function."""

import itertools
import math
import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from plinth.errors import MissingDataError
from plinth.functions.sql import derive_columns
from plinth.models import boosting
from plinth.models.boosting import BoostingLearner, Loss, best_tree_count
from plinth.models.bundles import BundleStore
from plinth.models.ensemble import blend_families, max_prediction_diffs, rank_features
from plinth.models.leak_free import prepare_leak_free
from plinth.models.ridge import RidgeLearner
from plinth.models.tuning import SearchConfig, tune
from plinth.models.validation import (
    Splitting,
    TrainingSet,
    fit_folds,
    checkpoint_in_stable_order,
    predict_held_out,
    with_feature_vector,
)
from plinth.operators.encoding import TargetEncodings
from plinth.session import run_concurrently
from plinth.settings import FULL_TRAINING, QUICK_TRAINING
from plinth.sources.files import Folder
from tests.support import explain_plan, r2, collect_rows, shuffled_columns

FEATURES = (
    "area",
    "city_tier_num",
    "locality_encoded",
    "area_x_city_tier",
    "bhk",
    "dist_park_km",
)
SPLITTING = Splitting(folds=3)


@pytest.fixture(scope="module")
def market() -> pd.DataFrame:
    rng, n = np.random.default_rng(8), 900
    tier = rng.choice([1.0, 3.0], n, p=[1 / 3, 2 / 3])
    area = rng.uniform(400, 3000, n)
    log_price = np.log1p(area * tier * 4e-4 * rng.lognormal(0, 0.1, n))
    return pd.DataFrame(
        {
            "row_id": range(n),
            "area": area,
            "city_tier_num": tier,
            "locality_encoded": rng.random(n),
            "area_x_city_tier": area * tier,
            "bhk": rng.integers(1, 5, n).astype(float),
            "dist_park_km": 4.3,
            "amenity_score": 1.0,
            "log_price": log_price,
            "city": np.where(tier == 3, "mumbai", "kota"),
            "locality_key": rng.integers(0, 30, n).astype(str),
            "property_type": rng.choice(np.array(["flat", None]), n),
            "city_tier": pd.qcut(log_price, 3, ["Tier-3", "Tier-2", "Tier-1"]).astype(
                str
            ),
        }
    )


@pytest.fixture(scope="module")
def table(spark, market, tmp_path_factory):
    path = tmp_path_factory.mktemp("market") / "features.parquet"
    market.to_parquet(path)
    return spark.read.parquet(str(path))


@pytest.fixture(scope="module")
def training(table):
    return TrainingSet.prepare(table, FEATURES, SPLITTING)


@pytest.fixture(scope="module")
def models(training):
    return fit_folds(training, QUICK_TRAINING.families)


@pytest.fixture(scope="module")
def blended(training, models):
    return blend_families(training, models)


@pytest.fixture(scope="module")
def store(spark, table, blended, tmp_path_factory):
    bundle_store = BundleStore(Folder(spark, tmp_path_factory.mktemp("bundles")))
    bundle_store.save(blended[0], TargetEncodings.fit(table).table, "PASS")
    return bundle_store


def to_pandas_by_row_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_id").sort_index()


def test_ridge_matches_closed_form_solution(training, market):
    held_out_pdf = to_pandas_by_row_id(
        predict_held_out(training, fit_folds(training, {"ridge": RidgeLearner()}))
    )
    x = market[list(FEATURES[:-1])].to_numpy()
    y = market.log_price.to_numpy()
    for fold in range(SPLITTING.folds):
        is_train = (held_out_pdf.fold != fold).to_numpy()
        z = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
        coefs = np.linalg.solve(
            z[is_train].T @ z[is_train] + 10 * np.eye(z.shape[1]),
            z[is_train].T @ y[is_train],
        )
        np.testing.assert_allclose(
            held_out_pdf.pred_ridge[~is_train],
            y[is_train].mean() + z[~is_train] @ coefs,
            atol=1e-8,
        )


def test_model_families_and_blend_predict_held_out_rows_accurately(blended, market):
    ensemble = blended[0]
    pdf = to_pandas_by_row_id(blended[1])
    assert pdf.index.tolist() == market.row_id.tolist()
    assert (
        min(r2(pdf, name) for name in ("pred_a", "pred_b", "pred_c", "prediction"))
        > 0.9
    )
    assert sum(ensemble.weights.values()) == pytest.approx(1)
    np.testing.assert_allclose(
        pdf.prediction, sum(pdf[f"weight_{x}"] * pdf[f"pred_{x}"] for x in "abc")
    )


@pytest.mark.parametrize("leak_free", [False, True])
def test_out_of_fold_predictions_use_single_scan(
    table, training, models, rules, leak_free
):
    data = (
        prepare_leak_free(table, FEATURES, rules, SPLITTING) if leak_free else training
    )
    held_out_df = predict_held_out(data, {"a": models["a"]})
    assert explain_plan(held_out_df).count(") Scan ExistingRDD") == 1
    for fold, model in enumerate(models["a"]):
        expected_df = model.predict(data.held_out_rows(fold), "pred_a").drop("features")
        assert collect_rows(held_out_df.where(f"fold = {fold}")) == collect_rows(
            expected_df
        )


def test_missing_third_family_weight_is_reassigned_to_second(training, models):
    ensemble, held_out_df = blend_families(
        training, {family: models[family] for family in "ab"}
    )
    row = held_out_df.first()
    assert (row.weight_c, sum(ensemble.weights.values())) == (0, pytest.approx(1))
    assert row.prediction == pytest.approx(
        row.weight_a * row.pred_a + row.weight_b * row.pred_b
    )


def test_fit_is_independent_of_partitioning_and_row_order(table, blended):
    repartitioned = TrainingSet.prepare(
        table.repartition(5).sortWithinPartitions("area"), FEATURES, SPLITTING
    )
    held_out_pdf = to_pandas_by_row_id(
        predict_held_out(
            repartitioned, fit_folds(repartitioned, {"a": QUICK_TRAINING.log_loss})
        )
    )
    assert (
        held_out_pdf.pred_a.tolist() == to_pandas_by_row_id(blended[1]).pred_a.tolist()
    )


def test_training_vectors_are_sparse_and_give_same_model_as_dense(table):
    flags = {
        f"flag_{n}": f"double(pmod(xxhash64(row_id, {n}), 5) = 0)" for n in range(12)
    }
    flagged_df = derive_columns(table, **flags)
    features = (*FEATURES, *flags)
    sparse = TrainingSet.prepare(flagged_df, features, SPLITTING)
    dense_df = sparse.rows.drop("features").join(
        with_feature_vector(flagged_df, features).select("row_id", "features"), "row_id"
    )
    dense = replace(sparse, rows=checkpoint_in_stable_order(dense_df, sparse.n_rows))
    sparse_vectors, dense_vectors = (
        to_pandas_by_row_id(data.rows).features.tolist() for data in (sparse, dense)
    )
    assert sum(
        len(vector.values) for vector in sparse_vectors
    ) < 0.6 * sparse.n_rows * len(features)
    assert [vector.toArray().tolist() for vector in sparse_vectors] == [
        vector.values.tolist() for vector in dense_vectors
    ]

    sparse_model, dense_model = (
        QUICK_TRAINING.log_loss.fit(data, 0) for data in (sparse, dense)
    )
    assert (
        dense_model.predict(sparse_model.predict(dense.rows, "first"), "second")
        .where("first != second")
        .isEmpty()
    )


def test_prepare_shuffles_training_rows_once(
    table, training, any_table_size, monkeypatch
):
    shuffles = []
    original_checkpoint = type(table).checkpoint

    def checkpoint_spy(df):
        shuffles.extend(shuffled_columns(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(table), "checkpoint", checkpoint_spy)
    monkeypatch.setattr("plinth.models.validation._ROWS_PER_PARTITION", 300)
    prepared = TrainingSet.prepare(table, FEATURES, SPLITTING)
    assert sum("log_price" in columns for columns in shuffles) == 1
    assert (
        prepared.rows.rdd.glom().collect()
        == checkpoint_in_stable_order(training.rows, training.n_rows)
        .rdd.glom()
        .collect()
    )


def test_held_out_targets_do_not_leak_into_model(training, models):
    perturbed = replace(
        training,
        rows=derive_columns(training.rows, log_price="if(fold = 0, 9D, log_price)"),
    )
    original_model = models["c"][0]
    refit_model = QUICK_TRAINING.percentage_loss.fit(perturbed, 0)
    predictions_df = refit_model.predict(
        original_model.predict(training.held_out_rows(0), "before"), "after"
    )
    assert predictions_df.where("before != after").isEmpty()


class ConcurrencyTrackingLearner:
    """Stub learner that records peak concurrency. Each fit waits up to a second for the peak to reach `company`."""

    def __init__(self, company: int):
        self.company = company
        self.running = 0
        self.most = 0
        self.changed = threading.Condition()

    def fit(self, data: TrainingSet, fold: int) -> int:
        with self.changed:
            self.running += 1
            self.most = max(self.most, self.running)
            self.changed.notify_all()
            self.changed.wait_for(lambda: self.most >= self.company, timeout=1)
            self.running -= 1
        return fold


def test_fits_run_concurrently_when_tasks_exceed_cores(spark, training, monkeypatch):
    monkeypatch.setattr("plinth.models.validation._ROWS_PER_PARTITION", 1)
    large_data = replace(training, n_rows=2 * spark.sparkContext.defaultParallelism)
    learner = ConcurrencyTrackingLearner(3)
    assert fit_folds(large_data, {"a": learner, "b": learner}) == {
        "a": [0, 1, 2],
        "b": [0, 1, 2],
    }
    assert learner.most == 3


def test_fits_exceeding_memory_run_serially_across_callers(spark, training):
    oversized_data = replace(training, n_rows=10**10)
    learner = ConcurrencyTrackingLearner(2)
    assert (
        run_concurrently(
            spark, *[lambda: fit_folds(oversized_data, {"a": learner})] * 2
        )
        == [{"a": [0, 1, 2]}] * 2
    )
    assert learner.most == 1


@pytest.mark.parametrize(
    ("losses", "count"), [([3, 2, 1], 3), ([3, 4, 2, 5, 6, 0], 3), ([1, 1, 1, 0], 1)]
)
def test_best_tree_count_respects_early_stopping_patience(losses, count):
    assert best_tree_count(losses, patience=2) == count


@pytest.fixture
def fitted_trees(monkeypatch) -> list[int]:
    """Record the number of trees trained by each `GBTRegressor.fit` call in a test."""
    counts, original_fit = [], GBTRegressor.fit

    def fit_spy(*args):
        model = original_fit(*args)
        counts.append(model.getNumTrees)
        return model

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    return counts


def test_boosting_stops_early_on_random_targets(training, fitted_trees):
    noise_data = replace(
        training,
        rows=derive_columns(
            training.rows, log_price="1 + pmod(xxhash64(row_id), 100) / 100"
        ),
    )
    assert (
        replace(QUICK_TRAINING.percentage_loss, trees=200, depth=3)
        .fit(noise_data, 0)
        .trees.getNumTrees
        < 20
    )
    fitted_trees.clear()
    learner = replace(FULL_TRAINING.percentage_loss, depth=3)
    final_tree_count = learner.fit(noise_data, 0).trees.getNumTrees
    assert (
        0
        <= sum(fitted_trees) - final_tree_count - learner.patience
        < learner.stage_trees
    )
    assert sum(fitted_trees) < learner.trees / 4


@pytest.mark.parametrize(("loss", "trees"), [(Loss.SQUARED, 12), (Loss.PERCENTAGE, 32)])
def test_staged_boosting_resumes_from_previous_stage(
    training, fitted_trees, monkeypatch, loss, trees
):
    """Squared loss matches a single-stage fit. With percentage loss, each later stage starts with a constant tree."""
    # Treat every tree as an improvement so that early stopping drops none.
    monkeypatch.setattr(boosting, "best_tree_count", lambda losses, _: len(losses))
    learner = BoostingLearner(
        loss,
        trees,
        2,
        0.3,
        row_sampling=1.0,
        feature_sampling=1.0,
        patience=1,
        stage_trees=trees,
    )
    single_stage = learner.fit(training, 0)
    staged = replace(learner, stage_trees=8).fit(training, 0)
    assert (
        fitted_trees[:2] == [trees, 8]
        and sum(fitted_trees[1:]) == staged.trees.getNumTrees == trees
    )

    constant_indices = [
        i for i, tree in enumerate(staged.trees.trees) if tree.depth == 0
    ]
    assert constant_indices == ([8, 16, 24] if loss == Loss.PERCENTAGE else [])
    pdf = to_pandas_by_row_id(
        staged.predict(
            single_stage.predict(training.held_out_rows(0), "at_once"), "staged"
        ).drop("features")
    )
    if constant_indices:
        np.testing.assert_allclose(
            *(
                np.delete(model.trees.treeWeights, constant_indices)
                for model in (staged, single_stage)
            )
        )
        assert r2(pdf, "staged") >= r2(pdf, "at_once")
    else:
        np.testing.assert_allclose(pdf.staged, pdf.at_once)


def test_feature_importances_sum_to_one_and_rank_predictive_feature_first(
    spark, models
):
    importances = dict(
        collect_rows(
            rank_features(spark, models["a"], FEATURES), "feature", "importance"
        )
    )
    assert (sum(importances.values()), importances["dist_park_km"]) == (
        pytest.approx(1),
        0,
    )
    assert max(importances, key=importances.get) == "area_x_city_tier"


def test_proposed_hyperparameters_are_distinct_and_within_bounds():
    search = SearchConfig()
    candidates = search.propose(QUICK_TRAINING.log_loss, seed=42)
    assert len(set(candidates)) == 100
    assert candidates == search.propose(QUICK_TRAINING.log_loss, seed=42)
    for name in (
        "trees",
        "depth",
        "learning_rate",
        "row_sampling",
        "feature_sampling",
        "min_leaf_weight",
    ):
        low, high = getattr(search, name)
        assert all(low <= getattr(candidate, name) <= high for candidate in candidates)


def test_tuning_keeps_models_from_best_trial(training):
    result = tune(
        training,
        QUICK_TRAINING.log_loss,
        SearchConfig(trials=5, trees=(1, 3), depth=(1, 3)),
    )
    trials = result.trials.collect()
    best = min(trials, key=lambda trial: trial.cv_mape)
    assert [(trial.trial, trial.is_best) for trial in trials] == [
        (n, n == best.trial) for n in range(1, 6)
    ]
    assert (
        {model.trees.getNumTrees for model in result.best_models}
        == {result.best.trees}
        == {best.trees}
    )


def test_successive_halving_approaches_full_search_error_with_fewer_trees(
    training, fitted_trees
):
    search = SearchConfig(
        trials=12, trees=(9, 18), depth=(1, 3), learning_rate=(0.1, 0.8)
    )
    halving = tune(training, QUICK_TRAINING.log_loss, replace(search, race=True))
    assert (
        sum(fitted_trees) == halving.trees_fitted < 0.5 * halving.trees_of_full_search
    )
    full_search = tune(training, QUICK_TRAINING.log_loss, search)
    assert full_search.trees_fitted == halving.trees_of_full_search

    trials_pdf = halving.trials.toPandas()
    active_trials = list(range(1, 13))
    for round_no, round_pdf in trials_pdf.groupby("round_no"):
        assert round_pdf.trial.tolist() == active_trials
        assert (
            round_pdf.trees_used == np.ceil(round_pdf.trees / 3 ** (3 - round_no))
        ).all()
        active_trials = sorted(
            round_pdf.nsmallest(math.ceil(len(round_pdf) / 3), "cv_mape").trial
        )
        assert round_pdf.trial[round_pdf.survives].tolist() == active_trials
    (best,) = trials_pdf[trials_pdf.is_best].itertuples()
    mape_by_trial = dict(collect_rows(full_search.trials, "trial", "cv_mape"))
    assert (best.round_no, [best.trial], best.cv_mape) == (
        3,
        active_trials,
        pytest.approx(mape_by_trial[best.trial]),
    )
    assert best.cv_mape < 1.1 * min(mape_by_trial.values())
    assert (
        {model.trees.getNumTrees for model in halving.best_models}
        == {halving.best.trees}
        == {best.trees}
    )


def test_leak_free_features_exclude_held_out_fold_and_own_fold(table, market, rules):
    data = prepare_leak_free(
        derive_columns(table, city_tier_num="log_price"), FEATURES, rules, SPLITTING
    )
    pdf = to_pandas_by_row_id(
        data.training_rows(0)
        .unionByName(data.held_out_rows(0))
        .select("row_id", "fold", "features")
    )

    def expected_features(row) -> list[float]:
        other_folds_pdf = market[~pdf.fold.isin([0, pdf.fold[row.row_id]])]
        targets = other_folds_pdf.log_price[
            other_folds_pdf.locality_key == row.locality_key
        ]
        encoded = (targets.sum() + 10 * other_folds_pdf.log_price.mean()) / (
            len(targets) + 10
        )
        return [
            row.area,
            row.city_tier_num,
            encoded,
            row.area_x_city_tier,
            row.bhk,
            4.3,
        ]

    vectors = [vector.toArray() for vector in pdf.features]
    np.testing.assert_allclose(
        vectors, [expected_features(row) for row in market.itertuples()]
    )


def test_leak_free_fit_computes_vectors_once_and_unpersists_them(spark, table, rules):
    data = prepare_leak_free(table, FEATURES, rules, SPLITTING)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(area):
        read_count.add(1)
        return area

    instrumented = replace(data, rows=data.rows.withColumn("area", count_reads("area")))
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = QUICK_TRAINING.squared_loss.fit(instrumented, 0)
    assert read_count.value == data.training_rows(0).count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before

    baseline = TrainingSet(data.training_rows(0), FEATURES, data.n_rows, SPLITTING)
    predictions_df = QUICK_TRAINING.squared_loss.fit(baseline, 0).predict(
        model.predict(data.held_out_rows(0), "once"), "plain"
    )
    assert predictions_df.where("once != plain").isEmpty()


def test_bundle_gives_same_predictions_in_new_session(spark, store, blended, training):
    bundle = BundleStore(Folder(spark.newSession(), store.folder.path)).load()
    assert (bundle.version, bundle.features, bundle.ensemble.weights) == (
        "1.0.0",
        FEATURES,
        blended[0].weights,
    )
    assert max_prediction_diffs(blended[0], bundle.ensemble, training.rows) == {
        "a": 0,
        "b": 0,
        "c": 0,
    }
    assert set(
        collect_rows(bundle.describe(), "n_models", "n_cities", "n_localities")
    ) == {(3, 2, 30)}


def test_bundle_not_passing_release_gate_is_saved_but_not_released(
    spark, folder, blended
):
    store = BundleStore(folder)
    with pytest.raises(MissingDataError):
        store.load()
    small_ensemble = replace(blended[0], models={"a": blended[0].models["a"][:1]})
    versions = [
        store.save(small_ensemble, spark.range(1), status)
        for status in ("PASS", "FAIL", None)
    ]
    assert versions == ["1.0.0", "1.0.1", "1.0.2"]
    assert (store.load().version, store.load("1.0.1").version) == ("1.0.0", "1.0.1")


def brute_force_shapley_values(
    spark, model, request: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values by scoring every feature coalition against every background row."""
    n = len(request)
    coalitions = list(itertools.product([False, True], repeat=n))
    samples = [
        np.where(coalition, request, background_row)
        for coalition in coalitions
        for background_row in background
    ]
    samples_df = spark.createDataFrame(
        pd.DataFrame(samples, columns=FEATURES).reset_index(names="n")
    )
    scored_df = model.predict(with_feature_vector(samples_df, FEATURES), "output")
    outputs = np.reshape(
        collect_rows(scored_df.select("n", "output"), "output"), (len(coalitions), -1)
    )
    mean_outputs = dict(zip(coalitions, outputs.mean(axis=1)))
    values = np.zeros(n)
    for coalition, i in itertools.product(coalitions, range(n)):
        if not coalition[i]:
            with_feature = (*coalition[:i], True, *coalition[i + 1 :])
            values[i] += (mean_outputs[with_feature] - mean_outputs[coalition]) / (
                n * math.comb(n - 1, sum(coalition))
            )
    return values
