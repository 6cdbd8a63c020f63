"""Tests for the training queries, scored on held-out prices from the sample tables. Most use two folds for speed."""

import inspect
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from plinth.domain import FEATURES
from plinth.errors import SettingsError
from plinth.models.ensemble import blend_families
from plinth.models.validation import Splitting, fit_folds, predict_held_out
from plinth.operators.metrics import cv_metrics
from plinth.plans.train import load_training_set
from plinth.plans.workspace import Workspace
from plinth.queries import serving, training
from plinth.queries.catalogue import discover_queries
from plinth.queries.upstream import after_featurizing
from plinth.settings import QUICK_TRAINING, TrainingSettings
from tests.support import r2

SETTINGS = replace(QUICK_TRAINING, splitting=Splitting(folds=2))

CROSS_VALIDATED_QUERIES = (
    training.ridge_baseline,
    training.boost_log_loss,
    training.boost_squared_loss,
    training.boost_percentage_loss,
    training.train_ensemble,
)


@pytest.fixture(scope="module")
def featurized(spark, data) -> Workspace:
    return after_featurizing(spark, str(data / "sf0.01"))


@pytest.fixture
def run(spark, featurized, monkeypatch):
    """Return a function that runs queries concurrently, each on a copy of the features to avoid recomputing them."""

    def copy_featurized_workspace(session, folder) -> Workspace:
        workspace = Workspace.scratch(session, folder)
        shutil.copytree(
            *(ws.folder.path.removeprefix("file:") for ws in (featurized, workspace))
        )
        return workspace

    def run_queries(*queries, settings=SETTINGS) -> list[pd.DataFrame]:
        input_dir = featurized.inputs.folder.path
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(
                    lambda query: query(spark, input_dir, settings).toPandas(), queries
                )
            )

    for module in (training, serving):
        monkeypatch.setattr(module, "after_featurizing", copy_featurized_workspace)
    return run_queries


def test_queries_default_to_full_size_models():
    parameters = (
        inspect.signature(query).parameters.get("settings")
        for query in discover_queries().values()
    )
    assert all(
        parameter.default == TrainingSettings() for parameter in parameters if parameter
    )


def test_held_out_predictions_are_accurate(run, featurized):
    n_rows = featurized.cleaned.read().count()
    for query, predictions in zip(
        CROSS_VALIDATED_QUERIES, run(*CROSS_VALIDATED_QUERIES)
    ):
        assert len(predictions) == predictions.row_id.nunique() == n_rows
        assert r2(predictions, "prediction") >= 0.7, query.__name__


def test_leak_free_evaluation_is_accurate_and_requires_more_than_two_folds(run):
    with pytest.raises(SettingsError):
        run(training.leak_free_evaluation)
    (predictions,) = run(training.leak_free_evaluation, settings=QUICK_TRAINING)
    assert r2(predictions, "prediction") >= 0.6


def test_training_run_compares_best_trial_with_other_models(run):
    comparison, trials = run(training.train_and_gate, training.tune_hyperparameters)
    model_metrics = comparison.set_index("model")
    assert model_metrics.cv_r2.min() >= 0.7
    assert model_metrics.cv_mape["tuned"] == pytest.approx(
        trials.cv_mape[trials.is_best].item()
    )
    np.testing.assert_allclose(
        model_metrics.gain, model_metrics.cv_mape["ridge"] - model_metrics.cv_mape
    )


def test_training_run_can_tune_with_successive_halving(run):
    halving_settings = replace(SETTINGS, search=replace(SETTINGS.search, race=True))
    comparison, rounds = run(
        training.train_and_gate, training.race_tuning_trials, settings=halving_settings
    )
    assert (
        rounds.round_no.tolist() == [1, 1, 1, 1, 2, 2]
        and rounds.cv_r2[rounds.is_best].item() >= 0.7
    )
    assert comparison.set_index("model").cv_mape["tuned"] == pytest.approx(
        rounds.cv_mape[rounds.is_best].item()
    )


def test_ensemble_outperforms_ridge_on_largest_sample(spark, data):
    """Use the largest sample because ridge still outperforms the ensemble on a few thousand listings."""
    training_set = load_training_set(
        after_featurizing(spark, str(data / "sf0.1")), QUICK_TRAINING
    )
    models = fit_folds(
        training_set, {"ridge": QUICK_TRAINING.ridge, **QUICK_TRAINING.families}
    )
    ridge_df = predict_held_out(
        training_set, {"ridge": models.pop("ridge")}
    ).withColumnRenamed("pred_ridge", "prediction")
    assert (
        cv_metrics(blend_families(training_set, models)[1]).first().cv_mape
        < cv_metrics(ridge_df).first().cv_mape
    )


def test_location_and_area_dominate_feature_importance(run):
    (ranking,) = run(training.feature_importance)
    assert (
        ranking.importance[ranking.feature.str.contains("city|area|locality")].sum()
        > 0.5
    )


def test_both_model_bundle_versions_round_trip_exactly(run):
    (result,) = run(training.model_bundle, settings=QUICK_TRAINING)
    assert (
        sorted(zip(result.version, result.is_newest))
        == [("1.0.0", False)] * 3 + [("1.0.1", True)] * 3
    )
    assert (set(result.features), set(result.n_models), set(result.reload_gap)) == (
        {",".join(FEATURES)},
        {5},
        {0},
    )
