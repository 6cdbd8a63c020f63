"""Training job: cross-validate models on shared folds, blend the best, and save a bundle with its gate result."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from plinth.domain import BUDGET, LUXURY, MIDDLE
from plinth.errors import MissingDataError
from plinth.functions.sql import Sql, derive_columns, lit, project, struct, aggregate_by
from plinth.models.bundles import Bundle
from plinth.models.ensemble import Ensemble, blend_families, rank_features
from plinth.models.leak_free import prepare_leak_free
from plinth.models.tuning import TuningResult, tune
from plinth.models.validation import Learner, TrainingSet, fit_folds, predict_held_out
from plinth.operators.checks import PASS
from plinth.operators.metrics import (
    city_errors,
    compare_models,
    cv_metrics,
    fold_metrics,
)
from plinth.plans.gate import METRICS_REPORT
from plinth.plans.workspace import Workspace
from plinth.session import run_concurrently
from plinth.settings import TrainingSettings
from plinth.sources.scratch import materialize_for_join, stash


@dataclass(frozen=True)
class TrainingResult:
    comparison: DataFrame
    """One row per model with its cross-validation metrics, gain over the baseline and quality gate result."""
    version: str
    n_rows: int
    gate: str
    """The ensemble's quality gate result, which determines whether the bundle is released."""

    @property
    def released(self) -> bool:
        return self.gate == PASS


def load_training_set(workspace: Workspace, settings: TrainingSettings) -> TrainingSet:
    """Load the stored feature table and split it into cross-validation folds."""
    features = workspace.features.read()
    if settings.leak_free:
        rules = workspace.inputs.city_rules
        smoothing = features.notes["smoothing"]
        return prepare_leak_free(
            features.table, features.names, rules, settings.splitting, smoothing
        )
    return TrainingSet.prepare(features.table, features.names, settings.splitting)


def run_training(
    workspace: Workspace, settings: TrainingSettings = TrainingSettings()
) -> TrainingResult:
    """Train on the stored feature table and save a new bundle version.

    A bundle that fails the quality gate is saved for inspection but is not selected for scoring.
    """
    encodings = workspace.features.read().encodings
    data = load_training_set(workspace, settings)
    tuning, models = run_concurrently(
        workspace.spark,
        lambda: run_tuning(workspace, data, settings),
        lambda: fit_folds(data, {"ridge": settings.ridge, **settings.families}),
    )
    reference_models = {"ridge": models.pop("ridge"), "log_loss": models["a"]}
    ensemble, held_out = blend_families(data, models | {"a": tuning.best_models})

    prediction_cols = {
        "tuned": "pred_a",
        "squared_loss": "pred_b",
        "percentage_loss": "pred_c",
        "ensemble": "prediction",
    }
    reference_metrics = compare_models(
        predict_held_out(data, reference_models),
        {name: f"pred_{name}" for name in reference_models},
    )
    metrics = materialize_for_join(
        reference_metrics.unionByName(compare_models(held_out, prediction_cols))
    )
    baseline_mape = metrics.filter("model = 'ridge'").first().cv_mape
    comparison = derive_columns(
        metrics,
        n_rows=f"{data.n_rows}L",
        n_features=lit(len(data.features)),
        gain=f"{lit(baseline_mape)} - cv_mape",
        gate=settings.gate.verdict(),
    ).select("model", "n_rows", "n_features", "cv_mape", "cv_r2", "gain", "gate")

    ensemble_metrics = comparison.filter("model = 'ensemble'").first()
    version = workspace.bundles.save(ensemble, encodings, ensemble_metrics.gate)
    run_metadata = {
        "run_id": version,
        **ensemble_metrics.asDict(),
        "baseline_mape": baseline_mape,
        "folds": data.splitting.folds,
    }
    summary = aggregate_by(
        city_errors(held_out),
        [],
        **{name: lit(value) for name, value in run_metadata.items()}
        | {"n_rows": f"{data.n_rows}L"},
        trials=lit(settings.search.trials),
        weights=struct(
            **{family: lit(ensemble.weights.get(family, 0.0)) for family in "abc"}
        ),
        tier_weights=_to_sql_map(
            {
                tier: float(weight)
                for tier, weight in data.splitting.tier_weights.items()
            }
        ),
        n_cities="int(count(*))",
        city_mapes="map_from_entries(collect_list(struct(city, mape)))",
        city_rows=_to_sql_map(
            dict(held_out.filter("city IS NOT NULL").groupBy("city").count().collect())
        ),
    )
    reports = workspace.reports
    importances = rank_features(workspace.spark, tuning.best_models, data.features)
    run_concurrently(
        workspace.spark,
        lambda: reports.publish(METRICS_REPORT, summary, split_by="run_id"),
        lambda: reports.publish("model_comparison", comparison),
        lambda: reports.publish("ensemble_by_fold", fold_metrics(held_out)),
        lambda: reports.publish("feature_importance", importances),
    )
    return TrainingResult(comparison, version, data.n_rows, ensemble_metrics.gate)


def describe_model(workspace: Workspace, bundle: Bundle) -> DataFrame:
    """Return one row per supported city with its out-of-fold MAPE, plus the bundle's metadata and overall metrics."""
    metrics = workspace.reports.newest_row(
        METRICS_REPORT, f"run_id = {lit(bundle.version)}"
    )
    if metrics is None:
        raise MissingDataError(
            f"there is no metrics report of version {bundle.version}"
        )
    families = bundle.manifest["families"]
    tiers = enumerate((LUXURY, MIDDLE, BUDGET), 1)
    return project(
        workspace.inputs.read("city_rules"),
        "city",
        "band",
        city_rows=f"bigint(coalesce({_to_sql_map(metrics.city_rows)}[city], 0))",
        city_mape=f"bround(double({_to_sql_map(metrics.city_mapes)}[city]), 4)",
        version=lit(bundle.version),
        features=lit(",".join(bundle.features)),
        n_models=lit(sum(family["models"] for family in families.values())),
        **{
            f"weight_{name}": lit(families[name]["weight"] if name in families else 0.0)
            for name in "abc"
        },
        n_rows=f"{metrics.n_rows}L",
        n_features=lit(metrics.n_features),
        n_cities=lit(metrics.n_cities),
        **{
            name: f"bround(double({lit(metrics[name])}), 4)"
            for name in ("cv_mape", "cv_r2", "gain")
        },
        gate=lit(metrics.gate),
        **{
            f"tier_{tier_no}_weight": lit(metrics.tier_weights.get(tier, 1.0))
            for tier_no, tier in tiers
        },
    )


def run_tuning(
    workspace: Workspace, data: TrainingSet, settings: TrainingSettings
) -> TuningResult:
    """Run or resume the log-loss family's hyperparameter search, and publish the best trial and search cost."""
    tuning = tune(data, settings.log_loss, settings.search, workspace.folder / "trials")
    best_trial = derive_columns(
        tuning.trials.filter("is_best"),
        trials=lit(settings.search.trials),
        folds=lit(data.splitting.folds),
        trees_fitted=f"{tuning.trees_fitted}L",
        trees_of_full_search=f"{tuning.trees_of_full_search}L",
    )
    workspace.reports.publish("tuning", best_trial.drop("is_best"))
    return tuning


def cross_validate(
    workspace: Workspace, data: TrainingSet, name: str, learner: Learner
) -> DataFrame:
    """Return each row with the learner's out-of-fold `prediction`, and publish the metrics as `cv_<name>`."""
    held_out = predict_held_out(data, fit_folds(data, {name: learner}))
    predictions = stash(held_out.withColumnRenamed(f"pred_{name}", "prediction"))
    workspace.reports.publish(f"cv_{name}", cv_metrics(predictions))
    return predictions


def fit_ensemble(
    workspace: Workspace, data: TrainingSet, settings: TrainingSettings
) -> tuple[Ensemble, DataFrame]:
    """Return the untuned ensemble and its out-of-fold predictions, and publish metrics by fold and by city."""
    ensemble, held_out = blend_families(data, fit_folds(data, settings.families))
    workspace.reports.publish_all(
        {
            "ensemble_by_fold": lambda: fold_metrics(held_out),
            "ensemble_by_city": lambda: city_errors(held_out),
        }
    )
    return ensemble, held_out


def run_leak_free_evaluation(
    workspace: Workspace, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Cross-validate the squared-loss family using features with no target leakage from held-out prices."""
    data = load_training_set(workspace, replace(settings, leak_free=True))
    return cross_validate(workspace, data, "leak_free", settings.squared_loss)


def _to_sql_map(mapping: dict[str, float]) -> Sql:
    entries = ", ".join(
        f"{lit(key)}, {lit(value)}" for key, value in sorted(mapping.items())
    )
    return f"map({entries})" if mapping else "cast(map() AS MAP<STRING, DOUBLE>)"
