"""Evaluation of held-out predictions: error metrics, blends of model families, and the release gate.

Predictions and the target are on the log scale. The percentage error (MAPE) is measured on prices,
because that is the error a user sees; R2 is measured on the log scale, where the models are fitted.
All metrics are aggregates over prediction columns, so no model is required.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plinth.domain import TARGET
from plinth.functions.numbers import finite, is_finite, is_positive, rupees_per_sqft
from plinth.functions.sql import (
    Sql,
    derive_columns,
    flag,
    lit,
    project,
    aggregate_by,
    explode_rows,
)
from plinth.operators.checks import FAIL, PASS
from plinth.operators.ordering import first_per_key
from plinth.sources.rules import CityRules

# Blend weights of the three tree model families, as used in previous releases.
DEFAULT_BLEND_WEIGHTS = {"a": 0.48, "b": 0.16, "c": 0.36}

# Minimum and maximum weight of each family in percent, so that none dominates the blend.
WEIGHT_LIMITS = {"a": (15, 65), "b": (15, 65), "c": (5, 70)}
WEIGHT_STEP = 5

# Minimum number of rows a city needs in a fold for its error to be reported.
MIN_CITY_ROWS = 5

# Relative half-width of the price band in a city without rules.
DEFAULT_PRICE_MARGIN = 0.22

_MAPE = f"100 * avg(abs(expm1(prediction) - expm1({TARGET})) / expm1({TARGET}))"


@dataclass(frozen=True)
class ReleaseThresholds:
    """Metric thresholds that a model must meet to be released."""

    max_mape: float = 22.0
    min_r2: float = 0.82

    def passes(self, cv_mape: float | None, cv_r2: float | None) -> bool:
        return (
            None not in (cv_mape, cv_r2)
            and cv_mape <= self.max_mape
            and cv_r2 >= self.min_r2
        )

    def verdict(self) -> Sql:
        """Return a PASS/FAIL expression that applies the thresholds to the `cv_mape` and `cv_r2` columns."""
        condition = f"cv_mape <= {lit(self.max_mape)} AND {finite('cv_r2')} >= {lit(self.min_r2)}"
        return f"if({condition}, {lit(PASS)}, {lit(FAIL)})"


def fold_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `mape` and `r2` for the `prediction` column, grouped by `keys` and fold."""
    unexplained_fraction = (
        f"try_divide(avg(pow(prediction - {TARGET}, 2)), var_pop({TARGET}))"
    )
    return aggregate_by(
        _filter_evaluable(predictions),
        [*keys, "fold"],
        n_rows="count(*)",
        mape=_MAPE,
        r2=f"if(min({TARGET}) < max({TARGET}), 1 - {unexplained_fraction}, NULL)",
    )


def cv_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `cv_mape` and `cv_r2` as means over folds, not weighted by fold size."""
    return aggregate_by(
        fold_metrics(predictions, keys),
        keys,
        n_rows="sum(n_rows)",
        n_folds="int(count(*))",
        cv_mape="avg(mape)",
        cv_r2="avg(r2)",
    )


def compare_models(
    predictions: DataFrame, models: Mapping[str, Sql], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `cv_metrics` for several prediction columns in one scan, with one row per `model`."""
    rows = (
        {"model": lit(name), "prediction": column} for name, column in models.items()
    )
    return cv_metrics(
        explode_rows(predictions, [*keys, "fold", TARGET], rows), [*keys, "model"]
    )


def city_errors(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Average each city's MAPE over the folds where it has at least `MIN_CITY_ROWS` rows."""
    group_keys = [*keys, "city"]
    per_fold = fold_metrics(predictions.filter("city IS NOT NULL"), group_keys).filter(
        f"n_rows >= {MIN_CITY_ROWS}"
    )
    return aggregate_by(
        per_fold,
        group_keys,
        n_folds="int(count(*))",
        n_rows="sum(n_rows)",
        mape="avg(bround(mape, 2))",
    )


def blend(weights: Mapping[str, float | Sql] = DEFAULT_BLEND_WEIGHTS) -> Sql:
    """Return the weighted sum of pred_a, pred_b and pred_c. A null or non-finite pred_c falls back to pred_b."""
    a, b, c = (
        weight if isinstance(weight, str) else lit(weight)
        for weight in map(weights.get, "abc")
    )
    return (
        f"{a} * pred_a + {b} * pred_b + {c} * if({is_finite('pred_c')}, pred_c, pred_b)"
    )


def weighted_mean(weights: Mapping[str, float]) -> Sql:
    """Return the weighted mean of the finite pred_X columns, or null if none is finite."""
    weight_exprs = {
        f"pred_{family}": f"if({is_finite(f'pred_{family}')}, {lit(w)}, NULL)"
        for family, w in weights.items()
    }
    weighted_sum = " + ".join(
        f"coalesce({weight} * {column}, 0D)" for column, weight in weight_exprs.items()
    )
    return f"try_divide({weighted_sum}, {' + '.join(f'coalesce({weight}, 0D)' for weight in weight_exprs.values())})"


def count_valid_predictions(families: Sequence[str]) -> Sql:
    return " + ".join(flag(is_finite(f"pred_{family}")) for family in families)


def find_best_blend(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Grid-search the allowed blend weights and return those with the lowest `cv_mape` per group.

    The whole grid is evaluated on the stored predictions in one scan, without refitting any model. Each
    blend is aggregated as a per-fold sum of errors, which avoids replicating the prediction rows.
    """
    (a_min, a_max), (b_min, b_max), (c_min, c_max) = WEIGHT_LIMITS.values()
    grid = [
        (a / 100, b / 100, (100 - a - b) / 100)
        for a in range(a_min, a_max + 1, WEIGHT_STEP)
        for b in range(b_min, b_max + 1, WEIGHT_STEP)
        if c_min <= 100 - a - b <= c_max
    ]
    weight_columns = {family: f"weight_{family}" for family in WEIGHT_LIMITS}
    # Every family has a nonzero weight in every blend, so all blends can be evaluated on the same rows.
    eval_df = derive_columns(
        _filter_evaluable(derive_columns(predictions, prediction=blend())),
        true_price=f"expm1({TARGET})",
    )
    error_sums = {
        f"error_{i}": f"sum(abs(expm1({blend(dict(zip(weight_columns, weights)))}) - true_price) / true_price)"
        for i, weights in enumerate(grid)
    }
    candidates = (
        {
            **dict(zip(weight_columns.values(), map(lit, weights))),
            "mape": f"100 * ({error_column} / n_rows)",
        }
        for error_column, weights in zip(error_sums, grid)
    )
    per_fold = explode_rows(
        aggregate_by(eval_df, [*keys, "fold"], n_rows="count(*)", **error_sums),
        [*keys, "n_rows"],
        candidates,
    )
    per_blend = aggregate_by(
        per_fold,
        [*keys, *weight_columns.values()],
        n_rows="sum(n_rows)",
        cv_mape="avg(mape)",
    )
    # Treat floating-point differences as ties, so that a rerun picks the same weights.
    best_df = first_per_key(
        per_blend, keys, ["bround(cv_mape, 9)", *weight_columns.values()]
    )
    return project(best_df, *keys, "n_rows", *weight_columns.values(), "cv_mape")


def evaluate_runs(
    predictions: DataFrame, thresholds: ReleaseThresholds = ReleaseThresholds()
) -> DataFrame:
    """Evaluate each training run's blend against its ridge baseline and the release thresholds."""
    per_model = compare_models(
        predictions, {"blend": blend(), "ridge": "pred_ridge"}, ["run_id"]
    )
    per_run = aggregate_by(
        predictions.select("run_id").distinct().join(per_model, "run_id", "left"),
        ["run_id"],
        **{
            name: f"max(if(model = 'blend', {name}, NULL))"
            for name in ("n_rows", "cv_mape", "cv_r2")
        },
        baseline_mape="max(if(model = 'ridge', cv_mape, NULL))",
    )
    return derive_columns(
        per_run,
        n_rows="coalesce(n_rows, 0)",
        gain="baseline_mape - cv_mape",
        gate=thresholds.verdict(),
    )


def price_quote(log_price: Sql, area: Sql, rules: CityRules) -> dict[str, Sql]:
    """Return `derive_columns` expressions for the price in crore, the city's price band and rupees per square foot.

    The band is a heuristic based on past errors and has no coverage guarantee.
    """
    return {
        "quote_": f"expm1({log_price})",
        "band": rules.setting("band", otherwise=DEFAULT_PRICE_MARGIN),
        "prediction_cr": "bround(quote_, 3)",
        "low": "bround(quote_ * (1 - band), 3)",
        "high": "bround(quote_ * (1 + band), 3)",
        "price_per_sqft": f"if({is_positive(area)}, try_cast({rupees_per_sqft('quote_', area)} AS BIGINT), NULL)",
    }


def _filter_evaluable(predictions: DataFrame) -> DataFrame:
    return predictions.filter(f"{is_finite('prediction')} AND {is_positive(TARGET)}")
