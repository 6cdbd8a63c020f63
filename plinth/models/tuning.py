"""Hyperparameter search for boosted trees that minimizes cross-validated error.

Hyperparameters are drawn by seeded Latin hypercube sampling, which covers every range evenly. Trials are
independent, so several run concurrently.

A full search fits every tree of every trial. Successive halving (Jamieson and Talwalkar, 2016) fits a small
fraction of each trial's trees, prunes the worst two thirds of the trials, and triples the fraction for the rest.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from plinth.errors import SettingsError
from plinth.models.boosting import BoostedModel, BoostingLearner
from plinth.models.trials import Trials
from plinth.models.validation import TrainingSet
from plinth.sources.files import Folder
from plinth.sources.scratch import create_small_table

# Each successive halving round divides the number of trials, and multiplies their tree budget, by this factor.
_HALVING_FACTOR = 3

_HYPERPARAM_TYPES = {
    "trees": "int",
    "depth": "int",
    **dict.fromkeys(
        ("learning_rate", "row_sampling", "feature_sampling", "min_leaf_weight"),
        "double",
    ),
}
_TRIAL_SCHEMA = ", ".join(["trial int", *map(" ".join, _HYPERPARAM_TYPES.items())])
_METRICS_SCHEMA = "cv_mape double, cv_r2 double"


@dataclass(frozen=True)
class SearchConfig:
    """The number of trials and the range of each hyperparameter. The learning rate is sampled on a log scale."""

    trials: int = 100
    trees: tuple[int, int] = (300, 1500)
    depth: tuple[int, int] = (4, 12)
    learning_rate: tuple[float, float] = (0.005, 0.15)
    row_sampling: tuple[float, float] = (0.5, 1.0)
    feature_sampling: tuple[float, float] = (0.5, 1.0)
    min_leaf_weight: tuple[float, float] = (1.0, 15.0)
    race: bool = False
    """Prune weak trials with successive halving instead of running them all to completion."""

    def propose(
        self, base_learner: BoostingLearner, seed: int
    ) -> list[BoostingLearner]:
        if self.trials < 1:
            raise SettingsError("a search needs at least one trial")
        rng = np.random.default_rng(seed)

        def sample_floats(low: float, high: float) -> np.ndarray:
            return (
                low
                + (high - low)
                * (rng.permutation(self.trials) + rng.random(self.trials))
                / self.trials
            )

        def sample_ints(low: int, high: int) -> np.ndarray:
            return sample_floats(low, high + 1).astype(int)

        samples = {
            "trees": sample_ints(*self.trees),
            "depth": sample_ints(*self.depth),
            "learning_rate": np.exp(sample_floats(*np.log(self.learning_rate))),
            "row_sampling": sample_floats(*self.row_sampling),
            "feature_sampling": sample_floats(*self.feature_sampling),
            "min_leaf_weight": sample_floats(*self.min_leaf_weight),
        }
        return [
            replace(
                base_learner,
                **{name: values[i].item() for name, values in samples.items()},
            )
            for i in range(self.trials)
        ]


@dataclass(frozen=True)
class TuningResult:
    trials: DataFrame
    """One row per trial (per round and trial with successive halving), with hyperparameters, metrics and `is_best`."""
    best: BoostingLearner
    best_models: list[BoostedModel]
    trees_fitted: int
    trees_of_full_search: int


def tune(
    data: TrainingSet,
    base_learner: BoostingLearner,
    search_config: SearchConfig,
    log_dir: Folder | None = None,
) -> TuningResult:
    """Cross-validate variants of `base_learner` on all rows and folds, keeping only the best trial's models.

    With a `log_dir`, an interrupted search can be resumed with the same result. The resumed run fits only the
    unfinished trials, plus the best trial if it is not among them.
    """
    candidates = dict(
        enumerate(search_config.propose(base_learner, data.splitting.seed), 1)
    )
    trials = Trials(data, log_dir)
    results_df, best_learner = (
        _run_successive_halving if search_config.race else _run_full_search
    )(trials, candidates)
    best_models = trials.models(best_learner)
    return TuningResult(
        results_df,
        best_learner,
        best_models,
        trials.trees_fitted,
        trials.trees_of(candidates),
    )


def _run_full_search(
    trials: Trials, candidates: Mapping[int, BoostingLearner]
) -> tuple[DataFrame, BoostingLearner]:
    metrics = trials.compare(candidates)
    best_trial = next(iter(metrics))
    rows = [
        (
            trial,
            *_get_hyperparam_values(candidate),
            *metrics[trial],
            trial == best_trial,
        )
        for trial, candidate in candidates.items()
    ]
    return (
        create_small_table(
            trials.data.rows.sparkSession,
            rows,
            f"{_TRIAL_SCHEMA}, {_METRICS_SCHEMA}, is_best boolean",
        ),
        candidates[best_trial],
    )


def _run_successive_halving(
    trials: Trials, candidates: Mapping[int, BoostingLearner]
) -> tuple[DataFrame, BoostingLearner]:
    """Prune trials by round. Survivors are refitted, costing up to 50% more trees, so finalists match full trials."""
    n_rounds = next(
        count
        for count in range(1, len(candidates) + 1)
        if _HALVING_FACTOR**count >= len(candidates)
    )
    active_trials, rows = list(candidates), []
    for round_no in range(1, n_rounds + 1):
        divisor = _HALVING_FACTOR ** (n_rounds - round_no)
        round_learners = {
            n: replace(candidates[n], trees=math.ceil(candidates[n].trees / divisor))
            for n in sorted(active_trials)
        }
        metrics = trials.compare(round_learners)
        active_trials = list(metrics)[
            : math.ceil(len(round_learners) / _HALVING_FACTOR)
        ]
        for trial, learner in round_learners.items():
            outcome = *metrics[trial], trial in active_trials, active_trials == [trial]
            rows.append(
                (
                    round_no,
                    trial,
                    *_get_hyperparam_values(candidates[trial]),
                    learner.trees,
                    *outcome,
                )
            )
    schema = f"round_no int, {_TRIAL_SCHEMA}, trees_used int, {_METRICS_SCHEMA}, survives boolean, is_best boolean"
    return (
        create_small_table(trials.data.rows.sparkSession, rows, schema),
        candidates[active_trials[0]],
    )


def _get_hyperparam_values(candidate: BoostingLearner) -> list[float]:
    return [getattr(candidate, name) for name in _HYPERPARAM_TYPES]
