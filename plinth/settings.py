"""Job settings, their defaults, and loading of overrides from a TOML file."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Self

from plinth.errors import SettingsError
from plinth.models.boosting import BoostingLearner, Loss
from plinth.models.ridge import RidgeLearner
from plinth.models.tuning import SearchConfig
from plinth.models.validation import Splitting
from plinth.operators.affordability import Financing
from plinth.operators.calibration import COVERAGE
from plinth.operators.drift import Drift
from plinth.operators.encoding import SMOOTHING
from plinth.operators.metrics import ReleaseThresholds
from plinth.operators.price_trends import Trends
from plinth.operators.segments import IQR_MULTIPLIER


@dataclass(frozen=True)
class CleaningSettings:
    iqr_multiplier: float = IQR_MULTIPLIER
    estimate_quantiles: bool = False
    """Use approximate instead of exact quantiles for tier cut points and outlier fences."""
    all_snapshots: bool = False
    """Use the latest record of every listing across all snapshots instead of each city's latest snapshot."""
    skip_failed: bool = False
    """If a city's latest snapshot fails validation, fall back to the most recent one that does not."""

    def __post_init__(self):
        if self.all_snapshots and self.skip_failed:
            raise SettingsError(
                "all_snapshots and skip_failed are two ways to choose snapshots; set only one"
            )


@dataclass(frozen=True)
class FeatureSettings:
    smoothing: float = SMOOTHING
    enrich: bool = False
    """Compute distances to facilities from map data."""


@dataclass(frozen=True)
class TrainingSettings:
    log_loss: BoostingLearner = BoostingLearner(
        Loss.LOG, trees=500, depth=7, learning_rate=0.05
    )
    squared_loss: BoostingLearner = BoostingLearner(
        Loss.SQUARED, trees=700, depth=6, learning_rate=0.05, min_leaf_rows=10
    )
    # Percentage loss weights very cheap listings so heavily that, without a minimum leaf size, each would get its own leaf.
    percentage_loss: BoostingLearner = BoostingLearner(
        Loss.PERCENTAGE,
        trees=700,
        depth=8,
        learning_rate=0.05,
        feature_sampling=1.0,
        min_leaf_rows=10,
        patience=50,
    )
    use_percentage_loss: bool = True
    ridge: RidgeLearner = RidgeLearner()
    search: SearchConfig = SearchConfig()
    splitting: Splitting = field(default_factory=Splitting)
    gate: ReleaseThresholds = ReleaseThresholds()
    leak_free: bool = False
    """Avoid target leakage by training on features that exclude a listing's own price, as at serving time."""

    @property
    def families(self) -> dict[str, BoostingLearner]:
        """The ensemble's boosting learners, keyed by model family letter."""
        optional_families = (
            {"c": self.percentage_loss} if self.use_percentage_loss else {}
        )
        return {"a": self.log_loss, "b": self.squared_loss, **optional_families}

    def quick(self) -> Self:
        """Return a copy that uses a few shallow trees and a high learning rate, for fast trial runs."""
        quick_params = {"trees": 8, "depth": 5, "learning_rate": 0.7, "bins": 32}
        return replace(
            self,
            log_loss=replace(self.log_loss, **quick_params),
            squared_loss=replace(self.squared_loss, **quick_params),
            percentage_loss=replace(self.percentage_loss, **quick_params, patience=2),
            search=replace(
                self.search,
                trials=4,
                trees=(4, 8),
                depth=(3, 5),
                learning_rate=(0.4, 1.0),
            ),
        )


@dataclass(frozen=True)
class Settings:
    cities: tuple[str, ...] | None = None
    """Cities to process, or None for all cities that have rules."""
    cleaning: CleaningSettings = CleaningSettings()
    features: FeatureSettings = FeatureSettings()
    training: TrainingSettings = field(default_factory=TrainingSettings)
    drift: Drift = Drift()
    trends: Trends = Trends()
    financing: Financing = field(default_factory=Financing)
    coverage: float = COVERAGE
    """Target probability that a calibrated prediction interval contains the true price."""


FULL_TRAINING = TrainingSettings()
QUICK_TRAINING = FULL_TRAINING.quick()


def load_settings(path: str, base: Settings = Settings()) -> Settings:
    """Return `base` with overrides from a TOML file whose tables and keys match the settings field names."""
    try:
        with open(path, "rb") as file:
            return _apply_overrides(base, tomllib.load(file))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read settings from {path}: {error}") from error


def _apply_overrides[T](settings: T, overrides: Mapping[str, object]) -> T:
    field_names = [settings_field.name for settings_field in fields(settings)]
    if unknown_keys := sorted(set(overrides) - set(field_names)):
        raise SettingsError(f"unknown settings {unknown_keys}; known are {field_names}")
    values = {}
    for name, value in overrides.items():
        if is_dataclass(section := getattr(settings, name)):
            if not isinstance(value, Mapping):
                raise SettingsError(f"{name} must be a table of settings")
            value = _apply_overrides(section, value)
        values[name] = tuple(value) if isinstance(value, list) else value
    return replace(settings, **values)
