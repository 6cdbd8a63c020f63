"""Training data without target leakage.

In the feature table, a listing's tier is a bucket of its own price, and its location encodings include
that price. Errors measured on that table are optimistic, because a scoring request has no price. This
module uses the city's static tier, as scoring does, and computes target encodings that exclude both
the held-out fold and the row's own fold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plinth.errors import SettingsError
from plinth.functions.homes import INTERACTION_FEATURES
from plinth.functions.sql import Sql, derive_columns
from plinth.models.validation import (
    Splitting,
    TrainingSet,
    checkpoint_in_stable_order,
    with_compressed_feature_vector,
    with_folds_and_weights,
)
from plinth.operators.encoding import SMOOTHING, OutOfFoldEncoder
from plinth.sources.rules import CityRules

_PRICE_DERIVED_FEATURES = (
    "city_tier_num",
    "city_encoded",
    "locality_encoded",
    *INTERACTION_FEATURES,
)


@dataclass(frozen=True)
class LeakFreeTrainingSet(TrainingSet):
    """A training set that stores features as columns, because the feature vector depends on the held-out fold."""

    encoder: OutOfFoldEncoder
    varies_by_fold = True

    def _as_seen_in(self, fold: int | Sql, df: DataFrame) -> DataFrame:
        encodings = self.encoder.encodings(left_out=["fold", str(fold)])
        return with_compressed_feature_vector(
            derive_columns(df, **encodings, **INTERACTION_FEATURES), self.features
        )


def prepare_leak_free(
    feature_df: DataFrame,
    features: Sequence[str],
    rules: CityRules,
    split_config: Splitting = Splitting(),
    smoothing: float = SMOOTHING,
) -> LeakFreeTrainingSet:
    """Build a leak-free training set. Encodings are derived from per-fold sums, so all folds share one checkpoint."""
    if split_config.folds < 3:
        raise SettingsError(
            "leak-free encodings leave two folds out, so they need at least three"
        )
    folded_df, n_rows = with_folds_and_weights(
        feature_df.drop(*_PRICE_DERIVED_FEATURES), split_config
    )
    encoder = OutOfFoldEncoder.fit(folded_df, split_config.folds, smoothing)
    training_df = derive_columns(
        encoder.attach(folded_df),
        city_tier_num=f"double({rules.setting('static_tier')})",
    )
    return LeakFreeTrainingSet(
        checkpoint_in_stable_order(training_df, n_rows),
        tuple(features),
        n_rows,
        split_config,
        encoder,
    )
