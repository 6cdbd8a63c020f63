"""Storage for the feature table, its feature order and its encodings."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from plinth.domain import TARGET
from plinth.sources.files import Folder
from plinth.sources.tables import Table

log = logging.getLogger(__name__)

_NON_FEATURE_COLUMNS = ("row_id", "property_id", "price", TARGET)


@dataclass(frozen=True)
class StoredFeatures:
    table: DataFrame
    names: tuple[str, ...]
    """Feature names in feature vector order."""
    encodings: DataFrame
    notes: dict
    """Metadata describing how the features were built."""


class FeatureStore:
    """Reads and writes features in a folder. Reading before the first write raises an error."""

    def __init__(self, folder: Folder):
        self.table = Table(folder)

    def write(
        self,
        features_df: DataFrame,
        names: Sequence[str] | None,
        encodings: DataFrame,
        **notes: object,
    ) -> None:
        """Atomically replace the feature table, feature list and encodings."""
        self.table.replace(
            features_df, {**notes, "feature_list": names}, encodings=encodings
        )

    def read(self) -> StoredFeatures:
        features_df = self.table.read()
        notes = self.table.notes()
        return StoredFeatures(
            features_df,
            resolve_feature_names(features_df, notes["feature_list"]),
            self.table.read("encodings"),
            notes,
        )


def resolve_feature_names(
    df: DataFrame, feature_list: Sequence[str] | None
) -> tuple[str, ...]:
    """Return the listed features present in `df`, defaulting to all numeric columns except IDs and prices."""
    if feature_list is None:
        numeric_columns = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        return tuple(
            name for name in numeric_columns if name not in _NON_FEATURE_COLUMNS
        )
    if missing_features := [name for name in feature_list if name not in df.columns]:
        log.warning(
            "the feature table lacks the listed features %s",
            ", ".join(missing_features),
        )
    return tuple(name for name in feature_list if name not in missing_features)
