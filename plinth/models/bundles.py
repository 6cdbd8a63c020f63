"""Versioned model bundles that store all the artifacts needed for scoring.

    versions/1.0.1.json         manifest: weights, feature list, quality gate status and artifact directory name
    files-3fa9c2d1/a/0/ ...     one MLlib model per family and fold
    files-3fa9c2d1/encodings/

The manifest is written last, so an interrupted save never registers a version.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame

from plinth.errors import MissingDataError
from plinth.functions.sql import lit, aggregate_by, explode_rows
from plinth.models.boosting import BoostedModel, Loss
from plinth.models.ensemble import Ensemble
from plinth.operators.checks import PASS
from plinth.operators.encoding import TargetEncodings
from plinth.session import run_concurrently
from plinth.sources.files import Folder

FIRST_VERSION = "1.0.0"


@dataclass(frozen=True)
class Bundle:
    """A saved model bundle. The encodings and ensemble are loaded lazily and cached."""

    version: str
    files: Folder
    manifest: dict

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.manifest["features"])

    @cached_property
    def encodings(self) -> TargetEncodings:
        return TargetEncodings(
            self.files.spark.read.parquet((self.files / "encodings").path)
        )

    @cached_property
    def ensemble(self) -> Ensemble:
        families = self.manifest["families"]
        folds = {name: range(family["models"]) for name, family in families.items()}
        load_tasks = [
            partial(self.model, name, fold) for name in folds for fold in folds[name]
        ]
        loaded_models = iter(run_concurrently(self.files.spark, *load_tasks))
        models = {name: [next(loaded_models) for _ in folds[name]] for name in folds}
        return Ensemble(
            self.features,
            models,
            {name: family["weight"] for name, family in families.items()},
        )

    def model(self, family: str, fold: int) -> BoostedModel:
        gbt_model = GBTRegressionModel.load(
            _model_folder(self.files, family, fold).path
        )
        return BoostedModel(gbt_model, Loss(self.manifest["families"][family]["loss"]))

    def tree_nodes(self, family: str, fold: int) -> DataFrame:
        """Read one model's tree nodes in MLlib's storage format."""
        return self.files.spark.read.parquet(
            (_model_folder(self.files, family, fold) / "data").path
        )

    def describe(self) -> DataFrame:
        """Return one row per family: its model count and weight, plus the bundle's features and location counts."""
        location_counts_df = aggregate_by(
            self.encodings.table,
            [],
            n_cities="count_if(feature = 'city')",
            n_localities="count_if(feature = 'locality')",
        )
        rows = (
            {
                "version": lit(self.version),
                "family": lit(name),
                "n_models": lit(family["models"]),
                "weight": lit(family["weight"]),
                "features": lit(",".join(self.features)),
                **{column: column for column in location_counts_df.columns},
            }
            for name, family in self.manifest["families"].items()
        )
        return explode_rows(location_counts_df, [], rows)


class BundleStore:
    """A directory of model bundles. Versions start at 1.0.0, and each save increments the patch number."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._manifests = folder / "versions"

    def versions(self) -> list[str]:
        """List the saved versions, oldest first."""
        names = (name.removesuffix(".json") for name in self._manifests.names())
        return sorted(
            names, key=lambda version: [int(part) for part in version.split(".")]
        )

    def save(
        self,
        ensemble: Ensemble,
        encodings: DataFrame,
        gate: str | None = None,
        **metadata: object,
    ) -> str:
        """Save a bundle as the next version and return that version. Any `metadata` is added to the manifest."""
        dir_name = f"files-{uuid.uuid4().hex[:8]}"
        artifact_dir = self.folder / dir_name
        run_concurrently(
            self.folder.spark,
            lambda: encodings.write.parquet((artifact_dir / "encodings").path),
            *(
                partial(
                    model.trees.save, _model_folder(artifact_dir, family, fold).path
                )
                for family, models in ensemble.models.items()
                for fold, model in enumerate(models)
            ),
        )
        families = {
            family: {
                "loss": models[0].loss,
                "models": len(models),
                "weight": ensemble.weights[family],
            }
            for family, models in ensemble.models.items()
        }
        version = self._next_version()
        manifest = {
            "gate": gate,
            "files": dir_name,
            "families": families,
            "features": ensemble.features,
            **metadata,
        }
        self._manifests.create_json(f"{version}.json", {"version": version, **manifest})
        return version

    def load(self, version: str | None = None) -> Bundle:
        """Load the given version, defaulting to the latest one that passed the quality gate."""
        for candidate in reversed(self.versions()):
            manifest = self._manifests.read_json(f"{candidate}.json")
            if candidate == version or (version is None and manifest["gate"] == PASS):
                return Bundle(candidate, self.folder / manifest["files"], manifest)
        requested = f"version {version}" if version else "released model"
        raise MissingDataError(
            f"there is no {requested} in {self.folder.path}; stored are {self.versions()}"
        )

    def _next_version(self) -> str:
        if not (versions := self.versions()):
            return FIRST_VERSION
        major_minor, _, patch = versions[-1].rpartition(".")
        return f"{major_minor}.{int(patch) + 1}"


def _model_folder(artifact_dir: Folder, family: str, fold: int) -> Folder:
    return artifact_dir / family / str(fold)
