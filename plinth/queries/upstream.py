"""Helpers that run a query's upstream stages from the input tables, without publishing their reports."""

from pyspark.sql import SparkSession

from plinth.domain import FEATURES
from plinth.models.bundles import Bundle
from plinth.models.ensemble import blend_families
from plinth.models.validation import fit_folds
from plinth.operators.encoding import TargetEncodings, with_locality_key
from plinth.plans.clean import plan_cleaning
from plinth.plans.featurize import write_features
from plinth.plans.train import load_training_set
from plinth.plans.workspace import Workspace
from plinth.settings import TrainingSettings


def prepare_cleaned_workspace(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace containing the cleaned table."""
    workspace = Workspace.scratch(spark, folder)
    workspace.cleaned.replace(plan_cleaning(workspace).cleaned())
    return workspace


def after_featurizing(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace containing the cleaned table and its features."""
    workspace = prepare_cleaned_workspace(spark, folder)
    write_features(workspace)
    return workspace


def round_trip_encodings(workspace: Workspace) -> tuple[TargetEncodings, list[str]]:
    """Save and reload the target encodings and feature order, the only artifacts needed to featurize a request."""
    encodings = TargetEncodings.fit(
        with_locality_key(plan_cleaning(workspace).cleaned())
    )
    encodings_table = workspace.table("encodings")
    encodings_table.replace(encodings.table, {"feature_list": FEATURES})
    return (
        TargetEncodings(encodings_table.read()),
        encodings_table.notes()["feature_list"],
    )


def train_and_reload_bundle(workspace: Workspace, settings: TrainingSettings) -> Bundle:
    """Train the ensemble on the stored features, save it and load it back."""
    training_set = load_training_set(workspace, settings)
    ensemble, _ = blend_families(
        training_set, fit_folds(training_set, settings.families)
    )
    return workspace.bundles.load(
        workspace.bundles.save(ensemble, workspace.features.read().encodings)
    )
