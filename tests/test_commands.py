"""End-to-end tests that run the jobs through the CLI on the smallest sample tables."""

import shutil
from dataclasses import replace

import pytest
from plinth.errors import SettingsError
from plinth.plans.train import describe_model
from plinth.plans.workspace import Workspace
from plinth.settings import Settings, load_settings

# Minimal models, with a quality gate loose enough for them to pass.
TINY_TRAINING_CONFIG = """
[training]
splitting = { folds = 2 }
log_loss = { trees = 1, depth = 3 }
squared_loss = { trees = 1, depth = 3 }
percentage_loss = { trees = 1, depth = 3 }
search = { trials = 1, trees = [1, 1], depth = [3, 3] }
gate = { max_mape = 1000, min_r2 = 0 }
"""


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("settings") / "tiny.toml"
    path.write_text(TINY_TRAINING_CONFIG)
    return str(path)


def versions(workspace: Workspace) -> list[int]:
    """Return the run counts of the ingestion, cleaning, featurization and training jobs."""
    receipts_dir = workspace.folder / "receipts" / "ingest"
    tables = (workspace.cleaned, workspace.features.table)
    return [
        len(receipts_dir.names()),
        *(table.version() for table in tables),
        len(workspace.bundles.versions()),
    ]


def raise_interrupted(*_):
    raise InterruptedError


def test_settings_file_overrides_only_specified_keys(tiny):
    training = load_settings(tiny).training
    defaults = Settings().training
    assert (training.log_loss, training.search.trees) == (
        replace(defaults.log_loss, trees=1, depth=3),
        (1, 1),
    )


@pytest.mark.parametrize(
    "text",
    [
        "not toml",
        "iqr = 2",
        "training = 3",
        "training.gate.mape = 5",
        "training.splitting.folds = 1",
        "training.percentage_loss.patience = 0",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "faulty.toml").write_text(text)
    with pytest.raises(SettingsError):
        load_settings(tmp_path / "faulty.toml")
