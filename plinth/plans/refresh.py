"""Full pipeline refresh: ingest, validate, clean, featurize and train, in that order.

Each completed stage writes a checkpoint under `receipts` with its inputs, parameters and output version.
Later runs skip the stage while all three are unchanged. A new output version invalidates the next stage,
so changing a parameter reruns only the stages that depend on it. Tables and checkpoints are written
atomically, so an interrupted run resumes at the first incomplete stage.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cache

from pyspark.sql import DataFrame

from plinth.operators.checks import FAIL
from plinth.plans.clean import run_cleaning
from plinth.plans.featurize import run_featurization
from plinth.plans.ingest import list_crawled_snapshots, run_ingestion, read_pages
from plinth.plans.train import run_training
from plinth.plans.validate import run_validation
from plinth.plans.workspace import Workspace
from plinth.settings import Settings
from plinth.sources.scratch import create_small_table

log = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
NOT_RUN = "not_run"


@dataclass(frozen=True)
class StageResult:
    status: str
    n_rows: int | None = None
    gate: str | None = None


@dataclass(frozen=True)
class Stage:
    name: str
    run: Callable[[], StageResult]
    depends_on: Callable[[], list]
    """Returns the stage's parameters and the current fingerprints or versions of its inputs."""
    output_version: Callable[[], object] = lambda: None


@dataclass(frozen=True)
class RefreshResult:
    stages: DataFrame
    """One row per stage with its status, row count and, for training, the quality gate result."""
    succeeded: bool


def run_refresh(workspace: Workspace, settings: Settings = Settings()) -> RefreshResult:
    """Run all stale stages in order. If a stage fails, downstream stages are skipped."""
    rows, failed = [], False
    for stage_no, stage in enumerate(_build_stages(workspace, settings), 1):
        result = StageResult(NOT_RUN) if failed else _run_if_stale(workspace, stage)
        failed = result.status != DONE
        rows.append((stage_no, stage.name, result.status, result.n_rows, result.gate))
    stages = create_small_table(
        workspace.spark,
        rows,
        "stage_no int, stage string, status string, n_rows bigint, gate string",
    )
    return RefreshResult(stages, succeeded=not failed and result.gate != FAIL)


def _run_if_stale(workspace: Workspace, stage: Stage) -> StageResult:
    checkpoint_dir = workspace.folder / "receipts" / stage.name
    checkpoint_files = checkpoint_dir.names()
    cache_key = json.dumps(stage.depends_on(), sort_keys=True)
    if checkpoint_files:
        checkpoint = checkpoint_dir.read_json(checkpoint_files[-1])
        if (checkpoint["basis"], checkpoint["output_version"]) == (
            cache_key,
            stage.output_version(),
        ):
            log.info("%s is up to date", stage.name)
            return StageResult(**checkpoint["outcome"])

    log.info("running %s", stage.name)
    result = stage.run()
    checkpoint = {
        "basis": cache_key,
        "output_version": stage.output_version(),
        "outcome": asdict(result),
    }
    checkpoint_dir.create_json(f"{len(checkpoint_files) + 1:08d}.json", checkpoint)
    return result


def _build_stages(workspace: Workspace, settings: Settings) -> list[Stage]:
    fingerprint = cache(workspace.inputs.fingerprint)
    snapshots = workspace.snapshots

    def ingest() -> StageResult:
        crawled_snapshots = list_crawled_snapshots(
            read_pages(workspace, workspace.inputs.city_rules.choose(settings.cities))
        )
        ingestion = run_ingestion(workspace, [city for city, _ in crawled_snapshots])
        return StageResult(FAILED if ingestion.empty_cities else DONE, ingestion.n_rows)

    def validate() -> StageResult:
        validation = run_validation(workspace, settings.cities)
        return StageResult(
            FAILED if validation.failed_cities else DONE, validation.n_rows
        )

    def clean() -> StageResult:
        return StageResult(
            DONE, run_cleaning(workspace, settings.cities, settings.cleaning).count()
        )

    def featurize() -> StageResult:
        return StageResult(
            DONE, run_featurization(workspace, settings.features).table.count()
        )

    def train() -> StageResult:
        training = run_training(workspace, settings.training)
        return StageResult(DONE, training.n_rows, training.gate)

    def listing_inputs() -> list:
        return [settings.cities, fingerprint("city_rules"), fingerprint("raw_listings")]

    def ingestion_inputs() -> list:
        return [*listing_inputs(), fingerprint("result_pages")]

    def cleaning_inputs() -> list:
        return [
            *listing_inputs(),
            snapshots.folder.fingerprint(),
            asdict(settings.cleaning),
        ]

    def feature_inputs() -> list:
        map_fingerprint = settings.features.enrich and fingerprint("map_points")
        return [
            workspace.cleaned.version(),
            fingerprint("amenity_rules"),
            map_fingerprint,
            asdict(settings.features),
        ]

    def training_inputs() -> list:
        return [workspace.features.table.version(), asdict(settings.training)]

    return [
        Stage("ingest", ingest, ingestion_inputs, snapshots.stored.folder.fingerprint),
        Stage(
            "validate",
            validate,
            lambda: [*listing_inputs(), snapshots.folder.fingerprint()],
        ),
        Stage("clean", clean, cleaning_inputs, workspace.cleaned.version),
        Stage("featurize", featurize, feature_inputs, workspace.features.table.version),
        Stage(
            "train", train, training_inputs, lambda: workspace.bundles.versions()[-1:]
        ),
    ]
