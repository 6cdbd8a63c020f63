"""Validation job: run data quality checks on each city's latest snapshot before cleaning."""

import datetime
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from plinth.functions.sql import derive_columns, lit
from plinth.operators.checks import (
    FAIL,
    REQUIRED_COLUMNS,
    all_checks,
    run_checks,
    summarize_snapshot_checks,
)
from plinth.plans.workspace import Workspace
from plinth.sources.partitions import MAX_DATE, Wanted
from plinth.sources.rules import CityRules
from plinth.sources.schemas import LISTING_COLUMNS
from plinth.sources.scratch import materialize_for_join
from plinth.sources.snapshots import SnapshotStore

_SUMMARY_COLUMNS = ("passed", "warnings", "failures", "problems", "overall")


@dataclass(frozen=True)
class ValidationResult:
    verdicts: DataFrame
    """One row per city with check counts by status, the `overall` status and the individual `checks`."""
    n_rows: int
    failed_cities: list[str]


def run_validation(
    workspace: Workspace,
    cities: Iterable[str] | None = None,
    as_of: datetime.date = MAX_DATE,
) -> ValidationResult:
    """Run all checks that apply to each latest snapshot's schema, and publish a report per city, pass or fail."""
    rules = workspace.inputs.city_rules
    cities = rules.choose(cities)
    latest_snapshots = workspace.snapshots.newest(cities, as_of)
    check_results = (
        run_checks(table, all_checks(table, rules))
        for table in _read_snapshot_tables(workspace.snapshots, latest_snapshots)
    )
    summary = materialize_for_join(
        summarize_snapshot_checks(reduce(DataFrame.unionByName, check_results), cities)
    )
    workspace.reports.publish("validation", summary, split_by="city")
    city_results = summary.select("city", "n_rows", "overall").collect()
    failed_cities = sorted(row.city for row in city_results if row.overall == FAIL)
    return ValidationResult(
        summary, sum(row.n_rows for row in city_results), failed_cities
    )


def validate_all_snapshots(
    store: SnapshotStore, rules: CityRules, selection: Wanted = None
) -> DataFrame:
    """Return each selected snapshot's validation summary, listing column count and missing required columns."""

    def validate_table(table: DataFrame) -> DataFrame:
        return derive_columns(
            summarize_snapshot_checks(run_checks(table, all_checks(table, rules))),
            n_cols=lit(len(set(LISTING_COLUMNS) & set(table.columns))),
            missing=lit(",".join(sorted(set(REQUIRED_COLUMNS) - set(table.columns)))),
        )

    summary = reduce(
        DataFrame.unionByName,
        map(validate_table, _read_snapshot_tables(store, selection)),
    )
    return summary.select(
        "city", "snapshot_date", "n_rows", "n_cols", "missing", *_SUMMARY_COLUMNS
    )


def validate_with_fallback(
    store: SnapshotStore,
    rules: CityRules,
    cities: Collection[str],
    as_of: datetime.date = MAX_DATE,
) -> DataFrame:
    """Validate each city's snapshots, latest first, until one does not fail, and flag that one with `is_chosen`.

    Each iteration validates all remaining cities together, and snapshots older than the chosen one are never read.
    A city whose snapshots all fail has no chosen row, and a city without snapshots has no rows at all.
    """
    attempts = []
    candidates = store.newest(cities, as_of)
    while candidates or not attempts:
        summary = materialize_for_join(validate_all_snapshots(store, rules, candidates))
        attempts.append(
            derive_columns(
                summary,
                steps_back=lit(len(attempts)),
                is_chosen=f"overall != {lit(FAIL)}",
            )
        )
        failed_snapshots = (
            attempts[-1]
            .filter("NOT is_chosen")
            .select("city", "snapshot_date")
            .collect()
        )
        candidates = {
            previous
            for city, day in failed_snapshots
            for previous in store.newest([city], day - datetime.timedelta(1))
        }
    return reduce(DataFrame.union, attempts)


def _read_snapshot_tables(
    store: SnapshotStore, selection: Wanted = None
) -> list[DataFrame]:
    return store.read_by_columns(selection) or [store.read().limit(0)]
