"""Cleaning job: combine the latest snapshot of each city into one training-ready table."""

import datetime
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from plinth.functions.sql import lit
from plinth.operators.checks import cleaned_output_violations
from plinth.operators.cleaning import FittedCleaner, pool
from plinth.operators.quantiles import approx_quantiles, exact_quantiles
from plinth.plans.history import scan_current
from plinth.plans.validate import validate_with_fallback
from plinth.plans.workspace import Workspace
from plinth.session import run_concurrently
from plinth.settings import CleaningSettings
from plinth.sources.files import spread
from plinth.sources.partitions import MAX_DATE, Snapshot
from plinth.sources.rules import CityRules

log = logging.getLogger(__name__)


def plan_cleaning(
    workspace: Workspace,
    cities: Iterable[str] | None = None,
    settings: CleaningSettings = CleaningSettings(),
    as_of: datetime.date = MAX_DATE,
) -> FittedCleaner:
    """Fit tiers and IQR outlier bounds on the snapshots up to `as_of` without writing any output."""
    store = workspace.snapshots
    rules = workspace.inputs.city_rules
    cities = rules.choose(cities)
    if settings.all_snapshots:
        listings = scan_current(
            store.read().filter(f"snapshot_date <= {lit(as_of)}"), cities
        )
    elif settings.skip_failed:
        listings = store.scan(_find_valid_snapshots(workspace, cities, as_of), cities)
    else:
        listings = store.scan_latest(cities, as_of)
    return fit_cleaning(listings, rules, settings)


def fit_cleaning(
    listings: DataFrame,
    rules: CityRules,
    settings: CleaningSettings = CleaningSettings(),
) -> FittedCleaner:
    quantile_fn = approx_quantiles if settings.estimate_quantiles else exact_quantiles
    return FittedCleaner.fit(
        pool(spread(listings, "row_id")), rules, settings.iqr_multiplier, quantile_fn
    )


def run_cleaning(
    workspace: Workspace,
    cities: Iterable[str] | None = None,
    settings: CleaningSettings = CleaningSettings(),
    as_of: datetime.date = MAX_DATE,
) -> DataFrame:
    """Overwrite the cleaned table and return it.

    Also publishes two reports: an audit of the rows dropped at each stage, and data quality checks on the output.
    Rule violations are logged but do not fail the job.
    """
    cleaner = plan_cleaning(workspace, cities, settings, as_of)
    run_concurrently(
        workspace.spark,
        lambda: workspace.cleaned.replace(cleaner.cleaned()),
        lambda: workspace.reports.publish("cleaning_audit", cleaner.audit()),
    )
    cleaned = workspace.cleaned.read()
    check_results = workspace.reports.publish(
        "cleaned_output_checks", cleaned_output_violations(cleaned)
    )
    for check in check_results.filter("NOT passed").collect():
        log.warning(
            "the cleaned table breaks the rule %s %d times",
            check.rule_name,
            check.violations,
        )
    return cleaned


def _find_valid_snapshots(
    workspace: Workspace, cities: Sequence[str], as_of: datetime.date
) -> set[Snapshot]:
    results = validate_with_fallback(
        workspace.snapshots, workspace.inputs.city_rules, cities, as_of
    ).collect()
    for result in results:
        if not result.is_chosen:
            log.warning(
                "skipping the snapshot of %s of %s: %s",
                result.city,
                result.snapshot_date,
                result.problems,
            )
    return {
        (result.city, result.snapshot_date) for result in results if result.is_chosen
    }
