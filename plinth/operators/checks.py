"""Data quality checks for snapshots and the cleaned table.

Each check is an aggregate expression compared against a threshold. All checks are evaluated across
all snapshots in one scan with map-side aggregation, except for the duplicate check. It is the only
one that shuffles more than one row per snapshot, and it reads only the key columns.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from plinth.domain import VALID_PRICE_RANGE, PROPERTY_TYPES, SOURCE, TARGET
from plinth.functions.numbers import (
    is_string_column,
    column_as_number,
    plain_number,
    rupees_per_sqft,
    within,
)
from plinth.functions.sql import (
    Sql,
    derive_columns,
    ident,
    lit,
    is_in,
    project,
    struct,
    aggregate_by,
    explode_rows,
)
from plinth.functions.text import is_not_blank
from plinth.functions.times import is_iso_timestamp
from plinth.sources.partitions import SNAPSHOT_KEY
from plinth.sources.rules import CityRules
from plinth.sources.scratch import create_small_table

PASS = "PASS"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
FAIL, SKIP = "FAIL", "SKIP"

MIN_SNAPSHOT_ROWS = 10

# Rates computed from fewer rows than this are not meaningful, so those checks are skipped.
MIN_ROWS_TO_CHECK = 5

REQUIRED_COLUMNS = (
    "city property_type price area bhk bathroom floor_pos total_floors age furnish locality sector "
    "amenities scraped_at source"
).split()
NUMERIC_COLUMNS = (
    "price area bhk bathroom floor_pos total_floors rating balcony parking".split()
)
MIN_NUMERIC_SHARE = 0.8

# Maximum null rate per column. Only price and area are critical.
MAX_NULL_RATES = {
    "price": 0.01,
    "area": 0.02,
    "bhk": 0.05,
    "locality": 0.05,
    "bathroom": 0.1,
    "floor_pos": 0.15,
    "furnish": 0.2,
    "rating": 0.25,
    "facing": 0.4,
}
CRITICAL_COLUMNS = ("price", "area")

# Column -> (valid range, minimum fraction of values within that range).
VALUE_RANGES = {
    "price": (VALID_PRICE_RANGE, 0.8),
    "area": ((100, 50_000), 0.8),
    "bhk": ((0, 10), 0.95),
}

# Valid range in rupees per square foot for cities with no configured rules.
FALLBACK_UNIT_PRICE_RANGE = (500.0, 150_000.0)

# Fallback key for duplicate detection in files with no ID column.
CONTENT_KEY = ("price", "area", "bhk", "locality")

CLEANED_COLUMNS = f"city property_type price area bhk {TARGET} city_tier floor_pos total_floors".split()

# Constraints that training relies on: rule name -> (required columns, violation predicate).
CLEANED_RULES = {
    "null_price": (["price"], "price IS NULL"),
    "null_area": (["area"], "area IS NULL"),
    "null_log_price": ([TARGET], f"{TARGET} IS NULL"),
    "price_too_low": (["price"], "price < 0.01D"),
    "price_too_high": (["price"], "price > 150"),
    "unknown_type": (
        ["property_type"],
        f"{is_in('property_type', PROPERTY_TYPES)} IS NOT TRUE",
    ),
    "plot_bhk": (
        ["property_type", "bhk"],
        "property_type = 'plot' AND bhk IS DISTINCT FROM 0",
    ),
    "rera_binary": (["rera_approved"], "(rera_approved IN (0, 1)) IS NOT TRUE"),
}


@dataclass(frozen=True)
class Check:
    name: str
    observed: Sql
    """Aggregate expression evaluated per snapshot."""
    limit: str
    """Comparison that `observed` must satisfy, such as '>= 0.8'."""
    severity: Sql = lit(WARNING)
    applies: Sql = "true"
    """Aggregate predicate. The check is omitted for snapshots where it is false."""
    own_pass: bool = False
    """Run in a separate aggregation. Set for distinct counts to keep other checks' buffers out of their shuffle."""


def completeness_checks(listings: DataFrame) -> list[Check]:
    """Build checks for row count, required columns, numeric parse rates and null rates."""
    missing_count = sum(name not in listings.columns for name in REQUIRED_COLUMNS)
    checks = [
        Check("row_count", "count(*)", f">= {MIN_SNAPSHOT_ROWS}", lit(CRITICAL)),
        Check("required_columns", lit(missing_count), "= 0", lit(CRITICAL)),
    ]
    for name in _existing_columns(listings, NUMERIC_COLUMNS):
        is_numeric = f"{column_as_number(listings, name)} IS NOT NULL"
        checks.append(
            Check(
                f"numeric_{name}", _match_rate(is_numeric), _at_least(MIN_NUMERIC_SHARE)
            )
        )
    for name in _existing_columns(listings, MAX_NULL_RATES):
        value = (
            name
            if is_string_column(listings, name)
            else column_as_number(listings, name)
        )
        severity = lit(CRITICAL if name in CRITICAL_COLUMNS else WARNING)
        checks.append(
            Check(
                f"null_rate_{name}",
                _match_rate(f"{value} IS NULL"),
                f"<= {lit(MAX_NULL_RATES[name])}",
                severity,
            )
        )
    return checks


def range_checks(listings: DataFrame, rules: CityRules) -> list[Check]:
    """Build range checks for price, area, bedroom count and price per square foot."""
    numeric_exprs = {
        name: column_as_number(listings, name)
        for name in _existing_columns(listings, VALUE_RANGES)
    }
    checks = []
    for name, value in numeric_exprs.items():
        bounds, threshold = VALUE_RANGES[name]
        all_null_severity = lit(CRITICAL if name in CRITICAL_COLUMNS else WARNING)
        observed = _match_rate(within(value, *bounds), among=f"{value} IS NOT NULL")
        severity = f"if({observed} IS NULL, {all_null_severity}, {lit(WARNING)})"
        checks.append(Check(f"{name}_range", observed, _at_least(threshold), severity))
    if "price" in numeric_exprs and "area" in numeric_exprs:
        has_unit_price = (
            f"{numeric_exprs['price']} IS NOT NULL AND {numeric_exprs['area']} > 0"
        )
        unit_price = rupees_per_sqft(numeric_exprs["price"], numeric_exprs["area"])
        low = rules.setting(
            "check_min_rate", "folder_city", FALLBACK_UNIT_PRICE_RANGE[0]
        )
        high = rules.setting("max_rate", "folder_city", FALLBACK_UNIT_PRICE_RANGE[1])
        observed = _match_rate(
            f"{unit_price} >= {low} AND {unit_price} <= {high}", among=has_unit_price
        )
        checks.append(
            Check(
                "price_per_sqft",
                observed,
                _at_least(0.7),
                applies=_has_min_rows(has_unit_price),
            )
        )
    if "bhk" in numeric_exprs and "property_type" in listings.columns:
        is_plot = "string(property_type) = 'plot'"
        observed = _match_rate(f"{numeric_exprs['bhk']} = 0", among=is_plot)
        checks.append(
            Check(
                "plot_bhk_zero",
                observed,
                _at_least(0.9),
                applies=f"count_if({is_plot}) > 0",
            )
        )
    return checks


def consistency_checks(listings: DataFrame) -> list[Check]:
    """Build checks for mismatched city or source, invalid categories, duplicates and unparseable timestamps."""
    violations = {
        "city": ("city_consistency", "string(city) IS DISTINCT FROM folder_city"),
        "source": (
            "source_consistency",
            f"string(source) IS DISTINCT FROM {lit(SOURCE)}",
        ),
        "property_type": (
            "property_type_values",
            f"{is_in('string(property_type)', PROPERTY_TYPES)} IS NOT TRUE",
        ),
    }
    if "rera_approved" in listings.columns:
        violations["rera_approved"] = (
            "rera_approved_binary",
            f"{column_as_number(listings, 'rera_approved')} NOT IN (0, 1)",
        )
    checks = [
        Check(name, f"count_if({predicate})", "= 0")
        for column, (name, predicate) in violations.items()
        if column in listings.columns
    ]
    if key_columns := _existing_columns(listings, ["property_id"]) or _existing_columns(
        listings, CONTENT_KEY
    ):
        duplicate_count = f"count(*) - count(DISTINCT struct({', '.join(key_columns)}))"
        checks.append(Check("duplicates", duplicate_count, "= 0", own_pass=True))
    if "scraped_at" in listings.columns:
        checks.append(
            Check(
                "scraped_at_parseable",
                _match_rate(is_iso_timestamp("string(scraped_at)")),
                _at_least(0.95),
            )
        )
    return checks


def coverage_checks(listings: DataFrame, rules: CityRules) -> list[Check]:
    """Build fill rate checks for amenities, landmarks and coordinates, plus a city bounding box check."""
    fill_rates = {
        "amenities": ("amenity_fill_rate", 0.1),
        "nearbylocations": ("nearby_fill_rate", 0.2),
    }
    checks = [
        Check(
            name, _match_rate(is_not_blank(f"string({column})")), _at_least(threshold)
        )
        for column, (name, threshold) in fill_rates.items()
        if column in listings.columns
    ]
    coordinates = {
        axis: column_as_number(listings, axis)
        for axis in _existing_columns(listings, ["lat", "lng"])
    }
    if len(coordinates) < 2:
        return [*checks, Check("lat_lng_present", "0", "= 1")]

    has_coordinates = " AND ".join(
        f"{degrees} != 0" for degrees in coordinates.values()
    )
    in_bbox = " AND ".join(
        f"{degrees} {operator} {rules.setting(f'{axis}_{bound}', 'folder_city')}"
        for axis, degrees in coordinates.items()
        for bound, operator in (("min", ">="), ("max", "<="))
    )
    can_check_bbox = (
        f"{_has_min_rows(has_coordinates)} AND {rules.supports('folder_city')}"
    )
    return [
        *checks,
        Check("lat_lng_fill_rate", _match_rate(has_coordinates), _at_least(0.5)),
        Check(
            "lat_lng_in_city_bbox",
            _match_rate(in_bbox, among=has_coordinates),
            _at_least(0.8),
            applies=can_check_bbox,
        ),
    ]


def all_checks(listings: DataFrame, rules: CityRules) -> list[Check]:
    """Build all checks that apply to the columns in `listings`."""
    return [
        *completeness_checks(listings),
        *range_checks(listings, rules),
        *consistency_checks(listings),
        *coverage_checks(listings, rules),
    ]


def run_checks(listings: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per snapshot and check, with city, snapshot_date, check_name, observed and status."""
    single_pass_checks = [check for check in checks if not check.own_pass]
    check_groups = [[check] for check in checks if check.own_pass] + (
        [single_pass_checks] if single_pass_checks else []
    )
    return reduce(
        DataFrame.unionByName,
        (_evaluate_checks(listings, group) for group in check_groups),
    )


def summarize_snapshot_checks(
    results: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Summarize check results per snapshot. Any of `cities` with no results is reported as skipped."""
    summary_df = aggregate_by(
        results,
        ["city", "snapshot_date"],
        n_rows="bigint(max(if(check_name = 'row_count', observed, NULL)))",
        checks="array_sort(collect_list(struct(check_name, observed, status)))",
    )
    if cities is not None:
        cities_df = create_small_table(
            results.sparkSession, [[city] for city in cities], "city string"
        )
        summary_df = derive_columns(
            cities_df.join(summary_df, "city", "left"),
            checks="coalesce(checks, array())",
        )

    def count_with_status(status: str) -> Sql:
        return f"size(filter(checks, c -> c.status = {lit(status)}))"

    return project(
        summary_df,
        "city",
        "snapshot_date",
        n_rows="coalesce(n_rows, 0)",
        passed=count_with_status(PASS),
        warnings=count_with_status(WARNING),
        failures=count_with_status(CRITICAL),
        problems=f"array_join(filter(checks, c -> c.status != {lit(PASS)}).check_name, ',')",
        overall=f"if(n_rows IS NULL, {lit(SKIP)}, if(failures > 0, {lit(FAIL)}, {lit(PASS)}))",
        checks="checks",
    )


def numeric_text_shares(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and fraction of values that parse as numbers without cleanup, per city and string column."""
    counts = {
        f"numbers_{index}": f"count({plain_number(ident(name))})"
        for index, name in enumerate(columns)
    }
    city_counts_df = aggregate_by(listings, ["city"], n_rows="count(*)", **counts)
    rows = (
        {"column_name": lit(name), "n_rows": "n_rows", "parseable": alias}
        for name, alias in zip(columns, counts)
    )
    return derive_columns(
        explode_rows(city_counts_df, ["city"], rows),
        share="parseable / n_rows",
        status=f"if(share {_at_least(MIN_NUMERIC_SHARE)}, {lit(PASS)}, {lit(WARNING)})",
    )


def cleaned_output_violations(cleaned_df: DataFrame) -> DataFrame:
    """Return the `violations` count for each rule. Missing columns are counted under missing_columns instead."""
    counts = {
        rule: f"count_if({predicate if set(required_columns) <= set(cleaned_df.columns) else 'false'})"
        for rule, (required_columns, predicate) in CLEANED_RULES.items()
    }
    counts["missing_columns"] = (
        f"{sum(name not in cleaned_df.columns for name in CLEANED_COLUMNS)}L"
    )
    rows = (
        {"rule_name": lit(rule), "violations": rule, "passed": f"{rule} = 0"}
        for rule in counts
    )
    return explode_rows(aggregate_by(cleaned_df, [], **counts), [], rows)


def _evaluate_checks(listings: DataFrame, checks: Sequence[Check]) -> DataFrame:
    agg_exprs = {
        check.name: struct(
            observed=f"double({check.observed})",
            severity=check.severity,
            applies=check.applies,
        )
        for check in checks
    }
    rows = (
        {
            "check_name": lit(check.name),
            "observed": f"{check.name}.observed",
            "status": f"if({check.name}.observed {check.limit}, {lit(PASS)}, {check.name}.severity)",
            "applies": f"{check.name}.applies",
        }
        for check in checks
    )
    results = explode_rows(
        aggregate_by(listings, SNAPSHOT_KEY, **agg_exprs), SNAPSHOT_KEY, rows
    )
    return (
        results.filter("applies")
        .drop("applies")
        .withColumnRenamed("folder_city", "city")
    )


def _existing_columns(listings: DataFrame, columns: Iterable[str]) -> list[str]:
    return [name for name in columns if name in listings.columns]


def _match_rate(condition: Sql, among: Sql | None = None) -> Sql:
    if among is None:
        return f"count_if({condition}) / count(*)"
    return f"try_divide(count_if(({among}) AND ({condition})), count_if({among}))"


def _at_least(threshold: float) -> str:
    return f">= {lit(threshold)}"


def _has_min_rows(condition: Sql) -> Sql:
    return f"count_if({condition}) >= {MIN_ROWS_TO_CHECK}"
