"""Exploratory analysis reports on the snapshots, the cleaned table and the features."""

from functools import reduce

from pyspark.sql import DataFrame

from plinth.domain import TARGET
from plinth.functions.sql import derive_columns, ident, lit, project, aggregate_by
from plinth.operators import profiling, screening
from plinth.operators.affordability import Financing, affordability
from plinth.operators.cleaning import FittedCleaner, pool
from plinth.operators.encoding import TargetEncodings
from plinth.operators.quantiles import medians
from plinth.operators.segments import with_price_tiers
from plinth.plans.workspace import Workspace
from plinth.session import run_concurrently
from plinth.sources.reports import ReportStore
from plinth.sources.rules import CityRules
from plinth.sources.scratch import stash
from plinth.sources.snapshots import as_listings


def summarize_market(
    snapshots: DataFrame, exports: DataFrame, rules: CityRules
) -> DataFrame:
    """Clean typed snapshots and text exports together, and return counts and medians by city and tier."""
    combined = pool(
        derive_columns(snapshots, is_text="false"),
        derive_columns(exports, is_text="true"),
    )
    # Tiers, outlier bounds, medians and counts each scan the data, so materialize it to parse the text only once.
    parsed = stash(
        project(combined, "city", "property_type", "price", "area", "bhk", "is_text")
    )
    valid_listings = FittedCleaner.fit(parsed, rules).survivors()
    group_cols = ["city", "city_tier"]
    counts = aggregate_by(
        valid_listings, group_cols, listings="count(*)", from_text="count_if(is_text)"
    )
    return counts.join(
        profiling.median_prices(valid_listings, group_cols).drop("listings"), group_cols
    )


def publish_snapshot_reports(workspace: Workspace) -> ReportStore:
    """Publish the profile, category counts and null counts of all snapshots under the latest snapshot date."""
    snapshots = workspace.snapshots.read()
    listings = as_listings(snapshots)
    latest_date = (
        aggregate_by(snapshots, [], newest="max(snapshot_date)").first().newest
    )
    reports = ReportStore(workspace.reports.folder, latest_date)
    reports.publish_all(
        {
            "listing_profile": lambda: profiling.profile(listings),
            "category_counts": lambda: profiling.count_categories(
                with_price_tiers(listings)
            ),
            "null_profile": lambda: profiling.profile_missing_values(snapshots),
        }
    )
    return reports


def explore_cleaned(workspace: Workspace) -> DataFrame:
    """Publish chart data for the cleaned listings and return a one-row summary."""
    cleaned = workspace.cleaned.read()

    def build_summary() -> DataFrame:
        return aggregate_by(
            cleaned,
            [],
            n_rows="count(*)",
            # collect_set is safe here because cleaned listings cover only the few supported cities.
            n_cities="bigint(size(collect_set(city)))",
            price_min="min(price)",
            price_median=f"double({lit(medians(cleaned, price='price')['price'])})",
            price_max="max(price)",
            **{
                f"{name}_{agg}": f"{agg}({name})"
                for name in ("area", TARGET)
                for agg in ("min", "max")
            },
            **{
                f"{name}_skewness": profiling.sample_skewness(name)
                for name in profiling.PRICE_MEASURES
            },
        )

    reports = workspace.reports.publish_all(
        {
            "cleaned_summary": build_summary,
            "cleaned_categories": lambda: profiling.count_categories(cleaned),
            "cleaned_city_prices": lambda: profiling.median_prices(cleaned, ["city"]),
            "cleaned_histograms": lambda: profiling.histograms(cleaned),
            "cleaned_crosstabs": lambda: profiling.crosstabs(cleaned),
            "cleaned_sample": lambda: profiling.uniform_sample(
                cleaned.select("row_id", "city", "price", "area")
            ),
            "cleaned_nulls": lambda: profiling.profile_missing_values(cleaned),
        }
    )
    null_summary = aggregate_by(
        reports["cleaned_nulls"], [], null_cells="coalesce(sum(nulls), 0)"
    )
    return _combine_summaries(reports["cleaned_summary"], null_summary)


def report_affordability(
    workspace: Workspace, financing: Financing = Financing()
) -> DataFrame:
    """Publish home loan affordability metrics for the cleaned listings by city and price tier."""
    return workspace.reports.publish(
        "affordability", affordability(workspace.cleaned.read(), financing)
    )


def analyze_features(workspace: Workspace) -> DataFrame:
    """Publish diagnostics for the stored features and return a one-row summary. No features are dropped."""
    features = workspace.features.read()
    publish = workspace.reports.publish
    table = features.table

    def publish_correlations() -> DataFrame:
        target_corr = publish(
            "target_correlations",
            screening.correlate_with_target(table, features.names),
        )
        publish(
            "feature_correlations",
            screening.correlate_pairs(
                table, screening.top_correlated_features(target_corr)
            ),
        )
        return target_corr

    def publish_statistics() -> DataFrame:
        feature_stats = publish(
            "feature_stats", screening.describe_features(table, features.names)
        )
        publish(
            "constant_features", feature_stats.filter("is_constant").select("feature")
        )
        return feature_stats

    city_quality = aggregate_by(
        table,
        ["city"],
        mean_amenity_score="avg(amenity_score)",
        mean_rating="avg(avg_rating)",
    )
    target_corr, feature_stats, *_ = run_concurrently(
        workspace.spark,
        publish_correlations,
        publish_statistics,
        lambda: publish("city_quality", city_quality),
        lambda: publish(
            "city_price_index",
            profiling.city_price_index(TargetEncodings(features.encodings)),
        ),
    )
    return _combine_summaries(
        aggregate_by(
            feature_stats,
            [],
            n_rows="max(n + n_invalid)",
            n_features="int(count(*))",
            null_cells="sum(n_invalid)",
            n_constant="int(count_if(is_constant))",
        ),
        aggregate_by(
            target_corr,
            [],
            n_leaking="int(count_if(leakage))",
            top_feature="max(if(rank = 1 AND r IS NOT NULL, feature, NULL))",
            max_abs_r="max(abs(r))",
            min_abs_r="min(abs(r))",
        ),
    )


def _combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several one-row DataFrames into a single row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return aggregate_by(
        unioned, [], **{name: f"max({ident(name)})" for name in unioned.columns}
    )
