"""Data profiling and summary statistics for listings. Numeric inputs must be finite or null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.domain import PROPERTY_TYPES, SEED, TARGET, TIERS, TOTAL_LABEL
from plinth.functions import homes
from plinth.functions.numbers import finite, rupees_per_sqft
from plinth.functions.sql import (
    Sql,
    case_when,
    derive_columns,
    ident,
    lit,
    is_in,
    project,
    aggregate_by,
    translate,
    explode_rows,
)
from plinth.functions.text import is_not_blank
from plinth.operators.encoding import TargetEncodings
from plinth.operators.features import valid_rating
from plinth.operators.quantiles import approx_quantile, exact_quantiles, medians
from plinth.session import run_concurrently
from plinth.sources.rules import AmenityRule
from plinth.sources.scratch import create_small_table

HISTOGRAM_BINS = 60
SAMPLE_ROWS = 2_000
PRICE_MEASURES = ("price", TARGET)
CATEGORICAL_COLUMNS = ("city", "property_type", "city_tier", "bhk")

# Distinct counts use HyperLogLog sketches with 2^14 buckets, which have a standard error of 0.8%.
_SKETCH_BITS = 14

TIER_COUNTS = {
    f"tier_{i}": f"count_if(city_tier = {lit(tier)})" for i, tier in enumerate(TIERS, 1)
}


def crawl_summary(listings: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Summarize a crawl's record counts per city and in total. Cities with no listings are marked as failed."""
    counts = {
        "records": "count(*)",
        **{
            f"{property_type}s": f"count_if(property_type = {lit(property_type)})"
            for property_type in PROPERTY_TYPES
        },
        "other_types": f"count_if({is_in('property_type', PROPERTY_TYPES)} IS NOT TRUE)",
        "amenity_filled": "count_if(amenities != '')",
        "nearby_filled": "count_if(nearbylocations != '')",
        "lat_filled": "count_if(lat != 0)",
    }
    expected_cities = create_small_table(
        listings.sparkSession, [[city] for city in cities], "city string"
    )
    per_city = expected_cities.join(
        aggregate_by(listings, ["city"], **counts), "city", "left"
    )
    summary_df = aggregate_by(
        _with_rollup_rows(per_city),
        ["city"],
        status="if(bool_or(records IS NULL), 'failed', 'success')",
        **{name: f"coalesce(sum({name}), 0)" for name in counts},
    )
    return _label_total_rows(summary_df)


def profile(listings: DataFrame) -> DataFrame:
    """Compute price and area statistics and fill rates, per city and in total."""
    share_aggs = {
        "amenity_share": f"count_if({is_not_blank('amenities')})",
        "nearby_share": f"count_if({is_not_blank('nearbylocations')})",
        "coords_share": "count_if(lat != 0)",
        "rera_share": "sum(double(coalesce(rera_approved, 0)))",
    }
    min_max_specs = {
        f"{name}_{agg}": (agg, name)
        for name in ("price", "area")
        for agg in ("min", "max")
    }
    per_city = aggregate_by(
        listings,
        ["city"],
        n="count(*)",
        **share_aggs,
        **{key: f"{agg}({name})" for key, (agg, name) in min_max_specs.items()},
    )
    stats_df = aggregate_by(
        _with_rollup_rows(per_city),
        ["city"],
        n_rows="sum(n)",
        n_cities="count(*)",
        **{key: f"{agg}({key})" for key, (agg, _) in min_max_specs.items()},
        **{key: f"sum({key}) / sum(n)" for key in share_aggs},
    )
    quantile_specs = {f"{name}_median": (name, 0.5) for name in ("price", "area")}
    medians_df = exact_quantiles(
        _with_rollup_rows(listings), ["city"], quantile_specs
    ).withColumnRenamed("city", "of_city")
    stat_columns = [
        f"{name}_{stat}"
        for name in ("price", "area")
        for stat in ("min", "median", "max")
    ]
    joined_df = stats_df.join(medians_df, F.expr("city <=> of_city"), "left")
    return project(
        _label_total_rows(joined_df),
        "city",
        "n_rows",
        "n_cities",
        *stat_columns,
        *share_aggs,
    )


def sketch_profile(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute row counts and approximate distinct counts and medians, in one pass that shuffles only sketches."""

    def approx_count_distinct(column: str) -> Sql:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_BITS}))"

    return aggregate_by(
        listings,
        keys,
        n_rows="count(*)",
        n_ids=approx_count_distinct("property_id"),
        n_localities=approx_count_distinct("locality"),
        price_median=approx_quantile("price", "0.5"),
        area_median=approx_quantile("area", "0.5"),
    )


def count_categories(
    listings: DataFrame, dimensions: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count the occurrences of each non-null value in each dimension."""
    rows = (
        {"dimension": lit(name), "category": f"string({ident(name)})"}
        for name in dimensions
    )
    return aggregate_by(
        explode_rows(listings, [], rows).filter("category IS NOT NULL"),
        ["dimension", "category"],
        n="count(*)",
    )


def crosstabs(tiered_df: DataFrame) -> DataFrame:
    """Count each city's listings by price tier and by number of bedrooms (1 to 5)."""
    return aggregate_by(
        tiered_df,
        ["city"],
        **TIER_COUNTS,
        **{f"bhk_{n}": f"count_if(bhk = {n})" for n in range(1, 6)},
    )


def median_prices(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of `listings`, median price and median price per square foot for each group."""
    quantile_specs = {
        "median_price": ("price", 0.5),
        "median_price_per_sqft": (finite(rupees_per_sqft()), 0.5),
    }
    return exact_quantiles(listings, keys, quantile_specs).withColumnRenamed(
        "n_values", "listings"
    )


def city_price_index(encodings: TargetEncodings) -> DataFrame:
    """Convert each city's target encoding back to crore, giving a typical price that is robust to small samples."""
    return project(
        encodings.table.filter("feature = 'city'"),
        city="category",
        price_index="expm1(encoded)",
    )


def rank_cities(listings: DataFrame, amenity_rules: Sequence[AmenityRule]) -> DataFrame:
    """Rank cities in ascending order of median price, price index, amenities and rating. Requires the target column."""
    rating = valid_rating(listings)
    prices_df, encodings, global_medians = run_concurrently(
        listings.sparkSession,
        lambda: exact_quantiles(listings, ["city"], {"median_price": ("price", 0.5)}),
        lambda: TargetEncodings.fit(
            derive_columns(listings, locality_key="string(NULL)")
        ),
        lambda: medians(listings, rating=rating),
    )
    means_df = aggregate_by(
        derive_columns(listings, **homes.amenities(amenity_rules)),
        ["city"],
        listings="count(*)",
        mean_amenity_score="avg(amenity_score)",
        mean_rating=f"avg(coalesce({rating}, {lit(global_medians['rating'])}))",
    )
    measures = {
        "price_rank": "median_price",
        "index_rank": "price_index",
        "amenity_rank": "mean_amenity_score",
        "rating_rank": "mean_rating",
    }
    return project(
        means_df.join(prices_df, "city").join(city_price_index(encodings), "city"),
        "city",
        "listings",
        *measures.values(),
        **{
            rank: f"row_number() OVER (ORDER BY bround({name}, 9) NULLS LAST, city)"
            for rank, name in measures.items()
        },
    )


def histograms(
    listings: DataFrame,
    measures: Sequence[str] = PRICE_MEASURES,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram of each measure, including empty bins. The last bin includes the maximum."""
    ranges = aggregate_by(
        listings, [], **{name: f"struct(min({name}), max({name}))" for name in measures}
    ).first()
    starts, widths, edges = {}, {}, []
    for name, (low, high) in zip(measures, ranges):
        if low is None:
            starts[name] = widths[name] = 0.0
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        starts[name], widths[name] = low, width = float(low), (high - low) / bins
        edges += [
            (name, i, low + i * width, low + (i + 1) * width) for i in range(bins)
        ]

    values_df = explode_rows(
        listings,
        [],
        ({"measure": lit(name), "value": f"double({name})"} for name in measures),
    )
    # The epsilon moves a value into the upper bin when floating-point error leaves it just below an edge.
    bin_position = f"try_divide(value - {translate('measure', starts)}, {translate('measure', widths)}) + 1e-9"
    binned_df = derive_columns(
        values_df.filter("value IS NOT NULL"),
        bin=f"int(least(floor({bin_position}), {bins - 1}))",
    )
    all_bins = create_small_table(
        listings.sparkSession,
        edges,
        "measure string, bin int, bin_low double, bin_high double",
    )
    counts_df = all_bins.join(
        aggregate_by(binned_df, ["measure", "bin"], n="count(*)"),
        ["measure", "bin"],
        "left",
    )
    return derive_columns(counts_df, n="coalesce(n, 0)")


def sample_skewness(column: str) -> Sql:
    """Return an aggregate for bias-corrected sample skewness: null for fewer than three values, 0 if all are equal."""
    n = f"double(count({column}))"
    return case_when(
        [(f"{n} < 3", "NULL"), (f"min({column}) = max({column})", "0D")],
        f"skewness({column}) * sqrt({n} * ({n} - 1)) / ({n} - 2)",
    )


def skewness(
    listings: DataFrame, measures: Sequence[str] = PRICE_MEASURES
) -> DataFrame:
    stats_df = aggregate_by(
        listings,
        [],
        **{
            name: f"struct(count({name}) AS n, {sample_skewness(name)} AS value)"
            for name in measures
        },
    )
    rows = (
        {"measure": lit(name), "n": f"{name}.n", "skewness": f"{name}.value"}
        for name in measures
    )
    return explode_rows(stats_df, [], rows)


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Report the columns that contain null, NaN or infinity, ranked by descending missing count."""
    missing_counts = {
        f"missing_{i}": f"count_if({finite(ident(name)) if dtype == 'double' else ident(name)} IS NULL)"
        for i, (name, dtype) in enumerate(df.dtypes)
    }
    rows = (
        {"column_name": lit(name), "nulls": count_column}
        for name, count_column in zip(df.columns, missing_counts)
    )
    per_column = explode_rows(
        aggregate_by(df, [], n_rows="count(*)", **missing_counts), ["n_rows"], rows
    )
    return project(
        per_column.filter("nulls > 0"),
        "column_name",
        "nulls",
        null_pct="100 * nulls / n_rows",
        rank="row_number() OVER (ORDER BY nulls DESC, column_name)",
    )


def uniform_sample(
    df: DataFrame, size: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Sample the `size` rows with the lowest seeded hash of `row_id`, or all rows if the table is smaller.

    Only the low end of the hash range is sorted. It is expected to contain 2 * size + 500 rows; the
    probability that it contains fewer than `size` is below 1e-100.
    """
    fraction = (2 * size + 500) / max(df.count(), 1)
    row_hash = f"xxhash64({seed}L, row_id)"
    candidates_df = (
        df
        if fraction >= 1
        else df.filter(f"{row_hash} < {int(fraction * 2**64) - 2**63}L")
    )
    return candidates_df.orderBy(F.expr(row_hash), "row_id").limit(size)


def _with_rollup_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its city, and once with a null city for the grand total."""
    return (
        derive_columns(df, scope="explode(array(city, NULL))")
        .drop("city")
        .withColumnRenamed("scope", "city")
    )


def _label_total_rows(df: DataFrame) -> DataFrame:
    return derive_columns(df, city=f"coalesce(city, {lit(TOTAL_LABEL)})")
