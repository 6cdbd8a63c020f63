"""Listing cleaning: parse numeric columns, reject invalid rows, drop outliers and normalize other columns.

Order matters. Business rules run before any statistics are computed, so that a price entered in the
wrong unit cannot skew its city's price tiers and IQR bounds.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame

from plinth.domain import AREA_RANGES, MIN_RUPEE_AMOUNT, RUPEES_PER_CRORE, TARGET
from plinth.functions import measures
from plinth.functions.numbers import (
    clip,
    extract_first_integer,
    is_string_column,
    column_as_number,
    rupees_per_sqft,
    to_int,
    within,
)
from plinth.functions.sql import (
    Sql,
    case_when,
    derive_columns,
    filter_without_pushdown,
    ident,
    lit,
    is_in,
    aggregate_by,
)
from plinth.functions.text import replace_nbsp, strip
from plinth.operators.columns import standardize
from plinth.operators.quantiles import QuantileMethod, exact_quantiles
from plinth.operators.segments import IQR_MULTIPLIER, OUTLIER, OutlierFilter
from plinth.sources.rules import CityRules

TEXT_COLUMNS = (
    "floor",
    "age",
    "furnish",
    "sector",
    "amenities",
    "nearbylocations",
    "facing",
    "locality",
)

# Count column -> (default, min, max). Values outside the range are clipped.
COUNT_LIMITS = {
    "bhk": (2, 0, 10),
    "balcony": (0, 0, 5),
    "parking": (0, 0, 5),
    "floor_pos": (0, 0, 60),
    "total_floors": (measures.DEFAULT_TOTAL_FLOORS, 1, 60),
    "rera_approved": (0, 0, 1),
}
MAX_BATHROOMS = 8

# Bounding box of India, in degrees.
COUNTRY_BBOX = {"lat": (8, 37), "lng": (68, 97)}

# Reject reason -> audit column, in pipeline order.
AUDIT_COLUMNS = {
    "unparseable": "unparseable",
    "bhk": "bad_bhk",
    "area": "bad_area",
    "unit_price": "bad_unit_price",
    OUTLIER: "outliers",
}

HAS_PRICE_AND_AREA = "coalesce(price > 0 AND area > 0, false)"
UNIT_PRICE = rupees_per_sqft(area="greatest(area, 1D)")


def parse_columns(listings: DataFrame) -> DataFrame:
    """Parse `price`, `area`, `bhk`, `floor_pos` and `total_floors` from string or numeric columns.

    Expects standardized column names. Unparseable values become null or a default; no rows are dropped.
    """
    if is_string_column(listings, "price"):
        price_exprs = measures.build_price_exprs("price", measures.EXPORT_PRICE_FORMAT)
    else:
        price_in_crore = f"if(amount_ >= {MIN_RUPEE_AMOUNT}, amount_ / {lit(RUPEES_PER_CRORE)}, amount_)"
        price_exprs = {
            "amount_": column_as_number(listings, "price"),
            "crore_": price_in_crore,
            "price": _round_half_even("crore_", measures.EXPORT_PRICE_FORMAT.decimals),
        }
    if is_string_column(listings, "area"):
        area_exprs = measures.build_area_exprs("area", measures.EXPORT_AREA_FORMAT)
    else:
        area_exprs = {
            "sqft_": f"double({column_as_number(listings, 'area')})",
            "area": _round_half_even("sqft_", measures.EXPORT_AREA_FORMAT.decimals),
        }
    # The absolute value of INT_MIN overflows an int, so use INT_MIN + 1 instead.
    abs_bhk = f"abs(double(if(bhk = {-(2**31)}, bhk + 1, bhk)))"
    bedrooms = (
        extract_first_integer("bhk")
        if is_string_column(listings, "bhk")
        else to_int(abs_bhk)
    )
    total_floors = to_int(column_as_number(listings, "total_floors"))
    return derive_columns(
        listings,
        **price_exprs,
        **area_exprs,
        **measures.build_floor_exprs(
            "string(floor)", measures.EXPORT_FLOOR_FORMAT, total_floors
        ),
        bhk=f"if(property_type = 'plot', 0, coalesce({bedrooms}, {COUNT_LIMITS['bhk'][0]}))",
    )


def pool(*dfs: DataFrame) -> DataFrame:
    """Parse listing DataFrames with different schemas and union them by column name.

    A column that is a string in any input is cast to string in all of them.
    """
    parsed_dfs = [parse_columns(standardize(df)) for df in dfs]
    string_columns = {
        name for df in parsed_dfs for name, dtype in df.dtypes if dtype == "string"
    }

    def align_types(df: DataFrame) -> DataFrame:
        casts = {
            name: f"string({ident(name)})"
            for name, dtype in df.dtypes
            if name in string_columns and dtype != "string"
        }
        return derive_columns(df, **casts) if casts else df

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, parsed_dfs),
    )


def first_violated_rule(rules: CityRules) -> Sql:
    """Build an expression for the first business rule a listing violates: 'bhk', 'area', 'unit_price' or null.

    Rules are skipped for property types and cities with no configured bounds. Plots are exempt from
    the unit price rule because land is priced very differently from buildings.
    """
    invalid_area = case_when(
        (f"property_type = {lit(property_type)}", f"NOT {within('area', *bounds)}")
        for property_type, bounds in AREA_RANGES.items()
    )
    is_building = is_in(
        "property_type",
        [property_type for property_type in AREA_RANGES if property_type != "plot"],
    )
    invalid_unit_price = f"{UNIT_PRICE} < {rules.setting('clean_min_rate')} OR {UNIT_PRICE} > {rules.setting('max_rate')}"
    return case_when(
        [
            (f"bhk IS NULL OR NOT {within('bhk', *COUNT_LIMITS['bhk'][1:])}", "'bhk'"),
            (invalid_area, "'area'"),
            (f"{is_building} AND ({invalid_unit_price})", "'unit_price'"),
        ]
    )


def coerce_types(listings: DataFrame) -> DataFrame:
    """Normalize text, fill and clip counts, and set out-of-range coordinates to zero. Idempotent."""

    def fill_and_clip(name: str, default: object, low: int, high: int) -> Sql:
        return f"int({clip(f'coalesce({column_as_number(listings, name)}, {default})', low, high)})"

    columns = {}
    for name in TEXT_COLUMNS:
        text = f"string({name if name in listings.columns else 'NULL'})"
        columns[name] = f"nullif({strip(replace_nbsp(text))}, 'nan')"
    columns |= {
        name: fill_and_clip(name, *limits) for name, limits in COUNT_LIMITS.items()
    }
    columns["bhk"] = f"if(property_type = 'plot', 0, {columns['bhk']})"
    columns["bathroom"] = fill_and_clip("bathroom", columns["bhk"], 0, MAX_BATHROOMS)
    columns["is_near_coaching"] = (
        f"coalesce({to_int(column_as_number(listings, 'is_near_coaching'))}, 0)"
    )
    for name, bounds in COUNTRY_BBOX.items():
        degrees = column_as_number(listings, name)
        columns[name] = f"if({within(degrees, *bounds)}, double({degrees}), 0D)"
    return derive_columns(listings, **columns)


@dataclass(frozen=True)
class FittedCleaner:
    """A cleaner fitted to a set of listings. Provides the valid rows and an audit of the rejected ones."""

    judged: DataFrame
    """All parsed rows, with the `reject_reason` assigned by the business rules."""
    screen: OutlierFilter

    @classmethod
    def fit(
        cls,
        parsed_df: DataFrame,
        rules: CityRules,
        multiplier: float = IQR_MULTIPLIER,
        quantiles: QuantileMethod = exact_quantiles,
    ) -> Self:
        """Fit on the output of `pool`. Reads only the five columns used by the rules."""
        validated_df = derive_columns(
            parsed_df,
            reject_reason=f"if({HAS_PRICE_AND_AREA}, {first_violated_rule(rules)}, 'unparseable')",
        )
        return cls(
            validated_df,
            OutlierFilter.fit(_filter_accepted(validated_df), multiplier, quantiles),
        )

    def survivors(self) -> DataFrame:
        """Return the rows that pass the business rules and the outlier filter, with their `city_tier`."""
        flagged_df = self.screen.apply(_filter_accepted(self.judged))
        return flagged_df.filter(f"verdict != {lit(OUTLIER)}").drop(
            "verdict", "reject_reason"
        )

    def cleaned(self) -> DataFrame:
        """Return the valid rows with normalized columns and the training target."""
        return derive_columns(
            coerce_types(self.survivors()), **{TARGET: "log1p(price)"}
        )

    def audit(self) -> DataFrame:
        """Return per-city counts of rows `loaded`, dropped at each stage, and `kept`."""
        outcomes_df = derive_columns(
            self.screen.apply(self.judged),
            fate=f"coalesce(reject_reason, if(verdict = {lit(OUTLIER)}, verdict, 'kept'))",
        )
        counts = {
            column: f"count_if(fate = {lit(reason)})"
            for reason, column in AUDIT_COLUMNS.items()
        }
        return aggregate_by(
            outcomes_df,
            ["city"],
            loaded="count(*)",
            **counts,
            kept="count_if(fate = 'kept')",
        )


def _filter_accepted(validated_df: DataFrame) -> DataFrame:
    return filter_without_pushdown(validated_df, "reject_reason IS NULL")


def _round_half_even(number: Sql, decimals: int) -> Sql:
    """Round half to even. Most values are already rounded and skip the slow decimal-based `bround`."""
    scale = lit(10.0**decimals)
    return f"if(rint({number} * {scale}) / {scale} = {number}, {number}, bround({number}, {decimals}))"
