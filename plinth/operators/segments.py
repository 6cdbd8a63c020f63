"""Price tiers per city and IQR outlier fences per market segment.

Fences are computed per city, property type and tier, so that a luxury flat is not flagged just because
most flats cost less. Fitting and applying are separate: the fitted cut points and fences are small
tables that can be stored and applied to a stream. Applying them does not shuffle the listings.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from plinth.domain import AREA_RANGES, BUDGET, LUXURY, MIDDLE
from plinth.functions.numbers import is_positive
from plinth.functions.sql import (
    case_when,
    derive_columns,
    lit,
    project,
    aggregate_by,
    translate,
)
from plinth.operators.quantiles import QuantileMethod, exact_quantiles

SEGMENT_COLUMNS = ["city", "property_type", "city_tier"]
FENCE_COLUMNS = ["price_low", "price_high", "area_low", "area_high"]

TIER_QUANTILES = (0.33, 0.67)
IQR_MULTIPLIER = 1.5

# Quartiles of smaller segments are too unreliable for outlier removal.
MIN_SEGMENT_ROWS = 10

# Minimum values for the lower fences. Known property types use their own minimum area.
MIN_PRICE_FENCE = 0.01
MIN_AREA_FENCE = 200

# Prevents floating-point rounding from flagging a value that lies exactly on a fence.
FENCE_TOLERANCE = 1e-9

INSIDE = "inside"
OUTLIER = "outlier"
UNFENCED = "unfenced"


def filter_positive_price_and_area(listings: DataFrame) -> DataFrame:
    return listings.filter(f"{is_positive('price')} AND {is_positive('area')}")


def fit_tier_cuts(
    listings: DataFrame, quantiles: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Compute the price tertile cut points `cut_low` and `cut_high` for each city."""
    low, high = TIER_QUANTILES
    cuts = quantiles(
        listings, ["city"], {"cut_low": ("price", low), "cut_high": ("price", high)}
    )
    return cuts.drop("n_values")


def assign_tiers(listings: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the cut points and `city_tier`. Listings without a price or cut points default to the middle tier."""
    tier = case_when(
        [("price <= cut_low", lit(BUDGET)), ("price > cut_high", lit(LUXURY))],
        lit(MIDDLE),
    )
    return derive_columns(listings.join(cuts, "city", "left"), city_tier=tier)


def with_price_tiers(
    listings: DataFrame, quantiles: QuantileMethod = exact_quantiles
) -> DataFrame:
    return assign_tiers(listings, fit_tier_cuts(listings, quantiles))


@dataclass(frozen=True)
class OutlierFilter:
    """Fitted tier cut points per city, and quartiles and fences per segment."""

    cuts: DataFrame
    fences: DataFrame

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        multiplier: float = IQR_MULTIPLIER,
        quantiles: QuantileMethod = exact_quantiles,
    ) -> Self:
        """Fit the cut points and fences. Every listing must have a price and an area."""
        cuts = fit_tier_cuts(listings, quantiles)
        tiered_listings = assign_tiers(listings, cuts).filter(
            "property_type IS NOT NULL"
        )
        quartile_specs = {
            f"{name}_q{k}": (name, k / 4) for name in ("price", "area") for k in (1, 3)
        }
        quartiles = quantiles(
            tiered_listings, SEGMENT_COLUMNS, quartile_specs
        ).withColumnRenamed("n_values", "n_rows")

        min_area_by_type = {
            property_type: low for property_type, (low, _) in AREA_RANGES.items()
        }
        min_fences = {
            "price": lit(MIN_PRICE_FENCE),
            "area": translate("property_type", min_area_by_type, MIN_AREA_FENCE),
        }
        fences = {}
        for name, min_fence in min_fences.items():
            iqr_margin = f"{lit(float(multiplier))} * ({name}_q3 - {name}_q1)"
            fences[f"{name}_low"] = f"greatest({name}_q1 - {iqr_margin}, {min_fence})"
            fences[f"{name}_high"] = f"{name}_q3 + {iqr_margin}"
        return cls(
            cuts,
            derive_columns(quartiles.filter(f"n_rows >= {MIN_SEGMENT_ROWS}"), **fences),
        )

    def apply(self, listings: DataFrame) -> DataFrame:
        """Add `city_tier` and a `verdict`: inside, outlier, or unfenced for a segment without fences."""
        return project(self._judge(listings), *listings.columns, "city_tier", "verdict")

    def audit(self, listings: DataFrame) -> DataFrame:
        """Summarize each fenced segment: cut points, quartiles, fences, and counts of rows kept and removed."""
        fenced = self._judge(listings).filter(f"verdict != {lit(UNFENCED)}")
        return aggregate_by(
            fenced,
            [*self.fences.columns, "cut_low", "cut_high"],
            kept=f"count_if(verdict = {lit(INSIDE)})",
            removed=f"count_if(verdict = {lit(OUTLIER)})",
        )

    def _judge(self, listings: DataFrame) -> DataFrame:
        tolerance = lit(FENCE_TOLERANCE)
        is_inlier = " AND ".join(
            f"{name} >= {name}_low - {tolerance} AND {name} <= {name}_high + {tolerance}"
            for name in ("price", "area")
        )
        verdict = case_when(
            [("price_low IS NULL", lit(UNFENCED)), (is_inlier, lit(INSIDE))],
            lit(OUTLIER),
        )
        return derive_columns(
            assign_tiers(listings, self.cuts).join(
                self.fences, SEGMENT_COLUMNS, "left"
            ),
            verdict=verdict,
        )
