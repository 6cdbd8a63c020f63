"""Tests for calibrated price bands, home loan costs, and the valuation of new listings."""

import datetime
import math
from dataclasses import replace

import numpy as np
import pytest
from plinth.errors import MissingDataError
from plinth.models.validation import Splitting
from plinth.plans.valuation import train_valuation, value_listings
from plinth.plans.workspace import Workspace
from plinth.queries.upstream import prepare_cleaned_workspace
from plinth.settings import QUICK_TRAINING, Settings
from tests.support import DAY, listing, collect_rows, write_inputs

SCORED_SCHEMA = "city string, fold int, log_price double, prediction double"
HOME_SCHEMA = "city string, city_tier string, price double"
SETTINGS = Settings(training=replace(QUICK_TRAINING, splitting=Splitting(folds=2)))


def make_row_with_error(error: float, city: str | None, fold: int = 0) -> tuple:
    """Build a scored row with a predicted price of one crore and an actual price of 1 + `error` crore."""
    return city, fold, math.log(2 + error), math.log(2)


def test_valuation_requires_earlier_snapshots_and_uses_their_encodings_and_medians(
    spark, data, tmp_path
):
    overrides = {
        "snapshot_date": DAY + datetime.timedelta(7),
        "price": 3.0,
        "locality": "Unheard Of",
    }
    latest_rows = [
        listing(n, rating=None if n % 2 else 1.0, **overrides) for n in range(4)
    ]
    with pytest.raises(MissingDataError):
        train_valuation(
            Workspace.scratch(
                spark, write_inputs(tmp_path / "new", data, raw_listings=latest_rows)
            ),
            SETTINGS,
        )

    input_dir = write_inputs(
        tmp_path / "both",
        data,
        raw_listings=[*latest_rows, *map(listing, range(10, 20))],
    )
    workspace = prepare_cleaned_workspace(spark, input_dir)
    valuations_df = value_listings(
        workspace.cleaned.read(), workspace.inputs, train_valuation(workspace, SETTINGS)
    )
    prior = pytest.approx(math.log1p(1.5))
    expected = [
        (prior, rating, pytest.approx(1.5, rel=0.1), "above") for rating in (1, 4, 1, 4)
    ]
    assert (
        collect_rows(
            valuations_df, "locality_encoded", "avg_rating", "estimate_cr", "verdict"
        )
        == expected
    )
