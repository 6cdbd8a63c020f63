"""Tests for asking price revisions and the repeat-listing price index, using synthetic data."""

import datetime

import numpy as np
import pytest
from plinth.queries import profiling
from tests.support import DAY, listing


def day(offset: int) -> datetime.date:
    return DAY + datetime.timedelta(int(offset))


def make_price_observations(*rows: tuple) -> list[dict]:
    """Build listing records from (property ID, day offset, price) tuples."""
    return [
        listing(n, property_id=key, snapshot_date=day(offset), price=price)
        for n, (key, offset, price) in enumerate(rows)
    ]


def test_price_index_is_robust_to_unit_errors_in_sample_data(spark, data):
    index_pdf = profiling.repeat_listing_index(spark, str(data / "sf0.01")).toPandas()
    assert index_pdf.city.nunique() > 5 and index_pdf.price_index.between(50, 200).all()
    assert (
        index_pdf.price_index[index_pdf.snapshot_date == index_pdf.base_date] == 100
    ).all()
