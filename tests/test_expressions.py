"""Tests for the SQL helpers and the price, area and floor parsers. The malformed inputs are synthetic."""

import datetime

import pytest

from plinth.functions import measures, times
from plinth.functions.numbers import plain_number
from plinth.functions.sql import (
    derive_columns,
    ident,
    lit,
    concat_matching_names,
    project,
)
from plinth.functions.text import is_not_blank, strip
from tests.support import INF, create_df, collect_rows


def read(spark, texts, exprs: dict, *columns: str) -> dict:
    """Evaluate `exprs` with each input in the `text` column and map each input to its values for `columns`."""
    return dict(
        zip(
            texts,
            collect_rows(
                derive_columns(
                    create_df(spark, "n int, text string", enumerate(texts)), **exprs
                ),
                *columns,
            ),
        )
    )


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "'); DROP TABLE x; --",
        "₹\n",
        0.1,
        1e-300,
        -INF,
        True,
        None,
    ]
    values += [2**40, datetime.date(2025, 2, 28)]
    assert list(spark.sql(f"SELECT {', '.join(map(lit, values))}").first()) == values


def test_column_names_with_special_characters_are_quoted(spark):
    name = "a.b `c`"
    assert (
        project(spark.range(1).toDF(name), twice=f"{ident(name)} + 2").first().twice
        == 2
    )


def test_derive_columns_chains_expressions_and_drops_temporary_columns(spark):
    result = derive_columns(
        create_df(spark, "x int", [(3,)]),
        square_="x * x",
        more="square_ + 1",
        x="x + more",
    )
    assert result.first().asDict() == {"x": 13, "more": 10}


def test_matching_names_are_concatenated_in_sorted_order(spark):
    assert (
        spark.sql(
            f"SELECT {concat_matching_names({'c': 'true', 'b': 'NULL', 'a': 'true'})}"
        ).first()[0]
        == "a,c"
    )


def test_whitespace_includes_tabs_and_non_breaking_spaces(spark):
    expected = {
        "\t a b\u00a0\u3000": ("a b", True),
        "\u2003\n": ("", False),
        "\u200b": ("\u200b", True),
    }
    assert (
        read(
            spark,
            expected,
            {"bare": strip("text"), "filled": is_not_blank("text")},
            "bare",
            "filled",
        )
        == expected
    )


def test_plain_number_requires_full_match_of_finite_decimal(spark):
    expected = {"2.0": 2.0, " -3\u00a0": -3.0, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0}
    expected |= dict.fromkeys(
        ["", "nan", "Infinity", "1,200", "1d", "3 BHK", "1e999", "0x10", "٣", None]
    )
    assert read(spark, expected, {"number": plain_number("text")}, "number") == expected


COMMON_PRICES = {
    "₹ 1.25 Cr": 1.25,
    "Rs. 1.25 Cr": 1.25,
    "₹ 85 L": 0.85,
    "1.5 Crore": 1.5,
    "75 Lakh": 0.75,
    "45,00,000": 0.45,
    "120 Cr": 120.0,
    "50 thousand": 50.0,
    "0": 0.0,
    **dict.fromkeys(
        ["1200 Cr", "Price on Request", "Call Now", "Contact 98", "", None, "9" * 400]
    ),
}


@pytest.mark.parametrize(
    ("style", "own"),
    [
        (
            measures.PORTAL_PRICE_FORMAT,
            {"50k": 50.0, "85 L onwards": 85.0, "12.25 Lac": 0.122, "12.35 Lac": 0.124},
        ),
        (
            measures.EXPORT_PRICE_FORMAT,
            {"50k": 0.005, "85 L onwards": 0.85, "1.00005": 1.0, "1.00015": 1.0002},
        ),
    ],
    ids=["portal", "export"],
)
def test_prices_are_parsed_to_crore(spark, style, own):
    expected = COMMON_PRICES | own
    assert (
        read(spark, expected, measures.build_price_exprs("text", style), "price")
        == expected
    )


COMMON_AREAS = {
    "1800 sq.ft.": 1800.0,
    "1,200 - 1,500 sqft": 1350.0,
    "900 to 1000": 950.0,
    "1 Bigha": 27225.0,
    "500 sq-yrd": 4500.0,
    "10 marla": 2722.5,
    **dict.fromkeys(["0", "large", "", None]),
}


@pytest.mark.parametrize(
    ("style", "own"),
    [
        (
            measures.PORTAL_AREA_FORMAT,
            {
                "167.22 sq.mt.": 1799.9,
                "100 sq m": 100.0,
                "100–200": 100.0,
                "1 biswa": 1361.2,
            },
        ),
        (
            measures.EXPORT_AREA_FORMAT,
            {
                "167.22 sq.mt.": 1799.94,
                "100 sq m": 1076.39,
                "100–200": 150.0,
                "2.675": 2.68,
            },
        ),
    ],
    ids=["portal", "export"],
)
def test_areas_are_parsed_to_square_feet(spark, style, own):
    expected = COMMON_AREAS | own
    assert (
        read(spark, expected, measures.build_area_exprs("text", style), "area")
        == expected
    )


COMMON_FLOORS = {
    "5 out of 12": (5, 12),
    "5\u00a0out\u00a0of 12": (5, 12),
    "Ground out of 8": (0, 8),
    "3/10": (3, 10),
    "12 of 12": (12, 13),
    **dict.fromkeys(["Ground", " G ", "ground floor"], (0, 1)),
    **dict.fromkeys(["", None, "top", "99999999999"], (0, 5)),
}


@pytest.mark.parametrize(
    ("style", "own"),
    [
        (measures.PORTAL_FLOOR_FORMAT, {"8+": (8, 10), "1": (1, 3)}),
        (measures.EXPORT_FLOOR_FORMAT, {"8+": (8, 12), "1": (1, 5)}),
    ],
    ids=["portal", "export"],
)
def test_floors_are_parsed_to_position_and_total(spark, style, own):
    expected = COMMON_FLOORS | own
    assert (
        read(
            spark,
            expected,
            measures.build_floor_exprs("text", style),
            "floor_pos",
            "total_floors",
        )
        == expected
    )


def test_parses_value_at_end_of_very_long_string(spark):
    text = "x " * 200_000 + "12 marla"
    assert read(
        spark,
        [text],
        measures.build_area_exprs("text", measures.EXPORT_AREA_FORMAT),
        "area",
    ) == {text: 3267.0}


def test_is_iso_timestamp_accepts_only_valid_dates_and_times(spark):
    valid = ["2024-02-29", "2025-03-04 23:59:59", "2025-03-04T10:00:00.123456789"]
    invalid = [
        "2025-02-29",
        "2025-03-04T24:00:00",
        "2025-03-04T10:00",
        "2025-03-04T10:00:00Z",
        "2025-03-04\n",
        "today",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        read(spark, expected, {"real": times.is_iso_timestamp("text")}, "real")
        == expected
    )


def test_utc_helpers_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    timestamp = "TIMESTAMP'2025-03-24 23:45:06Z'"
    utc_date, formatted, is_truncated_to_hour = session.sql(
        f"SELECT {times.to_utc_date(timestamp)}, {times.format_utc_timestamp(timestamp)},"
        f" {times.truncate_to_utc_hour(timestamp)} = TIMESTAMP'2025-03-24 23:00:00Z'"
    ).first()
    assert (utc_date, formatted, is_truncated_to_hour) == (
        datetime.date(2025, 3, 24),
        "2025-03-24T23:45:06.000000",
        True,
    )
