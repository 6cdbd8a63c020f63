"""Numeric expressions that return null instead of raising on malformed values."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from plinth.domain import RUPEES_PER_CRORE
from plinth.functions.sql import Sql, ident, lit
from plinth.functions.text import WHITESPACE_PATTERN, extract

# Regexes for an unsigned number with optional decimals, and for a string that is exactly one number.
UNSIGNED_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_NUMERIC_STRING_PATTERN = rf"\A{WHITESPACE_PATTERN}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){WHITESPACE_PATTERN}*+\z"

_INFINITY = lit(float("inf"))


def is_finite(number: Sql) -> Sql:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null input."""
    return f"(abs({number}) < {_INFINITY})"


def finite(number: Sql) -> Sql:
    return f"if({is_finite(number)}, {number}, NULL)"


def is_positive(number: Sql) -> Sql:
    """Check that a number is positive and finite, using two comparisons that allow Parquet predicate pushdown."""
    return f"({number} > 0 AND {number} < {_INFINITY})"


def within(number: Sql, low: float, high: float) -> Sql:
    return f"({number} >= {lit(low)} AND {number} <= {lit(high)})"


def clip(number: Sql, low: float, high: float) -> Sql:
    """Clamp a number to [low, high]. Null becomes `low`."""
    return f"least(greatest({number}, {lit(low)}), {lit(high)})"


def to_int(value: Sql) -> Sql:
    """Cast to int, truncating toward zero. Return null on overflow or invalid input."""
    return f"try_cast({value} AS INT)"


def to_double(text: Sql) -> Sql:
    return finite(f"try_cast({text} AS DOUBLE)")


def plain_number(text: Sql) -> Sql:
    """Parse a string that is exactly one decimal number: '2.0' is valid, while '1,200' and '1d' yield null."""
    return to_double(extract(text, _NUMERIC_STRING_PATTERN, 1))


def extract_first_number(text: Sql) -> Sql:
    return to_double(extract(text, UNSIGNED_NUMBER_PATTERN))


def extract_first_integer(text: Sql) -> Sql:
    return to_int(extract(text, "[0-9]+"))


def is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def column_as_number(df: DataFrame, column: str) -> Sql:
    """Read a column as a finite number, whether its schema type is numeric or string."""
    if is_string_column(df, column):
        return plain_number(ident(column))
    if isinstance(df.schema[column].dataType, IntegralType):
        return ident(column)
    return finite(f"double({ident(column)})")


def rupees_per_sqft(price: Sql = "price", area: Sql = "area") -> Sql:
    return f"try_divide({price} * {lit(RUPEES_PER_CRORE)}, {area})"
