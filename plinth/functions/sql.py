"""Helpers for building Spark SQL expressions and applying them to DataFrames.

Expressions are SQL strings rather than `Column` trees. Each `Column` operation makes a dozen calls into
the JVM, which adds seconds to a projection of several hundred terms; a string is parsed in one call
and produces the same plan. Always escape values with `lit` and externally supplied identifiers with
`ident`.
"""

import datetime
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

type Sql = str

# Spark applies ${...} variable substitution before parsing, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def lit(value: object) -> Sql:
    """Render a Python value as a SQL literal. Floats become doubles, never decimals."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
            )
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime.date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"cannot write {type(value).__name__} as a SQL literal")


def ident(name: str) -> Sql:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[Sql]) -> Sql:
    return f"array({', '.join(items)})"


def struct(**fields: Sql) -> Sql:
    return f"named_struct({', '.join(f'{lit(name)}, {value}' for name, value in fields.items())})"


def any_of(conditions: Iterable[Sql]) -> Sql:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def is_in(value: Sql, options: Iterable[object]) -> Sql:
    literals = ", ".join(map(lit, options))
    return f"({value} IN ({literals}))" if literals else "false"


def case_when(branches: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def translate(
    value: Sql, mapping: Mapping[object, object], default: object = None
) -> Sql:
    """Look up `value` in a small literal map, evaluating it only once."""
    entries = ", ".join(f"{lit(key)}, {lit(result)}" for key, result in mapping.items())
    return f"coalesce(try_element_at(map({entries}), {value}), {lit(default)})"


def flag(condition: Sql) -> Sql:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def concat_matching_names(conditions: Mapping[str, Sql]) -> Sql:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    name_exprs = (
        f"if({conditions[name]}, {lit(name)}, NULL)" for name in sorted(conditions)
    )
    return f"concat_ws({', '.join([lit(','), *name_exprs])})"


def let(body: Sql, /, **bindings: Sql) -> Sql:
    """Bind names to values in `body` so that each value is evaluated once, even inside a lambda."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def derive_columns(df: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add or replace columns.

    An expression may reference new columns listed before it, which are then computed only once. Names
    ending in an underscore are temporary columns and are dropped from the result. A name that already
    exists in `df` always resolves to the original value.
    """
    existing_columns = set(df.columns)
    new_columns = {
        name: sql for name, sql in columns.items() if name not in existing_columns
    }
    replaced_columns = {
        name: F.expr(sql) for name, sql in columns.items() if name in existing_columns
    }
    temp_columns = [name for name in columns if name.endswith("_")]
    if new_columns:
        df = df.selectExpr("*", *_alias_exprs(new_columns))
    if replaced_columns:
        df = df.withColumns(replaced_columns)
    return df.drop(*temp_columns) if temp_columns else df


def project(df: DataFrame, /, *kept: str, **columns: Sql) -> DataFrame:
    """Select the `kept` columns followed by the given expressions."""
    return df.selectExpr(*map(ident, kept), *_alias_exprs(columns))


def aggregate_by(
    df: DataFrame, keys: Sequence[str], /, **aggregations: Sql
) -> DataFrame:
    """Group by `keys` and aggregate. With no keys, aggregate over the whole DataFrame."""
    return df.groupBy(*keys).agg(*map(F.expr, _alias_exprs(aggregations)))


def explode_rows(
    df: DataFrame, kept: Sequence[str], rows: Iterable[Mapping[str, Sql]]
) -> DataFrame:
    """Explode each row into a fixed number of rows, one per mapping of column name to expression."""
    struct_array = array(struct(**row) for row in rows)
    return df.selectExpr(*map(ident, kept), f"inline({struct_array})")


def filter_without_pushdown(df: DataFrame, condition: Sql) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Catalyst pushes a plain filter below the projection and repeats the parsing for every column
    reference. A generator is not pushed down, so each value is computed once.
    """
    return derive_columns(df, kept_=f"explode(if({condition}, array(true), NULL))")


def _alias_exprs(columns: Mapping[str, Sql]) -> list[Sql]:
    return [f"{sql} AS {ident(name)}" for name, sql in columns.items()]
