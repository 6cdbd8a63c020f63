"""Expressions for reading schemaless JSON stored as VARIANT values.

VARIANT preserves two distinctions that matter in listings: a number versus a numeric string,
and an explicit null versus a missing key.
"""

import secrets
from collections.abc import Iterable

from plinth.functions.numbers import finite, plain_number, to_double
from plinth.functions.sql import Sql, case_when, ident, let, lit, is_in

# Spark's string representations of falsy JSON values, other than null and the empty string.
_FALSY_JSON_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")

# Randomly generated per process so that stored data cannot spoof it.
_END_SENTINEL = secrets.token_hex(16)

# Number format with enough decimal places for any double.
_PLAIN_DECIMAL_FORMAT = "concat('0.', repeat('#', 340))"


def parse_json_strict(text: Sql) -> Sql:
    """Parse a JSON string as a variant, or return null if it is truncated or has trailing content.

    Spark stops parsing after the first value, so the input is wrapped in an array and followed by a
    sentinel. The sentinel is the second element only if the input was exactly one value.
    """
    wrapped = f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""
    is_single_value = (
        f"try_variant_get(wrapped, {lit('$[1]')}, 'string') = {lit(_END_SENTINEL)}"
    )
    return let(
        f"if({is_single_value}, try_variant_get(wrapped, {lit('$[0]')}), NULL)",
        wrapped=wrapped,
    )


def members(value: Sql, keys: Iterable[str]) -> Sql:
    """Convert a JSON object to a struct with one variant field per key. Missing keys and non-objects yield null.

    This traverses the object once rather than once per key.
    """
    fields = ", ".join(f"{ident(key)}: variant" for key in keys)
    return f"try_variant_get({value}, {lit('$')}, {lit(f'struct<{fields}>')})"


def items(value: Sql, path: str = "$") -> Sql:
    """Return the elements of the array at `path`, or null if it is not an array."""
    return f"try_variant_get({value}, {lit(path)}, 'array<variant>')"


def first_truthy(values: Iterable[Sql]) -> Sql:
    """Return the first value that is not missing, null, false, zero or empty."""
    return case_when(
        (
            f"string({value}) != '' AND (NOT {is_in(f'string({value})', _FALSY_JSON_VALUES)} OR {is_text(value)})",
            value,
        )
        for value in values
    )


def is_object(value: Sql) -> Sql:
    return f"({members(value, ['probe'])} IS NOT NULL)"


def is_text(value: Sql) -> Sql:
    return f"(schema_of_variant({value}) = 'STRING')"


def text_or_null(value: Sql) -> Sql:
    """Return the value if it is a string, otherwise null."""
    return f"if({is_text(value)}, string({value}), NULL)"


def as_text(value: Sql) -> Sql:
    """Return strings unchanged and format numbers in plain decimal notation. Other types yield null."""
    type_name = f"substring_index(schema_of_variant({value}), '(', 1)"
    return case_when(
        [
            (is_in(type_name, ("STRING", "BIGINT", "DECIMAL")), f"string({value})"),
            (
                f"{type_name} = 'DOUBLE'",
                f"format_number({finite(f'try_cast({value} AS DOUBLE)')}, {_PLAIN_DECIMAL_FORMAT})",
            ),
        ]
    )


def as_number(value: Sql) -> Sql:
    """Cast a number or numeric string to double. Other values yield null."""
    text = f"string({value})"
    return case_when([(is_text(value), plain_number(text))], to_double(text))


def text_or_default(value: Sql, default: str) -> Sql:
    """Return the value as a string, or `default` if the key is missing. JSON null stays null."""
    return f"if({value} IS NULL, {lit(default)}, {as_text(value)})"
