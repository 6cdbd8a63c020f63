"""Load the DuckDB reference statements that define each query's expected result independently of Spark.

A statement declares its dependencies in a `-- uses: a, b` line, and they are included as common
table expressions. It may also call the macros below, which are expanded inline because a single
statement cannot define macros.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"

# Macro name -> SQL template, where {0}, {1}, ... are the positional arguments.
_MACROS = {
    "finite": "(CASE WHEN isfinite({0}) THEN {0} END)",
    "strip": "regexp_replace({0}, '^<space>+|<space>+$', '', 'g')",
    "plain_number": (
        r"finite(try_cast(regexp_extract(strip({0}), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE))"
    ),
    "first_int": r"try_cast(regexp_extract({0}, '\d+') AS INTEGER)",
    "clip": "least(greatest({0}, {1}), {2})",
    "tidy": "nullif(strip(replace({0}, chr(160), ' ')), 'nan')",
    "place_key": "regexp_replace(lower(strip(coalesce({0}, {1}, 'unknown_' || {2}))), '<space>+', '_', 'g')",
    "json_text": "if(json_type({0}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), ({0})->>'$', NULL)",
    "stated": """if(({0})::VARCHAR IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}'), NULL, ({0}))""",
    "great_circle_km": (
        "(2 * 6371 * asin(sqrt(sin((radians({2}) - radians({0})) / 2) ** 2"
        " + cos(radians({0})) * cos(radians({2})) * sin((radians({3}) - radians({1})) / 2) ** 2)))"
    ),
    # Scale the double via its decimal string so that floating-point error does not affect rounding ties.
    "half_even": (
        "(round_even(coalesce(try_cast(({0})::DOUBLE::VARCHAR || 'e{1}' AS DOUBLE), ({0}) * 1e{1}), 0) / 1e{1})"
    ),
}


def load_statement(name: str, *extra_folders: Path) -> str:
    """Load NAME.sql from this package or `extra_folders`, resolving its dependencies and expanding macros."""
    sql_paths = {
        path.stem: path
        for folder in (_SQL_FOLDER, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return _expand_macros(f"WITH {cte_definitions}\nSELECT * FROM {name}").replace(
        "<space>", _WHITESPACE_PATTERN
    )


def _expand_macros(sql: str) -> str:
    while macro_call := re.search(rf"\b({'|'.join(_MACROS)})\(", sql):
        arguments, end = _parse_arguments(sql, macro_call.end())
        sql = (
            sql[: macro_call.start()]
            + _MACROS[macro_call[1]].format(*arguments)
            + sql[end:]
        )
    return sql


def _parse_arguments(sql: str, start: int) -> tuple[list[str], int]:
    """Return the arguments and end offset of the call whose opening parenthesis is just before `start`."""
    arguments, depth = [], 0
    for token in re.compile(r"'[^']*'|[(),]").finditer(sql, start):
        if depth == 0 and token[0] in (",", ")"):
            arguments.append(sql[start : token.start()].strip())
            start = token.end()
        depth += (token[0] == "(") - (token[0] == ")")
        if depth < 0:
            return arguments, start
    raise ValueError("unbalanced brackets")
