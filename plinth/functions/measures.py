"""Parsers for free-text prices, areas and floors: '₹ 85 L', '1200 - 1500 sqft', '5 out of 12'.

Portal listings and legacy text exports follow slightly different conventions, so each parser
takes a format. Parsers return named expressions for `derive_columns`, so each regex is
evaluated only once per row. Rounding is half-even on the decimal value.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from plinth.domain import MIN_RUPEE_AMOUNT
from plinth.functions.numbers import (
    UNSIGNED_NUMBER_PATTERN,
    finite,
    extract_first_integer,
    to_double,
    to_int,
)
from plinth.functions.sql import Sql, case_when, lit, is_in, struct
from plinth.functions.text import (
    WHITESPACE_PATTERN,
    WORD_CHAR_PATTERN,
    contains_any,
    extract,
    matches,
    normalize_text,
    replace_nbsp,
    regex_replace,
)


@dataclass(frozen=True)
class PriceFormat:
    refusals: tuple[str, ...]
    """Keywords indicating that the price is undisclosed."""
    refusals_after_cleanup: bool
    currency_filler: str
    """Replacement string for currency symbols and whitespace."""
    units: Mapping[str, int]
    """Unit patterns in order of precedence, each mapped to the power of ten that converts it to crore."""
    decimals: int


@dataclass(frozen=True)
class AreaFormat:
    range_marks: str
    """Separator characters allowed between the bounds of a range."""
    spellings: Mapping[str, tuple[str, ...]]
    """Aliases for each unit, in order of precedence."""
    decimals: int


@dataclass(frozen=True)
class FloorFormat:
    """SQL templates that estimate total floors when only the floor number `{n}` is known."""

    open_ended_height: Sql
    bare_height: Sql


_LAKH_SUFFIX_PATTERN = f"[0-9] *l(?!{WORD_CHAR_PATTERN})"

PORTAL_PRICE_FORMAT = PriceFormat(
    refusals=("request", "contact", "call", "price on"),
    refusals_after_cleanup=False,
    currency_filler="",
    units={f"lac|lakh|{_LAKH_SUFFIX_PATTERN}": -2},
    decimals=3,
)
EXPORT_PRICE_FORMAT = PriceFormat(
    refusals=("call", "contact"),
    refusals_after_cleanup=True,
    currency_filler=" ",
    units={f"lac|lak|{_LAKH_SUFFIX_PATTERN}": -2, "k": -4},
    decimals=4,
)

# Square feet per unit of area, as decimal literals so that products stay exact.
SQFT_PER_UNIT = {
    "metre": "10.7639",
    "yard": "9",
    "bigha": "27225",
    "biswa": "1361.25",
    "acre": "43560",
    "marla": "272.25",
    "kanal": "5445",
}

PORTAL_AREA_FORMAT = AreaFormat(
    range_marks="-to",
    spellings={
        "metre": ("sq.m", "sqm"),
        "yard": ("sq.yd", "sqyd", "sq-yrd", "yard"),
        "bigha": ("bigha",),
        "biswa": ("biswa",),
        "acre": ("acre",),
        "marla": ("marla",),
        "kanal": ("kanal",),
    },
    decimals=1,
)
EXPORT_AREA_FORMAT = AreaFormat(
    range_marks="-–to",
    spellings={
        "bigha": ("bigha",),
        "biswa": ("biswa",),
        "metre": ("sq.m", "sqm", "sq m"),
        "yard": ("sq.yd", "sqyd", "sq yd", "yard", "sq-yrd"),
        "acre": ("acre",),
        "marla": ("marla",),
        "kanal": ("kanal",),
    },
    decimals=2,
)

PORTAL_FLOOR_FORMAT = FloorFormat(open_ended_height="10", bare_height="{n} + 2")
EXPORT_FLOOR_FORMAT = FloorFormat(
    open_ended_height="greatest({n} + 4, 10)", bare_height="greatest({n} + 2, 5)"
)

# Exact-match labels treated as the ground floor of a single-storey building.
GROUND_FLOOR_LABELS = ("ground", "g", "gf", "gr", "ground floor")
DEFAULT_TOTAL_FLOORS = 5


def build_price_exprs(
    text: Sql, fmt: PriceFormat, into: str = "price"
) -> dict[str, Sql]:
    """Build expressions that parse a price string into crore.

    A number without a unit is interpreted as rupees when large and as crore when small. Values in
    between are ambiguous and yield null.
    """
    amount = "try_cast(price_digits_ AS DOUBLE)"
    keyword_column = "price_text_" if fmt.refusals_after_cleanup else "price_lower_"
    exponent = case_when(
        [
            (contains_any(keyword_column, fmt.refusals), "NULL"),
            *(
                (matches("price_text_", unit_pattern), lit(f"e{power}"))
                for unit_pattern, power in fmt.units.items()
            ),
            (f"{amount} >= {MIN_RUPEE_AMOUNT}", "'e-7'"),
            (f"{amount} < 1000", "'e0'"),
        ]
    )
    return {
        "price_lower_": f"lower({text})",
        "price_text_": regex_replace(
            "replace(price_lower_, ',', '')",
            f"[₹rs{WHITESPACE_PATTERN}]",
            fmt.currency_filler,
        ),
        "price_digits_": extract("price_text_", UNSIGNED_NUMBER_PATTERN),
        # Scale by appending an exponent instead of dividing, which preserves the decimal digits.
        "price_crore_": f"concat(price_digits_, {exponent})",
        into: f"bround({to_double('price_crore_')}, {fmt.decimals})",
    }


def build_area_exprs(
    text: Sql, fmt: AreaFormat, default_factor: Sql = "1"
) -> dict[str, Sql]:
    """Build expressions that parse an area string into `area`, in square feet. Ranges use their midpoint."""
    range_pattern = f"(?<![0-9])({UNSIGNED_NUMBER_PATTERN}){WHITESPACE_PATTERN}*+[{fmt.range_marks}]++{WHITESPACE_PATTERN}*+({UNSIGNED_NUMBER_PATTERN})"
    factor_branches = (
        (contains_any("area_text_", aliases), SQFT_PER_UNIT[unit])
        for unit, aliases in fmt.spellings.items()
    )

    def midpoint_sqft(numeric_type: str) -> Sql:
        bounds_sum = f"try_cast(area_from_ AS {numeric_type}) + try_cast(area_to_ AS {numeric_type})"
        return f"({bounds_sum}) * 0.5 * area_factor_"

    exact_area = f"double(bround({midpoint_sqft('DECIMAL(26, 12)')}, {fmt.decimals}))"
    return {
        "area_text_": f"replace(lower({text}), ',', '')",
        "area_span_end_": extract("area_text_", range_pattern, 2),
        "area_from_": case_when(
            [
                (
                    "area_span_end_ IS NULL",
                    extract("area_text_", UNSIGNED_NUMBER_PATTERN),
                )
            ],
            extract("area_text_", range_pattern, 1),
        ),
        "area_to_": "coalesce(area_span_end_, area_from_)",
        "area_factor_": case_when(factor_branches, default_factor),
        "area_rough_": midpoint_sqft("DOUBLE"),
        "area": f"if(area_rough_ > 0, coalesce({exact_area}, {finite('area_rough_')}), NULL)",
    }


def build_floor_exprs(
    text: Sql, fmt: FloorFormat, known_total_floors: Sql = "NULL"
) -> dict[str, Sql]:
    """Build expressions that parse a floor string into `floor_pos` and `total_floors`.

    The parsed total always exceeds the floor number. A non-null `known_total_floors` overrides it.
    """
    floor_pattern = f"(ground|(?<![0-9])[0-9]++){WHITESPACE_PATTERN}*+(?:out of|of|/){WHITESPACE_PATTERN}*+([0-9]+)"
    position = extract("floor_text_", floor_pattern, 1)
    floor_number = "bigint(floor_lone_)"

    def floor_struct(position: Sql, total_floors: Sql) -> Sql:
        return struct(position=position, height=to_int(total_floors))

    return {
        "floor_text_": replace_nbsp(normalize_text(text)),
        "floor_at_": to_int(f"replace({position}, 'ground', '0')"),
        "floor_of_": to_int(extract("floor_text_", floor_pattern, 2)),
        "floor_lone_": extract_first_integer("floor_text_"),
        "floor_": case_when(
            [
                (
                    "floor_at_ IS NOT NULL AND floor_of_ IS NOT NULL",
                    floor_struct("floor_at_", "greatest(floor_of_, floor_at_ + 1L)"),
                ),
                (is_in("floor_text_", GROUND_FLOOR_LABELS), floor_struct("0", "1")),
                ("floor_lone_ IS NULL", floor_struct("0", lit(DEFAULT_TOTAL_FLOORS))),
                (
                    "contains(floor_text_, '+')",
                    floor_struct(
                        "floor_lone_", fmt.open_ended_height.format(n=floor_number)
                    ),
                ),
            ],
            floor_struct("floor_lone_", fmt.bare_height.format(n=floor_number)),
        ),
        "floor_pos": "floor_.position",
        "total_floors": f"coalesce({known_total_floors}, floor_.height)",
    }
