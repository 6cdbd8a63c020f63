"""Parse stored search result pages into one row per listing.

Listings are read from JSON embedded in a script tag, with HTML cards as the fallback.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions import json_values as js
from plinth.functions.numbers import to_int
from plinth.functions.sql import (
    Sql,
    case_when,
    derive_columns,
    filter_without_pushdown,
    lit,
    project,
    struct,
)
from plinth.functions.text import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    WORD_CHAR_PATTERN,
    extract,
    label_by_keywords,
    strip,
)
from plinth.operators.cards import CARD_CLASS, CARD_FIELDS, parse_cards
from plinth.operators.records import parse_record

# Patterns for the two script tags that may contain records. Each matches up to the start of the JSON.
_SCRIPT_PATTERNS = {
    "state": r"(?i:<script\b)[^>]*+>.*?window\.SERVER_PRELOADED_STATE_\s*=",
    "next_data": r"""(?i:<script\b[^>]*?\sid)\s*=\s*["']?__NEXT_DATA__(?:["'\s][^>]*+)?>""",
}

# Record sources in order of precedence: origin -> (script, JSON path).
_RECORD_SOURCES = {
    "state": ("state", "$.searchResult"),
    "search": ("next_data", "$.props.pageProps.searchResults.results"),
    "data": ("next_data", "$.props.pageProps.data.results"),
}

# Portal type code -> keywords in a card's title, in order of precedence.
_TITLE_TYPE_CODES = {
    "10000": ("plot", "land"),
    "10001": ("villa", "bungalow", "kothi"),
    "10003": ("builder floor",),
}
_FLAT_CODE = "10002"

# Card column -> equivalent key in an embedded record.
_CARD_TO_RECORD_KEYS = {
    "title": "title",
    "price_text": "priceD",
    "carpet_area": "carpetArea",
    "bathroom": "bathD",
    "balcony": "balconiesD",
    "furnishing": "furnishedD",
    "society": "prjname",
    "status": "acD",
    "bedrooms": "bedroomD",
    "type_code": "ty",
    "locality": "lmtDName",
}

_CONTAINS_CARD_CLASS = f"contains(html, {lit(CARD_CLASS)})"


def embedded_records(pages: DataFrame) -> DataFrame:
    """Return one row per JSON object in a page's record array, with its `origin`, `pos` and `record`."""
    parsed_df = _with_embedded_records(pages)
    exploded_df = parsed_df.selectExpr(
        *_page_columns(pages),
        "embedded.origin",
        "posexplode(embedded.records) AS (pos, record)",
    )
    return exploded_df.filter(js.is_object("record"))


def embedded_listings(pages: DataFrame) -> DataFrame:
    """Return distinct embedded records as JSON text with their ID and price. The HTML is dropped before deduplicating."""
    return project(
        derive_columns(
            embedded_records(pages), facts=js.members("record", ["id", "priceD"])
        ),
        "page_id",
        "pos",
        "city",
        "origin",
        listing_id=js.as_text("facts.id"),
        price_text=js.as_text("facts.priceD"),
        record="to_json(record)",
    ).distinct()


def listing_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card from the pages without embedded records. `pos` also counts banners.

    Cards are a small fraction of the HTML, so deduplication shuffles the cards rather than the pages.
    """
    card_pages = pages.filter(_CONTAINS_CARD_CLASS)
    cards_df = _with_cards(card_pages).selectExpr(
        *_page_columns(pages), "posexplode_outer(cards) AS (pos, card)"
    )
    return project(
        cards_df.filter("card IS NOT NULL").distinct(),
        *_page_columns(pages),
        "pos",
        **_card_columns("card"),
    )


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract every listing as a `record` with its `pos`, in one scan of the pages.

    Cards are mapped to the embedded record schema, so that downstream steps can handle both the same way.
    """
    card_columns = _card_columns("card")
    record_struct = struct(
        **{key: card_columns[name] for name, key in _CARD_TO_RECORD_KEYS.items()}
    )
    record_variant = (
        f"parse_json(to_json({record_struct}, map('ignoreNullFields', 'true')))"
    )
    card_records = f"transform(cards, card -> if(card IS NULL, NULL, {record_variant}))"
    exploded_df = _with_cards(pages).selectExpr(
        *_page_columns(pages),
        f"posexplode(coalesce({card_records}, embedded.records)) AS (pos, advert)",
    )
    return filter_without_pushdown(
        derive_columns(exploded_df, record=parse_record("advert")).drop("advert"),
        "record IS NOT NULL",
    )


def _page_columns(pages: DataFrame) -> list[str]:
    return [name for name in pages.columns if name != "html"]


def _with_embedded_records(pages: DataFrame) -> DataFrame:
    """Add an `embedded` column with the first non-empty record array and its origin, or null if there is none."""
    documents = {
        f"{script}_json_": _extract_script_json(pattern)
        for script, pattern in _SCRIPT_PATTERNS.items()
    }
    arrays = {
        f"{origin}_": js.items(f"{script}_json_", path)
        for origin, (script, path) in _RECORD_SOURCES.items()
    }
    first_non_empty = case_when(
        (f"size({origin}_) > 0", struct(origin=lit(origin), records=f"{origin}_"))
        for origin in _RECORD_SOURCES
    )
    return derive_columns(
        pages,
        scripts_="split(html, '(?i)</script')",
        **documents,
        **arrays,
        embedded=first_non_empty,
    )


def _extract_script_json(prefix_pattern: str) -> Sql:
    """Extract the first well-formed JSON between a match of `prefix_pattern` and the end of its script tag."""
    payload = f"btrim({extract('script', f'(?s){prefix_pattern}(.*)', 1)}, {lit(';' + WHITESPACE_CHARS)})"
    payloads = f"filter(transform(scripts_, script -> {payload}), text -> text != '')"
    return f"get(filter(transform({payloads}, text -> {js.parse_json_strict('text')}), json -> json IS NOT NULL), 0)"


def _with_cards(pages: DataFrame) -> DataFrame:
    """Add `embedded` and `cards` columns. HTML is passed to the Python UDF only for pages that need card parsing."""
    has_records = (
        f"coalesce(exists(embedded.records, record -> {js.is_object('record')}), false)"
    )
    html = f"if(NOT {has_records} AND {_CONTAINS_CARD_CLASS}, html, NULL)"
    return _with_embedded_records(pages).withColumn("cards", parse_cards(F.expr(html)))


def _card_columns(card: Sql) -> dict[str, Sql]:
    """Return expressions for a card's trimmed fields and the bedrooms, type and sector parsed from its title."""
    fields = {field: strip(f"{card}.{field}") for field in CARD_FIELDS}
    title = f"{card}.title"
    type_code = f"coalesce({label_by_keywords(f'lower({title})', _TITLE_TYPE_CODES)}, {lit(_FLAT_CODE)})"
    sector = extract(
        title, f"(?i)sector[{WHITESPACE_PATTERN}-]*+({WORD_CHAR_PATTERN}+)", 1
    )
    return fields | {
        "bedrooms": to_int(extract(title, f"(?i)([0-9]){WHITESPACE_PATTERN}*+bhk", 1)),
        "type_code": f"if({title} IS NULL, NULL, {type_code})",
        "locality": f"concat('Sector ', {sector})",
    }
