"""Extract listing cards from HTML pages.

Finding the end of an element requires tracking nested tags, which regular expressions cannot do, so this
step runs Python's HTML parser in an Arrow UDF.
"""

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The portal's markup: CSS classes for a card and its fields, and the names of its summary entries.
CARD_CLASS = "srp__card"
FIELD_CLASSES = {"srp__card--title": "title", "srp__card__price--amount": "price_text"}
SUMMARY_VALUE_CLASS = "srp__card__summary--value"
SUMMARY_NAMES = (
    "super-area",
    "carpet-area",
    "bathroom",
    "balcony",
    "furnishing",
    "society",
    "status",
    "parking",
)

_SUMMARY_FIELDS = {name: name.replace("-", "_") for name in SUMMARY_NAMES}
CARD_FIELDS = (*FIELD_CLASSES.values(), *_SUMMARY_FIELDS.values())

# HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Python rejects integer strings with thousands of digits. Truncating to eight is safe: that already exceeds the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _CardParser(HTMLParser):
    """Collects the text fragments of the first element that matches each field in each card."""

    def __init__(self):
        super().__init__()
        self.cards: list[dict[str, list[str]]] = []
        # Stack of open elements as (tag, card, summary field, buffers that collect the element's text).
        self._open = [(None, None, None, ())]

    def parse_html_declaration(self, i):
        """Parse `<![` as a comment up to the next `>`, as browsers do. The base class fails on most such declarations."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            return
        _, card, summary_field, text_buffers = self._open[-1]
        attributes = dict(attrs)
        classes = (attributes.get("class") or "").split()
        if CARD_CLASS in classes:
            card, summary_field = {}, None
            self.cards.append(card)
        if card is not None:
            summary_field = _SUMMARY_FIELDS.get(
                attributes.get("data-summary"), summary_field
            )
            for css_class in classes:
                field = (
                    summary_field
                    if css_class == SUMMARY_VALUE_CLASS
                    else FIELD_CLASSES.get(css_class)
                )
                if field and field not in card:
                    text_buffers += (card.setdefault(field, []),)
        self._open.append((tag, card, summary_field, text_buffers))

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                return

    def handle_data(self, data):
        for text_buffer in self._open[-1][3]:
            text_buffer.append(data)


def _parse_page_cards(html: str | None) -> list[dict[str, str] | None] | None:
    if html is None:
        return None
    parser = _CardParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return [
        {field: "".join(fragments) for field, fragments in card.items()} or None
        for card in parser.cards
    ]


def _parse_cards_batch(pages: pa.Array) -> pa.Array:
    card_type = pa.struct([(field, pa.string()) for field in CARD_FIELDS])
    return pa.array(
        [_parse_page_cards(page.as_py()) for page in pages], pa.list_(card_type)
    )


def parse_cards(html: Column) -> Column:
    """Parse a page's cards, in document order, into structs of untrimmed strings. A card with no fields is null."""
    card_schema = StructType(
        [StructField(field, StringType()) for field in CARD_FIELDS]
    )
    return F.arrow_udf(_parse_cards_batch, ArrayType(card_schema))(html)
