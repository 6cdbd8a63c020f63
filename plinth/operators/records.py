"""Parse the portal's schemaless records into typed listings.

The transforms take rows with a `city` and a `record` column, as produced by `parse_record`, and add columns.
All are projections: they cause no shuffle and never raise on malformed records.
"""

from itertools import chain

from pyspark.sql import DataFrame

from plinth.domain import RUPEES_PER_CRORE, SOURCE
from plinth.functions import json_values as js
from plinth.functions import measures
from plinth.functions.numbers import (
    clip,
    extract_first_integer,
    plain_number,
    to_double,
    to_int,
)
from plinth.functions.sql import (
    Sql,
    case_when,
    derive_columns,
    filter_without_pushdown,
    flag,
    lit,
    translate,
)
from plinth.functions.text import (
    WHITESPACE_PATTERN,
    contains_any,
    extract,
    label_by_keywords,
    matches,
    strip,
    regex_replace,
)
from plinth.functions.times import format_utc_timestamp

# Candidate source keys for each field, in order of precedence.
FIELD_KEYS = {
    "id": ("id", "encId"),
    "type_code": ("ty",),
    "type_name": ("propTypeD",),
    "title": ("title",),
    "price": ("priceD", "price"),
    "home_area": ("caSqFt", "ca", "carpetArea"),
    "plot_area": ("la", "caSqFt", "ca"),
    "level": ("floorNum", "floor"),
    "height": ("totalFloor", "totalFloors"),
    "bedrooms": ("bedroomD", "bedrooms", "bedroom"),
    "bathrooms": ("bathD", "bathroom", "bathrooms"),
    "balconies": ("balconiesD", "balcony", "balconies"),
    "amenities": ("psmAmenDesc", "amenities", "features"),
    "landmarks": ("landmarkDetails", "nearbyLocations", "nearby"),
    "coordinates": ("ltcoordGeo",),
    "age": ("acD", "possessionStatus"),
    "furnish": ("furnishedD", "furnishStatus", "furnishing"),
    "locality": ("lmtDName", "localityName"),
    "sector": ("prjname", "societyName"),
    "facing": ("facing",),
    "parking": ("parking",),
    "rating": ("rating", "projectRating"),
    "approval": ("reraApproved", "isReraApproved"),
}

# The portal's codes for property types.
PROPERTY_TYPE_CODES = {
    "10000": "plot",
    "10001": "house",
    "10002": "flat",
    "10003": "independent_floor",
    "10004": "flat",
    "10005": "flat",
}

# Keywords that identify the property type in the display name and title, in order of precedence.
TYPE_NAME_KEYWORDS = {
    "plot": ("plot", "land", "agricultural"),
    "house": ("house", "villa", "bungalow", "kothi"),
    "independent_floor": ("builder floor", "floor apartment", "independent floor"),
}
TYPE_TITLE_KEYWORDS = {
    "house": ("villa", "bungalow", "kothi"),
    "independent_floor": ("builder floor",),
}

# The city known for exam coaching, and keywords that identify its coaching institutes.
COACHING_CITY = "kota"
COACHING_KEYWORDS = ("allen", "resonance", "vedanta", "aakash", "coaching")

# Defaults for fields missing from the record.
DEFAULT_LABELS = {
    "age": "1-5 years",
    "furnish": "unfurnished",
    "locality": "Unknown",
    "sector": "Unknown",
    "facing": "",
}
DEFAULT_BEDROOMS = 2
DEFAULT_RATING = 4.0

_IS_PLOT = "property_type = 'plot'"


def parse_record(json_value: Sql) -> Sql:
    """Parse a JSON value into a struct of all known keys, or null if the value is not an object."""
    return js.members(json_value, dict.fromkeys(chain(*FIELD_KEYS.values())))


def parse_bodies(adverts: DataFrame) -> DataFrame:
    """Parse the JSON text in `body` into `record`, dropping rows where it is not an object."""
    parsed = derive_columns(
        adverts, record=parse_record(js.parse_json_strict("body"))
    ).drop("body")
    return filter_without_pushdown(parsed, "record IS NOT NULL")


def with_property_id(records: DataFrame) -> DataFrame:
    """Add `property_id`. If the portal provides no id, derive one from the record's content and set `built`."""

    def build_id_part(
        value: Sql, default: str, remove_pattern: str, max_length: int
    ) -> Sql:
        text = regex_replace(js.text_or_default(value, default), remove_pattern)
        return f"coalesce(substring({text}, 1, {max_length}), '')"

    id_parts = (
        "city",
        build_id_part("record.priceD", "0", "[^0-9.]", 8),
        build_id_part("coalesce(record.caSqFt, record.la)", "0", "[^0-9.]", 6),
        build_id_part("record.lmtDName", "x", "[^A-Za-z0-9]", 10),
    )
    return derive_columns(
        records,
        id_=js.as_text(_first_present_value("id")),
        built="coalesce(id_, '') = ''",
        property_id=f"if(id_ != '', id_, concat_ws('_', {', '.join(id_parts)}))",
    )


def classify(records: DataFrame) -> DataFrame:
    """Add `property_type` and `decided_by`, the rule that matched: type code, display name, title or default."""
    return derive_columns(
        records,
        name_=f"lower({js.text_or_null(_first_present_value('type_name'))})",
        title_=f"lower({js.text_or_null(_first_present_value('title'))})",
        by_code_=translate(
            strip(js.as_text(_first_present_value("type_code"))), PROPERTY_TYPE_CODES
        ),
        by_name_=label_by_keywords("name_", TYPE_NAME_KEYWORDS),
        # A title that also has a bedroom count (BHK) describes a home on a plot, not a plot.
        by_title_=case_when(
            [("contains(title_, 'plot') AND NOT contains(title_, 'bhk')", "'plot'")],
            label_by_keywords("title_", TYPE_TITLE_KEYWORDS),
        ),
        property_type="coalesce(by_code_, by_name_, by_title_, 'flat')",
        decided_by=case_when(
            (
                (f"by_{rule}_ IS NOT NULL", lit(rule))
                for rule in ("code", "name", "title")
            ),
            "'default'",
        ),
    )


def read_price(records: DataFrame) -> DataFrame:
    """Add `price` in crore, parsed from the display text with a fallback to the amount in rupees."""
    price_format = measures.PORTAL_PRICE_FORMAT
    return derive_columns(
        records,
        value_=_first_non_empty_value("price"),
        text_=js.text_or_null("value_"),
        rupees_=f"if(text_ IS NULL, {to_double('string(value_)')}, NULL)",
        **measures.build_price_exprs("text_", price_format, into="from_text_"),
        price=f"if(rupees_ > 0, bround(rupees_ / {lit(RUPEES_PER_CRORE)}, {price_format.decimals}), from_text_)",
    )


def read_area(classified: DataFrame) -> DataFrame:
    """Add `area` in square feet. Plot areas without a unit are assumed to be in square yards."""
    is_negative = f"startswith(string(value_), '-') AND NOT {js.is_text('value_')}"
    return derive_columns(
        classified,
        value_=f"if({_IS_PLOT}, {_first_non_empty_value('plot_area')}, {_first_non_empty_value('home_area')})",
        **measures.build_area_exprs(
            f"if({is_negative}, NULL, {js.as_text('value_')})",
            measures.PORTAL_AREA_FORMAT,
            default_factor=f"if({_IS_PLOT}, {measures.SQFT_PER_UNIT['yard']}, 1)",
        ),
    )


def read_floors(classified: DataFrame) -> DataFrame:
    """Add the `floor` text, and `floor_pos` and `total_floors` parsed from it."""
    return derive_columns(
        classified,
        level_=f"coalesce({js.as_text(_first_present_value('level'))}, '')",
        height_=js.as_text(_first_present_value("height")),
        floor=case_when(
            [
                (_IS_PLOT, "'Ground'"),
                ("level_ = ''", "'0'"),
                (
                    matches("height_", r"\A[0-9]+\z"),
                    "concat(level_, ' out of ', height_)",
                ),
            ],
            "level_",
        ),
        **measures.build_floor_exprs("floor", measures.PORTAL_FLOOR_FORMAT),
    )


def read_rooms(classified: DataFrame) -> DataFrame:
    """Add `bhk`, `bathroom` and `balcony`. Bathrooms default to one per bedroom, with a minimum of one."""

    def parse_count(field: str) -> Sql:
        text = f"string({_first_present_value(field)})"
        integer_text = extract(
            text, rf"\A{WHITESPACE_PATTERN}*+([+-]?[0-9]++){WHITESPACE_PATTERN}*+\z", 1
        )
        from_text = f"coalesce({to_int(integer_text)}, {extract_first_integer(text)})"
        return f"if({js.is_text(_first_present_value(field))}, {from_text}, {to_int(to_double(text))})"

    return derive_columns(
        classified,
        bedrooms_=f"if({_IS_PLOT}, 0, coalesce({parse_count('bedrooms')}, {DEFAULT_BEDROOMS}))",
        bhk=clip("bedrooms_", 0, 10),
        bathroom=f"coalesce({parse_count('bathrooms')}, greatest(bedrooms_, 1))",
        balcony=f"coalesce({parse_count('balconies')}, 0)",
    )


def read_lists(records: DataFrame) -> DataFrame:
    """Add `amenities` and `nearbylocations` as comma-separated names extracted from pipe-delimited entries.

    Amenities have the format 'code|category|name|', falling back to the category if the name is missing.
    Landmarks have the format 'code|name'.
    """

    def extract_names(field: str, *positions: int) -> Sql:
        candidates = (strip(f"get(fields, {position})") for position in positions)
        name = case_when((f"{candidate} != ''", candidate) for candidate in candidates)
        split_items = f"transform({js.items(_first_present_value(field))}, item -> split({js.text_or_null('item')}, {lit(r'\|')}))"
        joined = f"array_join(transform({split_items}, fields -> {name}), ',')"
        return f"coalesce({joined}, {js.text_or_null(_first_present_value(field))}, '')"

    return derive_columns(
        records,
        amenities=extract_names("amenities", 2, 1),
        nearbylocations=extract_names("landmarks", 1),
    )


def locate(listed: DataFrame) -> DataFrame:
    """Add `lat` and `lng` (0.0 when unknown) and `is_near_coaching`. Requires the `nearbylocations` column."""
    location_text = (
        f"lower(concat_ws(',', nearbylocations, {js.text_or_null('record.lmtDName')}))"
    )
    return derive_columns(
        listed,
        pieces_=f"split({js.text_or_null(_first_present_value('coordinates'))}, ',')",
        first_=f"if(size(pieces_) > 1, {plain_number('get(pieces_, 0)')}, NULL)",
        places_=f"if(city = {lit(COACHING_CITY)}, {location_text}, NULL)",
        lat="coalesce(first_, 0D)",
        lng=f"if(first_ IS NULL, 0D, coalesce({plain_number('get(pieces_, 1)')}, 0D))",
        is_near_coaching=flag(contains_any("places_", COACHING_KEYWORDS)),
    )


def describe(records: DataFrame) -> DataFrame:
    """Add the remaining listing columns: labels, parking, rating, approval and provenance."""
    labels = {
        name: js.text_or_default(_first_present_value(name), default)
        for name, default in DEFAULT_LABELS.items()
    }
    labels["furnish"] = f"lower({labels['furnish']})"
    return derive_columns(
        records,
        rating_=js.as_number(_first_present_value("rating")),
        **labels,
        parking=f"coalesce({to_int(js.as_number(_first_present_value('parking')))}, 0)",
        rating=f"if(rating_ != 0, rating_, {lit(DEFAULT_RATING)})",
        rera_approved=flag(f"{_first_non_empty_value('approval')} IS NOT NULL"),
        source=lit(SOURCE),
        scraped_at=format_utc_timestamp("fetched_at"),
    )


def to_listings(records: DataFrame) -> DataFrame:
    """Replace `record` with the 26 listing columns. Rows without a price or area are retained."""
    return extract_listing_fields(with_property_id(records).drop("built"))


def extract_listing_fields(records: DataFrame) -> DataFrame:
    """Like `to_listings`, for records that already have a `property_id`."""
    for step in (
        classify,
        read_price,
        read_area,
        read_floors,
        read_rooms,
        read_lists,
        locate,
        describe,
    ):
        records = step(records)
    return records.drop("record", "decided_by")


def filter_usable_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that have both a price and an area."""
    return filter_without_pushdown(listings, "price IS NOT NULL AND area IS NOT NULL")


def _first_present_value(field: str) -> Sql:
    """Return the value of the field's first source key present in the record, even if it is JSON null."""
    return f"coalesce({', '.join(f'record.{key}' for key in FIELD_KEYS[field])})"


def _first_non_empty_value(field: str) -> Sql:
    """Return the first truthy value among the field's source keys."""
    return js.first_truthy(f"record.{key}" for key in FIELD_KEYS[field])
