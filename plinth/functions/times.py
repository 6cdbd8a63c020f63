"""Date and timestamp expressions in UTC, independent of the session time zone."""

from plinth.functions.sql import Sql, lit
from plinth.functions.text import matches

_MICROS_PER_HOUR = 3_600_000_000

# An ISO date with an optional time component and no trailing characters.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?)?\z"
)


def _to_utc_ntz(timestamp: Sql) -> Sql:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01')"


def to_utc_date(timestamp: Sql) -> Sql:
    return f"date({_to_utc_ntz(timestamp)})"


def format_utc_timestamp(timestamp: Sql) -> Sql:
    """Format a timestamp as ISO 8601 in UTC, e.g. 2025-03-24T01:00:06.000000."""
    return (
        f"date_format({_to_utc_ntz(timestamp)}, {lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")})"
    )


def truncate_to_utc_hour(timestamp: Sql) -> Sql:
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {_MICROS_PER_HOUR}))"


def is_iso_timestamp(text: Sql) -> Sql:
    """Check whether a string is a valid ISO date, optionally followed by a valid time."""
    is_valid_date = f"try_cast(substring({text}, 1, 10) AS DATE) IS NOT NULL"
    return f"({matches(text, _ISO_TIMESTAMP_PATTERN)} AND {is_valid_date})"
