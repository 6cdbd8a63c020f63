"""String expressions that handle Unicode whitespace, which Spark's `trim` does not."""

from collections.abc import Iterable, Mapping

from plinth.functions.sql import Sql, any_of, case_when, lit

NO_BREAK_SPACE = "\u00a0"

# The characters with Unicode's White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Regex character classes for whitespace and for word characters (letter, digit or underscore).
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_CHAR_PATTERN = r"[\p{L}0-9_]"


def strip(text: Sql) -> Sql:
    return f"btrim({text}, {lit(WHITESPACE_CHARS)})"


def normalize_text(text: Sql) -> Sql:
    """Trim and lowercase a string for label comparison."""
    return f"lower({strip(text)})"


def replace_nbsp(text: Sql) -> Sql:
    return f"replace({text}, {lit(NO_BREAK_SPACE)}, ' ')"


def is_not_blank(text: Sql) -> Sql:
    """Check whether the text contains a non-whitespace character. Null input yields null."""
    return matches(text, f"[^{WHITESPACE_PATTERN}]")


def matches(text: Sql, pattern: str) -> Sql:
    return f"regexp_like({text}, {lit(pattern)})"


def extract(text: Sql, pattern: str, group: int = 0) -> Sql:
    """Extract a capture group from the first match, or return null if there is no match.

    `regexp_extract` would return '' instead, and casting that to a number costs a Java exception per row.
    """
    return f"get(regexp_extract_all({text}, {lit(pattern)}, {group}), 0)"


def regex_replace(text: Sql, pattern: str, replacement: str = "") -> Sql:
    return f"regexp_replace({text}, {lit(pattern)}, {lit(replacement)})"


def contains_any(text: Sql, keywords: Iterable[str]) -> Sql:
    """Check whether the text contains any of the keywords as a literal substring."""
    return any_of(f"contains({text}, {lit(keyword)})" for keyword in keywords)


def label_by_keywords(text: Sql, keywords_by_label: Mapping[str, Iterable[str]]) -> Sql:
    """Return the first label with a keyword that occurs in the text, or null if none matches."""
    return case_when(
        (contains_any(text, keywords), lit(label))
        for label, keywords in keywords_by_label.items()
    )
