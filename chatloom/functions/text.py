"""Column expressions for processing chat text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    startswith,
    unhex,
    when,
)

_TERM = r"[\p{L}\p{N}]+"
_SPACE = r"\p{IsWhite_Space}"
# The lookbehind avoids rescanning a long run of interior whitespace at every position.
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"

# HTML special characters and their entities. The ampersand must be first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def terms(text: Column | str) -> Column:
    """Tokenize into lowercase runs of Unicode letters and numbers, keeping order and duplicates."""
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Null (a missing form field) becomes empty."""
    return regexp_replace(coalesce(text, lit("")), _OUTER_SPACE, "")


def extract_mentions(text: Column | str) -> Column:
    """Extract the distinct names from ``@name`` mentions delimited by ASCII whitespace."""
    return array_distinct(regexp_extract_all(text, lit(r"(?<!\S)@(\S*)"), 1))


def extract_leading_mention(text: Column | str) -> Column:
    """Extract the name from a leading ``@name`` mention, or return null if there is none."""
    return when(startswith(text, lit("@")), regexp_extract(text, r"\A@(\S*)", 1))


def escape_html(text: Column | str) -> Column:
    """Escape ``text`` for use in an HTML element or attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of ``text``, to group duplicates without shuffling the full text."""
    return unhex(sha2(text, 256))
