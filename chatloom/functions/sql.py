"""DuckDB equivalents of the column functions, used by each job package's ``sql`` module.

Those modules define a reference query for each job over views named after the input tables. The
queries favor clarity over scalability, and the tests compare each job's output against them.
"""

SLUG = "'[A-Za-z0-9_-]{1,50}'"
ROOM_PATH = "'/rooms/[A-Za-z0-9_-]+/'"

_SPACE = r"[\t-\r\x{85}\p{Z}]+"


def new_ids(log_table: str, key: str, target_table: str) -> str:
    """Build a subquery mapping each ``key`` in a log to its ``new_id`` in ``target_table``."""
    return f"""(SELECT {key}, row_number() OVER (ORDER BY {key})
        + (SELECT greatest(max(id), 0) FROM {target_table}) AS new_id FROM {log_table} GROUP BY {key})"""


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def week(timestamp: str) -> str:
    """Return SQL for the Monday of a timestamp's UTC week."""
    return f"CAST(date_trunc('week', {day(timestamp)}) AS DATE)"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims Unicode whitespace and maps null to an empty string."""
    return f"regexp_replace(coalesce({text}, ''), '^{_SPACE}|{_SPACE}$', '', 'g')"


def terms(text: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase terms."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def pieces(text: str) -> str:
    """Return SQL that splits text on ASCII whitespace."""
    return rf"regexp_split_to_array({text}, '[ \t-\r]')"


def escape_html(text: str) -> str:
    """Return SQL that escapes the five HTML special characters."""
    return f"""replace(replace(replace(replace(replace({text},
        '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')"""


def json_string(text: str) -> str:
    """Return SQL that encodes text as a JSON string using only printable ASCII."""
    return rf"""'"' || coalesce(array_to_string([CASE
        WHEN c IN ('"', '\') THEN '\' || c
        WHEN unicode(c) BETWEEN 32 AND 126 THEN c
        WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
        WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
        ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
    END FOR c IN regexp_extract_all({text}, '(?s).')], ''), '') || '"'"""
