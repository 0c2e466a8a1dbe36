"""Helpers for building small synthetic corpora."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "data",
        "spans",
        "kept",
        "size",
        "name",
        "digest",
        "class_id",
        "n_links",
        "score",
    ),
    *(
        "terms",
        "start",
        "matches",
        "licenses",
        "n_words",
        "host",
        "lines",
        "epoch",
        "slot",
    ),
    *("token_ids", "decoded", "lang_pred", "label", "row_id", "_", "__", "a.b"),
)


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, n_words: int, alphabet: str = "aeinorstlé") -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edited(text: str, seed: object, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``doc_id, text, lang, source`` rows. Omitted trailing values are null.

    Also adds ``n_chars`` and each of ``CONFLICTING_COLUMNS``, which hold their own names as values.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).withColumns(
        {"n_chars": length("text"), **extra_columns}
    )


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
