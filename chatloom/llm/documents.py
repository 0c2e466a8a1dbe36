"""Shared helpers for corpus operators: word splitting, document keys and annotation joins.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. It may contain nulls and duplicate
rows. Operators that add columns overwrite existing columns of the same name and preserve the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from chatloom.operators.joins import join_summary
from chatloom.session import apply_defaults
from chatloom.sources.tables import table_path

# Words are delimited by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in a corpus directory."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def valid_text() -> Column:
    """Return ``text`` sanitized for Arrow: non-null, with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def extract_words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", *extra_cols, xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``n_folds`` is ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def join_annotations(
    df: DataFrame, key: Column, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``annotations`` onto ``df``, matching its ``key`` column to the ``key`` expression."""
    key_col = temp_column_name(df)
    keyed_df = df.withColumn(key_col, key).drop(*annotations.drop("key").columns)
    return join_summary(
        keyed_df, annotations.withColumnRenamed("key", key_col), key_col, how
    ).drop(key_col)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once regardless of downstream use."""
    temp_col = temp_column_name(df)
    # Predicate pushdown inlines a projected expression into each filter, but not generator output.
    df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
