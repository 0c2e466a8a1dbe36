"""Joins and join key generation that stay parallel under data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from chatloom.session import get_shuffle_partitions

NUMBERS_PER_BUNDLE = 4096


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate that has one row per join key.

    Spark splits a skewed join partition only if both sides are shuffled for the join itself. An
    aggregate is already partitioned by its key, so a plain join would send all rows of a hot
    key to one task. Rebalancing the small side discards that partitioning.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys``, which may contain duplicates."""
    return join_summary(rows, keys.distinct(), keys.columns, "left_semi").select(
        rows.columns
    )


def explode_range(rows: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each row over the integers from ``first`` to ``last`` inclusive, as column ``name``.

    Ranges are chunked and repartitioned first, so a very long range is spread across many tasks.
    """
    chunk_start = col("_bundle")
    chunk_end = least(chunk_start + (NUMBERS_PER_BUNDLE - 1), last)
    return (
        rows.withColumn(
            "_bundle", explode(sequence(first, last, lit(NUMBERS_PER_BUNDLE)))
        )
        .repartition(
            get_shuffle_partitions(rows.sparkSession), *rows.columns, chunk_start
        )
        .select(*rows.columns, explode(sequence(chunk_start, chunk_end)).alias(name))
        # Spark's size estimates ignore explodes, so without the hint it might broadcast these rows.
        .hint("merge")
    )
