"""Approximate aggregations using bounded-size sketches that merge across tasks and time periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from chatloom.functions.clock import micros_between, utc_day, utc_week
from chatloom.messaging.connections import OPEN_PERIOD, read_connections
from chatloom.sources.store import Store
from chatloom.sources.tables import read_table

# 2**13 HyperLogLog registers: at most 8 KiB per sketch, with a standard error of 1.2 percent.
SKETCH_BITS = 13
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
PERCENTILES = (50, 90, 99)


def build_author_sketches(messages: DataFrame) -> DataFrame:
    """Return ``n_messages`` and a HyperLogLog sketch of distinct ``authors`` per room and week."""
    return messages.groupBy("room_id", utc_week("date_added").alias("week")).agg(
        count("*").alias("n_messages"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("authors"),
    )


def estimate_weekly_authors(sketches: DataFrame) -> DataFrame:
    """Estimate each room's weekly and cumulative distinct author counts."""
    cumulative_sketch = hll_union_agg("authors").over(
        Window.partitionBy("room_id").orderBy("week")
    )
    return sketches.select(
        "room_id",
        "week",
        "n_messages",
        hll_sketch_estimate("authors").alias("week_authors"),
        hll_sketch_estimate(cumulative_sketch).alias("authors_so_far"),
    )


def estimate_authors_between(
    sketches: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate each room's ``n_authors`` from ``first_week`` to ``last_week``, inclusive."""
    return (
        sketches.filter(col("week").between(first_week, last_week))
        .groupBy("room_id")
        .agg(hll_sketch_estimate(hll_union_agg("authors")).alias("n_authors"))
    )


def duration_percentiles(connections: DataFrame) -> DataFrame:
    """Count closed connections and estimate their duration percentiles, by the UTC day they opened."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    estimates = percentile_approx(
        micros_between(*OPEN_PERIOD), quantiles, RANK_ACCURACY
    )
    percentile_cols = [
        estimates[index].alias(f"p{percent}_us")
        for index, percent in enumerate(PERCENTILES)
    ]
    return (
        connections.filter(col("left_at").isNotNull())
        .groupBy(utc_day("joined_at").alias("day"))
        .agg(count("*").alias("n_closed"), *percentile_cols)
    )


def approx_room_authors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each room's weekly authors, and estimate weekly and cumulative counts."""
    sketches = build_author_sketches(read_table(spark, data_dir, "messages"))
    with Store(spark, output_dir).transaction() as txn:
        return estimate_weekly_authors(txn.replace("author_sketches", sketches))


def approx_connection_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of socket connection duration."""
    return duration_percentiles(read_connections(spark, data_dir))
