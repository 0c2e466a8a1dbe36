"""Sessionization of events by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, last, struct, when

from chatloom.functions.clock import micros_between, window_start
from chatloom.operators.joins import join_summary
from chatloom.sources.scratch import materialize


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    event_id_col: str,
    item_col: str,
    max_gap: int,
) -> DataFrame:
    """Return one row per session, splitting each key's events at gaps over ``max_gap`` microseconds.

    The columns are ``key``, ``first_id`` (of the earliest event, ties broken by lowest id),
    ``started_at``, ``ended_at``, ``n_events`` and ``n_items`` (distinct count of ``item_col``).

    Events are pre-aggregated into time buckets of width ``max_gap``, which cannot contain a session
    boundary. The window then processes one row per bucket, even for hot keys.
    """
    time_bucket = window_start(time_col, max_gap).alias("cell")
    item_stats = materialize(
        events.groupBy(key, time_bucket, item_col).agg(
            F.min(
                struct(col(time_col).alias("at"), col(event_id_col).alias("id"))
            ).alias("first"),
            F.max(time_col).alias("ended_at"),
            count("*").alias("n_events"),
        )
    )
    buckets = item_stats.groupBy(key, "cell").agg(
        F.min("first").alias("first"), F.max("ended_at").alias("ended_at")
    )
    window = Window.partitionBy(key).orderBy("cell")
    gap = micros_between(lag("ended_at").over(window), "first.at")
    session_start = when(gap.isNull() | (gap > max_gap), col("first"))
    bucket_sessions = buckets.withColumn("opener", session_start).select(
        key, "cell", last("opener", ignorenulls=True).over(window).alias("opener")
    )
    return (
        join_summary(item_stats, bucket_sessions, [key, "cell"])
        .groupBy(
            key,
            col("opener.id").alias("first_id"),
            col("opener.at").alias("started_at"),
        )
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_events").alias("n_events"),
            count_distinct(item_col).alias("n_items"),
        )
    )
