"""Conversion funnel from viewing the room directory to sending a message."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from chatloom.functions.clock import utc_day
from chatloom.functions.routes import DIRECTORY_PATH, extract_room_slug
from chatloom.messaging.frames import read_accepted_frames
from chatloom.operators.joins import join_summary
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_tables


def _advance_funnel_step(previous_step: DataFrame, events: DataFrame) -> DataFrame:
    """Return the time of each session's first event at or after its previous funnel step."""
    return (
        join_summary(events.select("session_key", "ts"), previous_step, "session_key")
        .filter(col("ts") >= col("reached_at"))
        .groupBy("session_key", "day")
        .agg(F.min("ts").alias("reached_at"))
    )


def daily_funnel(
    requests: DataFrame, conn_events: DataFrame, accepted_frames: DataFrame
) -> DataFrame:
    """Count the sessions that reach each funnel step, by the day of their first directory view."""
    connects = conn_events.filter(
        (col("action") == "connect") & col("session_key").isNotNull()
    )
    viewed_directory = (
        requests.filter(
            (col("path") == DIRECTORY_PATH) & col("session_key").isNotNull()
        )
        .groupBy("session_key")
        .agg(utc_day(F.min("ts")).alias("day"), F.min("ts").alias("reached_at"))
    )
    viewed_room = materialize(
        _advance_funnel_step(
            viewed_directory, requests.filter(extract_room_slug("path").isNotNull())
        )
    )
    connected = materialize(_advance_funnel_step(viewed_room, connects))

    # Any frame at or after the connect completes the funnel, so the latest per socket is enough.
    last_sent = accepted_frames.groupBy("channel_id").agg(
        F.max("received_at").alias("ts")
    )
    sends = join_summary(
        connects.select("channel_id", "session_key"), last_sent, "channel_id"
    )
    steps = {
        "n_directory": viewed_directory,
        "n_room_page": viewed_room,
        "n_connected": connected,
        "n_sent": _advance_funnel_step(connected, sends),
    }
    step_dfs = [df.select("day", lit(name).alias("step")) for name, df in steps.items()]
    counts = [count_if(col("step") == name).alias(name) for name in steps]
    return reduce(DataFrame.union, step_dfs).groupBy("day").agg(*counts)


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session funnel: directory, room page, socket connection, sent message."""
    requests, conn_events = read_tables(spark, data_dir, "requests", "conn_events")
    return daily_funnel(requests, conn_events, read_accepted_frames(spark, data_dir))
