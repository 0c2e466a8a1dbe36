"""User presence metrics: online time, reconnect gaps and unread message counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    every,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from chatloom.functions.clock import (
    DAY,
    MINUTE,
    micros_between,
    utc_day_start,
    coalesce_end_time,
    add_micros,
    utc_day,
)
from chatloom.messaging.connections import (
    OPEN_PERIOD,
    SOCKET_KEY,
    drop_zero_length_connections,
    read_connections,
    read_connections_with_users,
)
from chatloom.messaging.frames import read_accepted_frames
from chatloom.operators.ordering import (
    preceding_max,
    with_running_aggregates,
    running_count,
)
from chatloom.operators.timeline import (
    aggregate_as_of,
    aggregate_at_bounds,
    within_span,
)
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_table

# Longer gaps are treated as the user leaving rather than as a dropped connection.
MAX_RECONNECT_GAP = 5 * MINUTE


def find_reconnect_gaps(
    accepted_frames: DataFrame, connections: DataFrame
) -> DataFrame:
    """Find short gaps in which a session had no open socket in a room, and count missed frames."""
    partition_keys = ["session_key", "url_room"]
    intervals = materialize(
        drop_zero_length_connections(connections).filter(col("session_key").isNotNull())
    )
    gaps = (
        with_running_aggregates(
            intervals,
            partition_keys,
            ["joined_at", "channel_id"],
            gap_start=preceding_max(coalesce_end_time("left_at")),
        )
        .filter(micros_between("gap_start", "joined_at").between(1, MAX_RECONNECT_GAP))
        .select(*partition_keys, "gap_start", col("joined_at").alias("gap_end"))
    )
    frames = accepted_frames.select(
        "frame_id", "url_room", col("received_at").alias("at")
    )
    gap_counts = aggregate_at_bounds(
        materialize(gaps),
        materialize(frames),
        ["url_room"],
        ("gap_start", "gap_end"),
        n_missed=running_count(col("frame_id").isNotNull()),
    )
    return gap_counts.select(*gaps.columns, within_span("n_missed"))


def daily_online_time(connections: DataFrame, log_end: Column) -> DataFrame:
    """Compute online time and distinct rooms per user and UTC day, merging overlapping intervals.

    ``connections`` must have a ``user_id`` column. Unclosed connections count until ``log_end``.
    """
    joined_at, left_at = map(col, OPEN_PERIOD)
    days = sequence(utc_day(joined_at), utc_day(add_micros(left_at, -1)))
    daily_intervals = materialize(
        connections.filter(col("user_id").isNotNull())
        .withColumn("left_at", coalesce(left_at, log_end))
        .filter(joined_at < left_at)
        .withColumn("day", explode(days))
        .select(
            "user_id",
            "day",
            *SOCKET_KEY,
            greatest(joined_at, utc_day_start("day")).alias("start"),
            least(left_at, add_micros(utc_day_start("day"), DAY)).alias("end"),
        )
    )
    with_coverage = with_running_aggregates(
        daily_intervals,
        ["user_id", "day"],
        ["start", *SOCKET_KEY],
        covered_to=preceding_max(col("end")),
    )
    non_overlapping_us = greatest(
        micros_between(greatest("start", "covered_to"), "end"), lit(0)
    )
    return with_coverage.groupBy("user_id", "day").agg(
        F.sum(non_overlapping_us).alias("online_us"),
        count_distinct("url_room").alias("n_rooms"),
    )


def count_unread(
    accepted_frames: DataFrame, connections: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Count the messages posted by others since each user last left each room they connected to.

    ``connections`` must have a ``user_id`` column. The count is zero for users still connected.
    """
    room_ids = rooms.select(col("slug").alias("url_room"), col("id").alias("room_id"))
    last_left_at = when(every(col("left_at").isNotNull()), F.max("left_at"))
    user_rooms = materialize(
        connections.filter(col("user_id").isNotNull())
        .join(room_ids, "url_room")
        .groupBy("user_id", "room_id")
        .agg(last_left_at.alias("last_left_at"))
    )
    posts = materialize(
        accepted_frames.select("frame_id", "room_id", "user_id", "received_at")
    )

    # Explode each row into two partitions: the whole room (null author) and its user in that room.
    author = explode(array(lit(None), "user_id")).alias("author")
    counts_since_leaving = aggregate_as_of(
        user_rooms.select("*", author, coalesce_end_time("last_left_at").alias("at")),
        posts.select("room_id", author, col("received_at").alias("at"), "frame_id"),
        ["room_id", "author"],
        inclusive=True,
        descending=True,
        n_posts=running_count(col("frame_id").isNotNull()),
    )
    sign = when(col("author").isNull(), 1).otherwise(-1)
    return counts_since_leaving.groupBy(user_rooms.columns).agg(
        F.sum(sign * col("n_posts")).alias("n_unread")
    )


def reconnect_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brief disconnects followed by a reconnect, and count the messages missed in each."""
    return find_reconnect_gaps(
        read_accepted_frames(spark, data_dir), read_connections(spark, data_dir)
    )


def user_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily online time, counting concurrent tabs once."""
    log_end = read_table(spark, data_dir, "conn_events").agg(F.max("ts")).scalar()
    return daily_online_time(read_connections_with_users(spark, data_dir), log_end)


def unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each user has missed in each room since last leaving it."""
    return count_unread(
        read_accepted_frames(spark, data_dir),
        read_connections_with_users(spark, data_dir),
        read_table(spark, data_dir, "rooms"),
    )
