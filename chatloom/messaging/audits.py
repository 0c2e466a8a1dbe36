"""Security audits of the frames accepted by the socket endpoint.

The endpoint requires no authentication, trusts the author and room in the payload, and lets
browsers render live messages unescaped. These jobs measure the resulting exposure.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from chatloom.messaging.connections import (
    SOCKET_KEY,
    read_connections,
    read_connections_with_users,
    with_open_connection_count,
)
from chatloom.messaging.frames import read_accepted_frames
from chatloom.operators.joins import join_summary
from chatloom.sources.scratch import materialize


def is_misrouted() -> Column:
    """Return whether a frame's payload ``room`` differs from its socket's ``url_room``."""
    return col("room") != col("url_room")


def has_markup() -> Column:
    """Return whether a browser would parse part of a frame's message as an HTML tag."""
    return col("message").rlike("<[A-Za-z/!]")


def find_misrouted(accepted_frames: DataFrame, connections: DataFrame) -> DataFrame:
    """Find frames stored in one room but delivered to another, with open connections in each."""
    frame_events = accepted_frames.filter(is_misrouted()).select(
        "frame_id",
        col("url_room").alias("shown_in"),
        "room",
        col("received_at").alias("at"),
        explode(array("url_room", "room")).alias("url_room"),
    )
    is_delivery_room = col("url_room") == col("shown_in")
    return (
        with_open_connection_count(frame_events, connections)
        .groupBy("frame_id", "shown_in", "room")
        .agg(
            F.max(when(is_delivery_room, col("n_open"))).alias("n_reached"),
            F.max(when(~is_delivery_room, col("n_open"))).alias("n_bypassed"),
        )
        .withColumnRenamed("shown_in", "url_room")
    )


def find_markup(accepted_frames: DataFrame, connections: DataFrame) -> DataFrame:
    """Find frames containing HTML markup, flagging script tags and counting recipients."""
    frame_events = accepted_frames.filter(has_markup()).select(
        "frame_id",
        "url_room",
        "user_id",
        col("message").rlike("(?i)<script").alias("has_script"),
        col("received_at").alias("at"),
    )
    return (
        with_open_connection_count(frame_events, connections)
        .drop("at")
        .withColumnRenamed("n_open", "n_recipients")
    )


def find_impersonations(
    accepted_frames: DataFrame, connections: DataFrame
) -> DataFrame:
    """Find frames whose claimed author differs from the sending connection's ``user_id``."""
    claimed_authors = accepted_frames.select(
        "frame_id", *SOCKET_KEY, col("user_id").alias("claimed_user_id")
    )
    verdict = (
        when(col("joined_at").isNull(), "no_connection")
        .when(col("user_id").isNull(), "anonymous")
        .otherwise("other_user")
    )
    return (
        join_summary(claimed_authors, connections, SOCKET_KEY, "left")
        .filter(~col("user_id").eqNullSafe(col("claimed_user_id")))
        .select(
            "frame_id",
            verdict.alias("verdict"),
            "claimed_user_id",
            col("user_id").alias("session_user_id"),
        )
    )


def anonymous_exposure(accepted_frames: DataFrame, connections: DataFrame) -> DataFrame:
    """Count the frames delivered to at least one anonymous connection, per room.

    A connection is anonymous if its ``user_id`` is null. Rooms without any are omitted.
    """
    connections = materialize(connections)
    is_anonymous = col("user_id").isNull()
    connection_counts = (
        connections.groupBy("url_room")
        .agg(
            count("*").alias("n_connections"),
            count_if(is_anonymous).alias("n_anonymous"),
        )
        .filter(col("n_anonymous") > 0)
    )
    frame_events = accepted_frames.select(
        "frame_id", "url_room", col("received_at").alias("at")
    )
    frame_counts = (
        with_open_connection_count(frame_events, connections.filter(is_anonymous))
        .groupBy("url_room")
        .agg(
            count("*").alias("n_frames"), count_if(col("n_open") > 0).alias("n_exposed")
        )
    )
    return connection_counts.join(frame_counts, "url_room", "left").fillna(
        0, ["n_frames", "n_exposed"]
    )


def misrouted_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were stored in one room but shown live in another."""
    misrouted = read_accepted_frames(spark, data_dir, only=is_misrouted())
    return find_misrouted(misrouted, read_connections(spark, data_dir))


def markup_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live messages containing markup, and count the sockets that received each one."""
    markup_frames = read_accepted_frames(spark, data_dir, only=has_markup())
    return find_markup(markup_frames, read_connections(spark, data_dir))


def impersonation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted messages whose claimed author was not logged in on the sending socket."""
    return find_impersonations(
        read_accepted_frames(spark, data_dir),
        read_connections_with_users(spark, data_dir),
    )


def unauthenticated_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages delivered to unauthenticated sockets, per room."""
    return anonymous_exposure(
        read_accepted_frames(spark, data_dir),
        read_connections_with_users(spark, data_dir),
    )
