"""Build connection intervals (socket, room, open period and user) from socket events.

A connection is open over the half-open interval ``[joined_at, left_at)``; ``left_at`` is null if it
never closed. Its room need not exist. Functions that take connections may scan them several times,
so the input should be materialized, as the output of ``build_connections`` is.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from chatloom.accounts.logins import validate_sessions
from chatloom.functions.clock import coalesce_end_time
from chatloom.functions.routes import group_name
from chatloom.operators.ordering import with_running_aggregates, total
from chatloom.operators.timeline import aggregate_as_of
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_table, read_tables

SOCKET_KEY = ["channel_id", "url_room"]
OPEN_PERIOD = ("joined_at", "left_at")

DEFAULT_SNAPSHOT_TIME = datetime(2025, 4, 8, 19, tzinfo=UTC)


def build_connections(conn_events: DataFrame) -> DataFrame:
    """Build one connection per socket with a connect event, keeping its minimum ``session_key``.

    The interval runs from the socket's earliest connect to its earliest disconnect at or after
    that time. The result is materialized.
    """
    ts, joined_at = col("ts"), col("joined_at")
    is_disconnect = col("action") == "disconnect"
    sockets = materialize(
        conn_events.groupBy(SOCKET_KEY).agg(
            F.min(when(col("action") == "connect", ts)).alias("joined_at"),
            F.min(when(is_disconnect, ts)).alias("first_left_at"),
            F.max(when(is_disconnect, ts)).alias("last_left_at"),
            F.min("session_key").alias("session_key"),
        )
    ).filter(joined_at.isNotNull())

    # Only the rare sockets with disconnects both before and after their connect need a second pass.
    is_ambiguous = (coalesce_end_time("first_left_at") < joined_at) & (
        joined_at <= col("last_left_at")
    )
    left_at = when(col("first_left_at") >= joined_at, col("first_left_at")).alias(
        "left_at"
    )
    unambiguous = sockets.filter(~is_ambiguous).select(
        *SOCKET_KEY, joined_at, left_at, "session_key"
    )
    if sockets.filter(is_ambiguous).isEmpty():
        return unambiguous
    disambiguated = (
        materialize(sockets.filter(is_ambiguous))
        .join(conn_events.filter(is_disconnect).select(*SOCKET_KEY, ts), SOCKET_KEY)
        .filter(ts >= joined_at)
        .groupBy(*SOCKET_KEY, joined_at, "session_key")
        .agg(F.min(ts).alias("left_at"))
    )
    return unambiguous.unionByName(materialize(disambiguated))


def resolve_connection_users(
    conn_events: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Build connections with the ``user_id`` logged in at connect time, or null if anonymous."""
    validated = validate_sessions(
        build_connections(conn_events), "joined_at", sessions, users
    )
    return validated.select(*SOCKET_KEY, *OPEN_PERIOD, "user_id")


def read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build connections from the socket events in ``data_dir``."""
    return build_connections(read_table(spark, data_dir, "conn_events"))


def read_connections_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build connections from the socket events in ``data_dir`` and resolve their users."""
    return resolve_connection_users(
        *read_tables(spark, data_dir, "conn_events", "sessions", "users")
    )


def _connection_deltas(connections: DataFrame) -> DataFrame:
    """Emit a ``step`` of +1 per connect and -1 per disconnect, with the event time in ``at``."""
    deltas = array(
        struct(col("joined_at").alias("at"), lit(1).alias("step")),
        struct(col("left_at").alias("at"), lit(-1).alias("step")),
    )
    return connections.select(*SOCKET_KEY, inline(deltas)).filter(col("at").isNotNull())


def with_open_connection_count(events: DataFrame, connections: DataFrame) -> DataFrame:
    """Add ``n_open``, the count of open connections in ``url_room`` as of ``at``.

    Uses a running total to avoid joining each event to every open connection.
    """
    events = materialize(events)
    deltas = _connection_deltas(connections)
    return aggregate_as_of(
        events, deltas, ["url_room"], inclusive=True, n_open=total(col("step"))
    )


def open_connections_at(conn_events: DataFrame, moment: datetime) -> DataFrame:
    """Return the connections open at ``moment``, with their delivery group."""
    events_as_of = conn_events.filter(col("ts") <= moment)
    return (
        build_connections(events_as_of)
        .filter(col("left_at").isNull())
        .select(group_name("url_room").alias("group_name"), "channel_id", "joined_at")
    )


def peak_concurrency(connections: DataFrame) -> DataFrame:
    """Return each room's peak concurrency, first peak time, and total and unclosed connections."""
    # Sort disconnects before connects at equal timestamps so the peak is not overstated.
    order_by = ["at", "step", "channel_id"]
    running_counts = with_running_aggregates(
        _connection_deltas(connections),
        ["url_room"],
        order_by,
        n_open=total(col("step")),
    )
    room_stats = running_counts.groupBy("url_room").agg(
        count_if(col("step") > 0).alias("n_connections"),
        F.max("n_open").alias("peak"),
        min_by("at", struct(-col("n_open"), "at")).alias("peak_at"),
        F.sum("step").alias("n_unclosed"),
    )
    return room_stats.withColumn("peak_at", when(col("peak") > 0, col("peak_at")))


def drop_zero_length_connections(connections: DataFrame) -> DataFrame:
    """Drop connections that opened and closed at the same timestamp."""
    return connections.filter(col("joined_at") < coalesce_end_time("left_at"))


def membership_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each socket's connect with its disconnect."""
    return read_connections(spark, data_dir).drop("session_key")


def room_members_at(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_SNAPSHOT_TIME
) -> DataFrame:
    """List the connections in each room's delivery group at a point in time."""
    return open_connections_at(read_table(spark, data_dir, "conn_events"), moment)


def room_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each room's peak number of concurrent connections and when it occurred."""
    return peak_concurrency(read_connections(spark, data_dir))
