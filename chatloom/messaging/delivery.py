"""Message delivery: each accepted frame fans out to every connection open in its ``url_room``.

Deliveries scale as frames times recipients, so they are much larger than the input logs. They are
built only by jobs that return them; delivery metrics use running totals over each room's timeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from chatloom.functions.clock import add_micros
from chatloom.functions.wire import FIELDS, outbound_payload
from chatloom.messaging.connections import OPEN_PERIOD, SOCKET_KEY, read_connections
from chatloom.messaging.frames import read_accepted_frames
from chatloom.messaging.ingest import ingest_frames, to_messages, filter_new_frames
from chatloom.operators.joins import join_summary
from chatloom.operators.ordering import preceding_max, running_count, total
from chatloom.operators.timeline import (
    aggregate_as_of,
    aggregate_at_bounds,
    range_join,
    within_span,
)
from chatloom.rooms.history import HISTORY_LENGTH, extend_histories, build_history_table
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store, Transaction
from chatloom.sources.tables import read_tables

SENT_COLUMNS = ["frame_id", "url_room", "received_at", *FIELDS]
DELIVERY_COLUMNS = ["frame_id", "channel_id", "received_at", *FIELDS]


def store_sent_frames(
    store: Transaction, frames: DataFrame, users: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Ingest new, deduplicated frames and append accepted ones to ``sent_frames`` and ``messages``.

    The message text is joined once for both tables. Returns the rows appended to ``sent_frames``.
    """
    accepted_frames = ingest_frames(store, frames, users, rooms)
    sent_frames = store.append(
        "sent_frames", accepted_frames.select(*SENT_COLUMNS, "id", "room_id", "user_id")
    )
    store.append("messages", to_messages(sent_frames))
    return sent_frames


def fan_out_frames(accepted_frames: DataFrame, connections: DataFrame) -> DataFrame:
    """Return one row per frame and recipient ``channel_id``, including the sender's.

    ``payload`` is the outbound frame, encoded once per message. ``visible`` is false for an empty
    message, which clients do not display. Both inputs should be stored or materialized tables.
    """
    frames = accepted_frames.select(
        "frame_id", "url_room", col("received_at").alias("at"), *FIELDS
    )
    recipients = connections.select(*SOCKET_KEY, *OPEN_PERIOD)
    payload = outbound_payload()
    return (
        range_join(
            recipients, frames, ["url_room"], OPEN_PERIOD, "frame_id", payload=payload
        )
        .withColumnRenamed("at", "received_at")
        .select(*DELIVERY_COLUMNS, (col("message") != "").alias("visible"), "payload")
    )


def delivery_totals(accepted_frames: DataFrame, connections: DataFrame) -> DataFrame:
    """Return delivered and visible frame counts, bytes and last delivery time per connection."""
    size = col("size")
    frames = accepted_frames.select(
        "frame_id", "url_room", "received_at", octet_length("message").alias("size")
    )
    totals = aggregate_at_bounds(
        connections.select(*SOCKET_KEY, *OPEN_PERIOD),
        materialize(frames).withColumn("at", col("received_at")),
        ["url_room"],
        OPEN_PERIOD,
        latest=preceding_max(col("received_at")),
        n_delivered=running_count(size.isNotNull()),
        n_visible=running_count(size > 0),
        n_bytes=total(size),
    )
    last_frame_at = col("latest_at_end")
    return totals.select(
        *SOCKET_KEY,
        *map(within_span, ["n_delivered", "n_visible", "n_bytes"]),
        when(last_frame_at >= col("joined_at"), last_frame_at).alias(
            "last_delivery_at"
        ),
    )


def build_transcripts(
    accepted_frames: DataFrame,
    connections: DataFrame,
    messages: DataFrame,
    rooms: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Build each connection's transcript: the room history at join time, then live messages."""
    accepted_frames = materialize(accepted_frames.select(SENT_COLUMNS))
    connections = connections.select(*SOCKET_KEY, *OPEN_PERIOD)
    line_struct = struct("position", "username", "content", "date_added")
    histories = (
        extend_histories(build_history_table(messages, rooms, users), accepted_frames)
        .groupBy(col("slug").alias("url_room"))
        .agg(collect_list(line_struct).alias("lines"))
    )

    # A room's history at any point in time is a prefix of its final history.
    recipients = materialize(
        join_summary(connections, histories, "url_room", "left")
        .withColumn(
            "lines", F.filter("lines", lambda line: line.date_added < col("joined_at"))
        )
        .withColumn("n_history", zeroifnull(array_size("lines")))
    )
    history_lines = recipients.select(*SOCKET_KEY, inline("lines")).select(
        *SOCKET_KEY, "position", lit("history").alias("origin"), "username", "content"
    )
    visible_frames = accepted_frames.filter(col("message") != "").select(
        "frame_id", "url_room", col("received_at").alias("at"), "username", "message"
    )
    live_lines = range_join(
        recipients.drop("lines"), visible_frames, ["url_room"], OPEN_PERIOD, "frame_id"
    )
    return history_lines.union(
        live_lines.select(
            *SOCKET_KEY,
            col("n_history") + col("nth"),
            lit("live"),
            "username",
            "message",
        )
    )


def count_hidden_history(
    accepted_frames: DataFrame,
    connections: DataFrame,
    messages: DataFrame,
    rooms: DataFrame,
) -> DataFrame:
    """Count the messages preceding each connection, and how many exceed ``HISTORY_LENGTH``.

    Connections to nonexistent rooms are excluded.
    """
    room_ids = rooms.select(col("slug").alias("url_room"), col("id").alias("room_id"))
    connect_events = materialize(
        connections.join(room_ids, "url_room").select(
            *SOCKET_KEY, "room_id", col("joined_at").alias("at")
        )
    )
    # Most messages predate all connections. Clamp them to pre-aggregate before the shuffle.
    time_floor = connect_events.agg(add_micros(F.min("at"), -1)).scalar()
    message_counts = (
        messages.select("room_id", "date_added")
        .union(accepted_frames.select("room_id", "received_at"))
        .select("room_id", greatest("date_added", time_floor).alias("at"))
        .groupBy("room_id", "at")
        .count()
    )
    prior_counts = aggregate_as_of(
        connect_events,
        materialize(message_counts),
        ["room_id"],
        inclusive=False,
        n_before=total(col("count")),
    )
    n_hidden = greatest(col("n_before") - HISTORY_LENGTH, lit(0))
    return prior_counts.select(
        *SOCKET_KEY,
        col("at").alias("joined_at"),
        "n_before",
        n_hidden.alias("n_hidden"),
    )


def message_fanout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each accepted frame and deliver it to every connection open in its socket's room.

    ``deliveries`` and ``messages`` are committed in one transaction, so readers never see a
    delivery without its message. Reruns store only new frames. Deliveries are fully recomputed
    from ``sent_frames``, since late-arriving socket events can change any of them.
    """
    frames, users, rooms = read_tables(spark, data_dir, "frames", "users", "rooms")
    with Store(spark, output_dir).transaction() as store:
        store_sent_frames(store, filter_new_frames(store, frames), users, rooms)
        deliveries = fan_out_frames(
            store.read("sent_frames"), read_connections(spark, data_dir)
        )
        return store.replace("deliveries", deliveries).drop("payload")


def visible_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries of non-empty messages, which are the ones clients display."""
    visible_frames = read_accepted_frames(spark, data_dir).filter(col("message") != "")
    deliveries = fan_out_frames(
        materialize(visible_frames.select(SENT_COLUMNS)),
        read_connections(spark, data_dir),
    )
    return deliveries.select(DELIVERY_COLUMNS)


def connection_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outbound traffic per socket, for capacity planning."""
    return delivery_totals(
        read_accepted_frames(spark, data_dir), read_connections(spark, data_dir)
    )


def room_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the transcript displayed to each connection, one row per line."""
    return build_transcripts(
        read_accepted_frames(spark, data_dir),
        read_connections(spark, data_dir),
        *read_tables(spark, data_dir, "messages", "rooms", "users"),
    )


def history_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the earlier messages omitted from each connection's room page by the history limit."""
    return count_hidden_history(
        read_accepted_frames(spark, data_dir),
        read_connections(spark, data_dir),
        *read_tables(spark, data_dir, "messages", "rooms"),
    )
