"""Streaming jobs that track room membership and fan out messages to members.

A socket is a member from a connect until its next disconnect, and may rejoin later; the ``stays``
table holds these membership intervals. On timestamp ties, connects apply first, then disconnects,
then frames. State is one row per socket rather than one set per room, so a large room is spread
across many tasks and a late event affects only its own socket.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from chatloom.functions.clock import coalesce_end_time, utc_day
from chatloom.messaging.connections import SOCKET_KEY
from chatloom.messaging.delivery import (
    DELIVERY_COLUMNS,
    fan_out_frames,
    store_sent_frames,
)
from chatloom.operators.incremental import (
    Period,
    record_corrections,
    read_with_corrections,
    upsert,
)
from chatloom.operators.joins import join_summary
from chatloom.operators.ordering import with_running_aggregates, total
from chatloom.sources.schemas import get_column_names
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Transaction
from chatloom.sources.tables import read_tables
from chatloom.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

EVENT_KEY = ["url_room", "channel_id", "action", "ts"]
DELIVERY_KEY = ["frame_id", "channel_id", "received_at"]


def track_sockets(conn_events: DataFrame) -> DataFrame:
    """Emit each updated socket with all its ``events`` and, in ``before``, those of prior batches."""
    batch_event = struct(struct("ts", "action").alias("event"), "batch")
    previous = F.filter("arrivals", lambda x: x["batch"] != col("batch"))
    return (
        conn_events.filter(col("action").isin("connect", "disconnect"))
        .select(EVENT_KEY)
        .dropDuplicates()
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        .withColumn("batch", current_timestamp())
        .groupBy(SOCKET_KEY)
        .agg(sort_array(collect_list(batch_event)).alias("arrivals"))
        .withColumn("batch", current_timestamp())
        .select(
            *SOCKET_KEY,
            col("arrivals.event").alias("events"),
            previous["event"].alias("before")
        )
    )


def _membership_changes(events_col: str) -> Column:
    """Filter a socket's sorted events to state transitions: alternating connects and disconnects."""

    def is_transition(event: Column, index: Column) -> Column:
        previous_action = get(events_col, index - 1)["action"]
        return event["action"] != coalesce(previous_action, lit("disconnect"))

    return F.filter(events_col, is_transition)


def _membership_intervals(changes_col: str) -> Column:
    def to_interval(change: Column, index: Column) -> Column:
        bounds = change["ts"].alias("joined_at"), get(changes_col, index + 1)[
            "ts"
        ].alias("left_at")
        return when(index % 2 == 0, struct(*bounds))

    return array_compact(transform(changes_col, to_interval))


def _with_membership_changes(sockets: DataFrame) -> DataFrame:
    return sockets.withColumns(
        {"new": _membership_changes("events"), "old": _membership_changes("before")}
    )


def report_membership_changes(store: Transaction, sockets: DataFrame) -> None:
    """Record each event that changes a room's membership exactly once in ``membership_changes``."""
    sockets, added = _with_membership_changes(sockets), array_except("new", "old")

    def explode_events(events: Column) -> DataFrame:
        return sockets.select(*SOCKET_KEY, inline(events)).select(EVENT_KEY)

    store.append("membership_changes", explode_events(array_except(added, "before")))
    reinstated = explode_events(array_intersect(added, "before"))
    retracted = explode_events(array_except("old", "new"))
    if not reinstated.union(retracted).isEmpty():
        record_corrections(
            store, "membership_changes", EVENT_KEY, reinstated, retracted
        )


def with_member_counts(changes: DataFrame) -> DataFrame:
    """Add ``n_members``, the room's running member count after each change."""
    delta = when(col("action") == "connect", 1).otherwise(-1)
    return with_running_aggregates(
        changes, ["url_room"], ["ts", "action", "channel_id"], n_members=total(delta)
    )


def update_membership_intervals(store: Transaction, sockets: DataFrame) -> None:
    """Upsert membership intervals into ``stays`` and correct deliveries of frames already sent."""
    changed_from = array_min(array_except("events", "before"))["ts"].alias(
        "changed_from"
    )

    def diff_intervals(left_col: str, right_col: str) -> DataFrame:
        intervals = array_except(
            _membership_intervals(left_col), _membership_intervals(right_col)
        )
        return _with_membership_changes(sockets).select(
            *SOCKET_KEY, changed_from, inline(intervals)
        )

    added = diff_intervals("new", "old")
    removed = diff_intervals("old", "new")
    partition_col = coalesce(utc_day("left_at").cast("string"), lit("open")).alias(
        "ended"
    )
    updates = added.drop("changed_from")
    deletes = removed.drop("changed_from")
    upsert(store, "stays", partition_col, [*SOCKET_KEY, "joined_at"], updates, deletes)
    if "sent_frames" in store:
        _correct_deliveries(store, added, removed)


def _correct_deliveries(
    store: Transaction, added: DataFrame, removed: DataFrame
) -> None:
    rooms = (
        added.union(removed)
        .groupBy("url_room")
        .agg(F.min("changed_from").alias("changed_from"))
    )
    period = Period.of(rooms, "changed_from").onwards()
    sent = store.read("sent_frames").filter(period.holds("received_at"))
    affected_frames = materialize(
        join_summary(sent, rooms, "url_room").filter(
            col("received_at") >= col("changed_from")
        )
    )
    if affected_frames.isEmpty():
        return

    def compute_deliveries(intervals: DataFrame) -> DataFrame:
        clipped = intervals.withColumn(
            "joined_at", greatest("joined_at", "changed_from")
        )
        non_empty = clipped.filter(col("joined_at") < coalesce_end_time("left_at"))
        return materialize(fan_out_frames(affected_frames, non_empty))

    recorded = compute_deliveries(removed)
    expected = compute_deliveries(added)
    missing = expected.join(recorded, DELIVERY_KEY, "left_anti")
    retracted = recorded.join(expected, DELIVERY_KEY, "left_anti")
    record_corrections(store, "deliveries", DELIVERY_KEY, missing, retracted)


def store_and_deliver(
    store: Transaction, frames: DataFrame, users: DataFrame, rooms: DataFrame
) -> None:
    """Store new frames as messages and append ``deliveries`` for the members as of event time."""
    sent = store_sent_frames(store, frames, users, rooms)
    period = Period.of(sent, "received_at").onwards()
    members = store.read("stays").filter(
        col("left_at").isNull() | period.holds("left_at")
    )
    store.append("deliveries", fan_out_frames(sent, members))


def stream_membership(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Track each room's active connections and report every change with the new member count.

    Counts are computed at read time, so a late event never rewrites another socket's rows.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    store = job.run(track_sockets(job.source("conn_events")), report_membership_changes)
    return with_member_counts(read_with_corrections(store, "membership_changes"))


def stream_fanout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Store each accepted frame and deliver it exactly once to the members of its socket's room."""

    def process_batch(store: Transaction, batch: DataFrame) -> None:
        is_frame = col("frame_id").isNotNull()
        update_membership_intervals(store, batch.filter(~is_frame))
        frames = batch.filter(is_frame).select(get_column_names("frames"))
        store_and_deliver(
            store, frames, *read_tables(spark, data_dir, "users", "rooms")
        )

    job = StreamJob(spark, data_dir, output_dir, pace)
    frames = job.source("frames").dropDuplicates(["frame_id"])
    combined = frames.unionByName(
        track_sockets(job.source("conn_events")), allowMissingColumns=True
    )
    return read_with_corrections(job.run(combined, process_batch), "deliveries").select(
        DELIVERY_COLUMNS
    )
