"""Streaming jobs that keep the messages table and the room histories up to date."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatloom.functions.clock import coalesce_end_time, utc_day
from chatloom.functions.wire import FIELDS
from chatloom.messaging.frames import accept_frames
from chatloom.messaging.ingest import read_frame_results, store_frames
from chatloom.operators.incremental import rewrite_partitions, hash_partition, upsert
from chatloom.operators.joins import semi_join
from chatloom.plans.deletion import (
    KINDS,
    record_delete_requests,
    remove_parents,
    exclude_deleted_messages,
)
from chatloom.rooms.directory import with_room_activity
from chatloom.rooms.history import HISTORY_LENGTH, extend_histories, build_history_table
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Transaction
from chatloom.sources.tables import link_tables, read_table, read_tables
from chatloom.streaming.runner import CATCH_UP, TriggerConfig, StreamJob


def merge_into_histories(store: Transaction, accepted: DataFrame) -> None:
    """Merge accepted frames into ``history_view``. Late-arriving frames can evict newer messages.

    No deduplication state is needed: a duplicate is either already in the view or still too recent.
    """
    view = store.read("history_view")
    # Most frames target rooms whose history is already full, so filter them out before sorting.
    full_rooms = view.filter(col("position") == HISTORY_LENGTH).select(
        col("slug").alias("room"), col("date_added").alias("filled_at")
    )
    accepted = materialize(
        accepted.join(full_rooms, "room", "left")
        .filter(col("received_at") <= coalesce_end_time("filled_at"))
        .select("frame_id", "received_at", *FIELDS)
    )
    current = materialize(semi_join(view, accepted.select(col("room").alias("slug"))))
    merged = extend_histories(current, accepted.join(current, "frame_id", "left_anti"))
    upsert(
        store,
        "history_view",
        hash_partition(store, "slug"),
        ["slug"],
        materialize(merged),
    )


def apply_deletions(
    store: Transaction, delete_requests: DataFrame, source_messages: DataFrame
) -> None:
    """Delete the requested rooms and users, and rewrite the day partitions with their messages.

    The first call writes the remaining ``source_messages`` to the store, partitioned by day.
    """
    deleted_ids = {
        kind: record_delete_requests(store, delete_requests, kind) for kind in KINDS
    }
    day = utc_day("date_added").alias("day")
    if "messages" in store:
        keys = store.read("messages").select("room_id", "user_id", "date_added")
        matches = [
            keys.join(ids, f"{kind}_id", "left_semi")
            for kind, ids in deleted_ids.items()
        ]
        affected = reduce(DataFrame.unionByName, matches)
        rewrite_partitions(
            store,
            "messages",
            day,
            affected,
            lambda df: exclude_deleted_messages(df, deleted_ids),
        )
    else:
        store.replace_partitions(
            "messages", exclude_deleted_messages(source_messages, deleted_ids), day
        )
    remove_parents(store, deleted_ids)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Ingest incoming frames as messages exactly once, quarantining invalid frames.

    Users and rooms are reloaded for every batch. Returns each frame's status and its message.
    """

    def process_batch(store: Transaction, frames: DataFrame) -> None:
        link_tables(store, data_dir, "messages")
        store_frames(store, frames, *read_tables(spark, data_dir, "users", "rooms"))

    job = StreamJob(spark, data_dir, output_dir, pace)
    return read_frame_results(
        job.run(job.source("frames").dropDuplicates(["frame_id"]), process_batch)
    )


def stream_history_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally update each room's 25-message history as new frames arrive."""

    def process_batch(store: Transaction, frames: DataFrame) -> None:
        messages, rooms, users = read_tables(
            spark, data_dir, "messages", "rooms", "users"
        )
        if "history_view" not in store:
            histories = build_history_table(messages, rooms, users)
            store.replace_partitions(
                "history_view", histories, hash_partition(store, "slug")
            )
        merge_into_histories(store, accept_frames(frames, users, rooms))

    job = StreamJob(spark, data_dir, output_dir, pace)
    return job.run(job.source("frames"), process_batch).read("history_view")


def stream_delete_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Cascade room and account deletes as they arrive, and return stats for the remaining rooms."""

    def process_batch(store: Transaction, delete_requests: DataFrame) -> None:
        link_tables(store, data_dir, "rooms", "users")
        apply_deletions(store, delete_requests, read_table(spark, data_dir, "messages"))

    job = StreamJob(spark, data_dir, output_dir, pace)
    store = job.run(job.source("delete_requests"), process_batch)
    rooms = with_room_activity(store.read("rooms"), store.read("messages"))
    return rooms.select(
        col("id").alias("room_id"), "n_messages", "n_authors", "last_at"
    )
