"""Incrementally refresh the stored room histories after deletions, for affected rooms only."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chatloom.operators.incremental import hash_partition, upsert
from chatloom.plans.deletion import find_deletion_targets, exclude_deleted_messages
from chatloom.rooms.history import get_oldest_per_room
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store, Transaction
from chatloom.sources.tables import read_tables

HISTORIES_TABLE = "room_histories"


def diff_history_positions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the messages ``removed``, ``added`` or ``moved`` between two history snapshots."""
    before = old.select("room_id", "id", col("position").alias("old_position"))
    after = new.select("room_id", "id", col("position").alias("new_position"))
    change_type = (
        when(col("new_position").isNull(), "removed")
        .when(col("old_position").isNull(), "added")
        .otherwise("moved")
    )
    return (
        before.join(after, ["room_id", "id"], "full")
        .filter(~col("old_position").eqNullSafe(col("new_position")))
        .select(
            "room_id", "id", change_type.alias("change"), "old_position", "new_position"
        )
    )


def rebuild_histories(
    messages: DataFrame, room_ids: DataFrame, deletions: Mapping[str, DataFrame]
) -> DataFrame:
    """Recompute the histories of ``room_ids``, excluding messages of deleted rooms and users."""
    keys = messages.drop("content").join(room_ids, "room_id", "left_semi")
    # Materializing drops the partitioning by room, so each task computes a partial top-N over its
    # share of a large room.
    oldest = get_oldest_per_room(materialize(exclude_deleted_messages(keys, deletions)))
    return oldest.join(messages.select("id", "content"), "id").select(
        *messages.columns, "position"
    )


def refresh_histories(
    store: Transaction, messages: DataFrame, deletions: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply deletions to the stored histories, and return the changes.

    Only rooms whose history contains a deleted message are recomputed, and only their partitions
    are rewritten. The changes are also appended to ``history_changes``.
    """
    histories = store.read(HISTORIES_TABLE)
    affected_rooms = materialize(
        histories.join(deletions["user"], "user_id", "left_semi")
        .select("room_id")
        .union(deletions["room"].select("room_id"))
        .distinct()
    )
    old = materialize(histories.join(affected_rooms, "room_id", "left_semi"))
    new = materialize(rebuild_histories(messages, affected_rooms, deletions))
    upsert(
        store, HISTORIES_TABLE, hash_partition(store, "room_id"), ["room_id"], new, old
    )
    return store.append("history_changes", diff_history_positions(old, new))


def history_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the room histories table after deletions, and return the changes.

    The table is first built from the exports if it is missing from the output directory.
    Reapplying the same deletions produces no changes.
    """
    messages, rooms, users, delete_requests = read_tables(
        spark, data_dir, "messages", "rooms", "users", "delete_requests"
    )
    output = Store(spark, output_dir)
    room_ids = rooms.select(col("id").alias("room_id"))
    with output.transaction() as store:
        if HISTORIES_TABLE not in store:
            histories = get_oldest_per_room(messages).join(
                room_ids, "room_id", "left_semi"
            )
            store.replace_partitions(
                HISTORIES_TABLE, histories, hash_partition(store, "room_id")
            )
    with output.transaction() as store:
        parents = {"room": rooms, "user": users}
        deletions = {
            kind: materialize(
                find_deletion_targets(delete_requests, parents[kind], kind)
            )
            for kind in parents
        }
        return refresh_histories(store, messages, deletions)
