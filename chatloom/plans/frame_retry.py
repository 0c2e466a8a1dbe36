"""Retry frames that referenced an account or a room before it existed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatloom.accounts.signups import store_signups
from chatloom.messaging.ingest import (
    OUTCOMES_TABLE,
    QUARANTINE_TABLE,
    read_frame_results,
    ingest_log,
    store_frames,
)
from chatloom.operators.ids import get_max_id
from chatloom.rooms.changes import store_room_changes
from chatloom.rooms.history import with_authors, with_slugs
from chatloom.sources.store import Snapshot, Store, Transaction
from chatloom.sources.tables import link_tables, read_tables

RETRIES_TABLE = "frame_retries"


def retry_quarantine(store: Transaction) -> None:
    """Resolve the quarantined frames against the store's current users and rooms.

    Accepted frames become messages and leave the quarantine, so later retries cannot duplicate
    them. ``frame_retries`` keeps each frame's latest outcome.
    """
    quarantined = store.read(QUARANTINE_TABLE)
    store.replace(QUARANTINE_TABLE, quarantined.limit(0))
    if RETRIES_TABLE in store:
        store.replace(
            RETRIES_TABLE, store.read(RETRIES_TABLE).filter(col("status") == "ok")
        )
    store_frames(
        store,
        quarantined.drop("status"),
        store.read("users"),
        store.read("rooms"),
        RETRIES_TABLE,
    )


def build_retry_report(store: Snapshot) -> DataFrame:
    """Return each initially rejected frame with its old and current status and message, if any."""
    retried = read_frame_results(store, RETRIES_TABLE)
    is_accepted = col("status") == "ok"
    accepted = with_authors(retried.filter(is_accepted), store.read("users"))
    rejected = (
        store.read(OUTCOMES_TABLE)
        .filter(~is_accepted)
        .withColumnRenamed("status", "old_status")
    )
    message_cols = "id", "username", "slug", "content", "date_added"
    return (
        with_slugs(accepted, store.read("rooms"))
        .unionByName(retried.filter(~is_accepted), allowMissingColumns=True)
        .join(rejected.select("frame_id", "old_status"), "frame_id")
        .select("frame_id", "old_status", "status", *message_cols)
    )


def rejected_frame_retry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the frames, apply signups and room changes, then retry the rejected frames."""
    signups, common_passwords, room_changes = read_tables(
        spark, data_dir, "signups", "common_passwords", "room_changes"
    )
    with Store(spark, output_dir).transaction() as store:
        ingest_log(store, data_dir)
        link_tables(store, data_dir, "users", "rooms")
        messages, users, rooms = map(store.read, ("messages", "users", "rooms"))
        max_user_id = get_max_id(users, messages.select("user_id"))
        max_room_id = get_max_id(rooms, messages.select("room_id"))
        store_signups(store, signups, common_passwords, max_user_id)
        store_room_changes(store, rooms, room_changes, max_room_id)
        retry_quarantine(store)
    return build_retry_report(store)
