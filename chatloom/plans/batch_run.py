"""Nightly batch job that applies all pending logs to the store in stages.

Each stage commits to a draft that is not visible to readers. An interrupted run resumes from its
draft after the last completed stage. The result is validated, then published atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from chatloom.accounts.signups import store_signups
from chatloom.messaging.ingest import store_frames, filter_new_frames
from chatloom.operators.ids import get_max_id
from chatloom.plans.deletion import KINDS, store_deletions
from chatloom.plans.integrity import (
    find_duplicate_keys,
    find_missing_parents,
    require_no_violations,
)
from chatloom.rooms.changes import store_room_changes
from chatloom.rooms.directory import with_room_activity
from chatloom.sources.schemas import STORE_TABLES
from chatloom.sources.store import Snapshot, Store, Transaction
from chatloom.sources.tables import check_schemas, link_tables, read_table, read_tables

LOGS = ("signups", "common_passwords", "room_changes", "frames", "delete_requests")


def _get_id_offset(store: Snapshot, data_dir: str, kind: str) -> int:
    """Return the highest room or user id, including references in messages and deletions.

    Both past and pending deletions count, so that new ids do not collide with either.
    """
    key = f"{kind}_id"
    references = [
        store.read("messages"),
        read_table(store.spark, data_dir, "delete_requests"),
    ]
    if f"deleted_{kind}s" in store:
        references.append(store.read(f"deleted_{kind}s"))
    return get_max_id(store.read(f"{kind}s"), *(df.select(key) for df in references))


def _initialize_store(store: Transaction, data_dir: str) -> None:
    link_tables(store, data_dir, *STORE_TABLES)


def _register_users(store: Transaction, data_dir: str) -> None:
    signups, common_passwords = read_tables(
        store.spark, data_dir, "signups", "common_passwords"
    )
    store_signups(
        store, signups, common_passwords, _get_id_offset(store, data_dir, "user")
    )


def _apply_room_changes(store: Transaction, data_dir: str) -> None:
    changes = read_table(store.spark, data_dir, "room_changes")
    store_room_changes(
        store, store.read("rooms"), changes, _get_id_offset(store, data_dir, "room")
    )


def _ingest_frames(store: Transaction, data_dir: str) -> None:
    frames = filter_new_frames(store, read_table(store.spark, data_dir, "frames"))
    store_frames(store, frames, store.read("users"), store.read("rooms"))


def _apply_delete_requests(store: Transaction, data_dir: str) -> None:
    store_deletions(store, read_table(store.spark, data_dir, "delete_requests"), *KINDS)


STAGES = (
    _initialize_store,
    _register_users,
    _apply_room_changes,
    _ingest_frames,
    _apply_delete_requests,
)


def validate_before_publish(before: Snapshot, after: Snapshot) -> None:
    """Raise ``IntegrityError`` if ``after`` has duplicate keys or newly orphaned messages.

    An orphan is new if its parent was removed, or the message itself was added, since ``before``.
    """
    tables = {table: after.read(table) for table in STORE_TABLES}
    require_no_violations(find_duplicate_keys(tables), "duplicate keys")
    messages = tables["messages"]
    new_messages = messages.filter(col("id") > get_max_id(before.read("messages")))
    for kind in KINDS:
        key, parents = f"{kind}_id", tables[f"{kind}s"]
        deleted_ids = (
            before.read(f"{kind}s")
            .join(parents, "id", "left_anti")
            .select("id")
            .toDF(key)
        )
        orphaned_by_deletion = messages.select(key).join(deleted_ids, key, "left_semi")
        orphaned = orphaned_by_deletion.union(
            find_missing_parents(new_messages, key, parents)
        )
        require_no_violations(orphaned, "newly orphaned messages")


def apply_pending_logs(output: Store, data_dir: str, attempt: str) -> Snapshot:
    """Run the remaining stages and publish the result as the store's next version."""
    version = output.version() + 1
    draft = output.draft(attempt)
    # A draft's first version is the published store; each completed stage adds one version.
    for stage in STAGES[draft.version() - 1 :]:
        with draft.transaction() as store:
            stage(store, data_dir)
    baseline = draft.snapshot(2)
    result = draft.snapshot()
    validate_before_publish(before=baseline, after=result)
    output.publish(result, version)
    return result


def build_room_report(
    rooms: DataFrame, messages: DataFrame, new_messages: DataFrame
) -> DataFrame:
    """Return each room's total and new message counts, author count and last message time."""
    new_counts = new_messages.groupBy(col("room_id").alias("id")).agg(
        count("*").alias("n_new")
    )
    return (
        with_room_activity(rooms, messages)
        .join(new_counts, "id", "left")
        .select(
            "slug",
            "name",
            "n_messages",
            zeroifnull("n_new").alias("n_new"),
            "n_authors",
            col("last_at").alias("last_message_at"),
        )
    )


def chat_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    attempt: str = "first",
) -> DataFrame:
    """Apply all pending signups, room changes, frames and deletions, and return a room report.

    The first run starts from the exports in ``data_dir``; later runs start from ``output_dir``.
    An unpublished run is resumed. Pass a new ``attempt`` name to restart it from scratch instead.
    """
    check_schemas(spark, data_dir, *STORE_TABLES, *LOGS)
    store = apply_pending_logs(Store(spark, output_dir), data_dir, attempt)
    messages = store.read("messages")
    first_new_id = store.read("frame_outcomes").agg(F.min("id")).scalar()
    return build_room_report(
        store.read("rooms"), messages, messages.filter(col("id") >= first_new_id)
    )
