"""Cascading deletes of rooms and accounts, including their messages.

A ``kind`` is ``room`` or ``user``. Only existing rooms and users can be deleted: a request for an
id that is already missing does not affect the messages that reference it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from chatloom.operators.incremental import filter_new_records
from chatloom.sources.store import Store, Transaction
from chatloom.sources.tables import link_tables, read_table, read_tables

KINDS = ("room", "user")
# For each kind, the tables to delete from (besides messages) and the column holding the parent id.
_PARENT_KEY_COLUMNS = {
    "room": {"rooms": "id"},
    "user": {"users": "id", "sessions": "user_id"},
}


def find_deletion_targets(
    delete_requests: DataFrame, parents: DataFrame, kind: str
) -> DataFrame:
    """Return the ``<kind>_id`` and earliest ``deleted_at`` of each existing parent to delete.

    Materialize the result before joining it to the messages. Spark then knows its size and can
    broadcast it when it is small, which avoids shuffling the messages.
    """
    key = f"{kind}_id"
    earliest_requests = delete_requests.groupBy(key).agg(
        F.min("requested_at").alias("deleted_at")
    )
    return earliest_requests.join(parents.select(col("id").alias(key)), key)


def exclude_ids(df: DataFrame, id_col: str, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose ``id_col`` value appears in the first column of ``excluded_ids``."""
    ids = excluded_ids.select(col(excluded_ids.columns[0]).alias(id_col))
    return df.join(ids, id_col, "left_anti").select(df.columns)


def record_delete_requests(
    store: Transaction, delete_requests: DataFrame, kind: str
) -> DataFrame:
    """Append the deletion targets to ``deleted_<kind>s`` and return them.

    Requests for ids that were never in the store are logged once in ``rejected_<kind>_deletions``.
    """
    key = f"{kind}_id"
    deleted_table = f"deleted_{kind}s"
    rejected_table = f"rejected_{kind}_deletions"
    targets = store.append(
        deleted_table,
        find_deletion_targets(delete_requests, store.read(f"{kind}s"), kind),
    )
    requests_for_kind = delete_requests.filter(col(key).isNotNull())
    unmatched_requests = exclude_ids(
        filter_new_records(
            store, rejected_table, requests_for_kind, ["delete_id"], "requested_at"
        ),
        key,
        store.read(deleted_table),
    )
    store.append(
        rejected_table, unmatched_requests.withColumn("status", lit(f"unknown_{kind}"))
    )
    return targets


def exclude_deleted_messages(
    messages: DataFrame, deleted_by_kind: Mapping[str, DataFrame]
) -> DataFrame:
    """Drop messages that belong to a deleted room or user."""
    for kind, ids in deleted_by_kind.items():
        messages = exclude_ids(messages, f"{kind}_id", ids)
    return messages


def remove_parents(
    store: Transaction, deleted_by_kind: Mapping[str, DataFrame]
) -> None:
    """Delete rooms, users and user sessions, and null out deleted usernames in signup outcomes."""
    for kind, ids in deleted_by_kind.items():
        if not store.is_linked(f"{kind}s") and ids.isEmpty():
            continue
        for table, id_col in _PARENT_KEY_COLUMNS[kind].items():
            if table in store:
                store.replace(table, exclude_ids(store.read(table), id_col, ids))
        if kind == "user" and "signup_outcomes" in store:
            # Keep the row so that a rerun does not process the same signup again.
            outcomes = store.read("signup_outcomes")
            redacted_username = when(col("deleted_at").isNull(), col("username"))
            joined = outcomes.join(ids.toDF("id", "deleted_at"), "id", "left")
            store.replace(
                "signup_outcomes",
                joined.withColumn("username", redacted_username)[outcomes.columns],
            )


def store_deletions(
    store: Transaction, delete_requests: DataFrame, *kinds: str
) -> None:
    """Apply delete requests by rewriting the store's parent tables and messages.

    Both are published in the same version, so readers never see a parent deleted before its
    messages. Tables the store has already written are left unchanged if there is nothing to delete.
    """
    deleted_by_kind = {
        kind: record_delete_requests(store, delete_requests, kind) for kind in kinds
    }
    if store.is_linked("messages") or not all(
        ids.isEmpty() for ids in deleted_by_kind.values()
    ):
        store.replace(
            "messages",
            exclude_deleted_messages(store.read("messages"), deleted_by_kind),
        )
    remove_parents(store, deleted_by_kind)


def preview_deletions(
    rooms: DataFrame, users: DataFrame, messages: DataFrame, delete_requests: DataFrame
) -> DataFrame:
    """Return the message count of every room and user, and whether its deletion was requested."""

    def compute_impact(kind: str, parents: DataFrame) -> DataFrame:
        parent_id = col(f"{kind}_id").alias("id")
        message_counts = messages.groupBy(parent_id).agg(count("*").alias("n_messages"))
        requested_ids = delete_requests.select(
            parent_id, lit(True).alias("requested")
        ).distinct()
        return (
            parents.join(message_counts, "id", "left")
            .join(requested_ids, "id", "left")
            .select(lit(kind).alias("kind"), "id", "n_messages", "requested")
            .fillna({"n_messages": 0, "requested": False})
        )

    return compute_impact("room", rooms).union(compute_impact("user", users))


def _cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: str
) -> DataFrame:
    with Store(spark, output_dir).transaction() as store:
        link_tables(store, data_dir, f"{kind}s", "messages")
        store_deletions(store, read_table(spark, data_dir, "delete_requests"), kind)
    return store.read("messages")


def room_delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested rooms and their messages, and return the remaining messages."""
    return _cascade_delete(spark, data_dir, output_dir, "room")


def user_delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested accounts and their messages, and return the remaining messages."""
    return _cascade_delete(spark, data_dir, output_dir, "user")


def delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that deleting each room or user would remove."""
    return preview_deletions(
        *read_tables(spark, data_dir, "rooms", "users", "messages", "delete_requests")
    )
