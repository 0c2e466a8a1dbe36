"""Erase deleted accounts' records from sessions, logs and spam labels.

An account's *erasure targets* are its sessions, the requests with those session keys, every event
and frame of a socket that ever used one of those keys, the decodable frames with its username, and
the spam labels on its messages. Timestamps are ignored, and a mention alone is not a match.

Targets are identified on narrow projections. Full rows go through a single anti-join on a non-null
key.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chatloom.messaging.frames import with_decoded_fields
from chatloom.operators.joins import join_summary, semi_join
from chatloom.plans.deletion import exclude_ids
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store
from chatloom.sources.tables import read_table, read_tables

RECEIPTS = "erasure_receipts"
# Maps each table subject to erasure to the receipt column that counts its erased rows.
RECEIPT_COLUMNS = {
    "sessions": "n_sessions",
    "requests": "n_requests",
    "conn_events": "n_conn_events",
    "frames": "n_frames",
    "spam_labels": "n_labels",
}


@dataclass(frozen=True)
class ErasureTargets:
    """The rows to erase from one table.

    ``keys`` has a single column of the table, holding the key values to delete. ``counts`` has
    ``user_id, count`` rows that sum to the number of rows to erase for each account.
    """

    keys: DataFrame
    counts: DataFrame

    def removed_from(self, df: DataFrame) -> DataFrame:
        """Return ``df`` without the target rows, preserving all others, including duplicates."""
        return exclude_ids(df, self.keys.columns[0], self.keys)


def find_accounts_to_erase(users: DataFrame, delete_requests: DataFrame) -> DataFrame:
    """Return ``user_id, username`` of existing accounts, active or not, with a delete request."""
    accounts = users.select(col("id").alias("user_id"), "username")
    return semi_join(accounts, delete_requests.select("user_id"))


def find_erasure_targets(
    accounts: DataFrame, messages: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, ErasureTargets]:
    """Find the erasure targets of ``accounts`` in each table listed in ``RECEIPT_COLUMNS``."""

    def join_owners(
        df: DataFrame, owners: DataFrame, join_key: str, *keys: str
    ) -> DataFrame:
        return df.join(owners, join_key).select(*keys, "user_id")

    def to_targets(df: DataFrame) -> ErasureTargets:
        return ErasureTargets(df.drop("user_id"), df.groupBy("user_id").count())

    sessions = materialize(
        join_owners(tables["sessions"], accounts, "user_id", "session_key")
    )
    requests = materialize(
        join_owners(tables["requests"], sessions, "session_key", "request_id")
    )
    user_messages = join_owners(
        messages.withColumnRenamed("id", "message_id"),
        accounts,
        "user_id",
        "message_id",
    )
    labels = materialize(
        join_owners(tables["spam_labels"], user_messages, "message_id", "message_id")
    )

    events = tables["conn_events"]
    frames = tables["frames"]
    sockets = materialize(
        join_owners(events, sessions, "session_key", "channel_id").distinct()
    )
    channel_ids = sockets.select("channel_id")
    username_matches = materialize(
        join_owners(
            with_decoded_fields(frames), accounts, "username", "frame_id", "channel_id"
        )
    )
    username_only_matches = username_matches.join(sockets, sockets.columns, "left_anti")
    return {
        "sessions": to_targets(sessions),
        "requests": to_targets(requests),
        "conn_events": ErasureTargets(channel_ids, _count_by_socket(events, sockets)),
        "frames": ErasureTargets(
            materialize(
                semi_join(frames, channel_ids)[["frame_id"]].union(
                    username_matches[["frame_id"]]
                )
            ),
            _count_by_socket(frames, sockets).union(
                username_only_matches.groupBy("user_id").count()
            ),
        ),
        "spam_labels": to_targets(labels),
    }


def _count_by_socket(df: DataFrame, sockets: DataFrame) -> DataFrame:
    """Count rows per socket before joining, to avoid fan-out on sockets shared by many accounts."""
    socket_counts = (
        semi_join(df, sockets.select("channel_id")).groupBy("channel_id").count()
    )
    return join_summary(sockets, socket_counts, "channel_id").select("user_id", "count")


def receipts(accounts: DataFrame, targets: Mapping[str, ErasureTargets]) -> DataFrame:
    """Count erased rows per account and table. A row counts toward every account it matches."""
    counts = [
        target.counts.withColumn("table", lit(table))
        for table, target in targets.items()
    ]
    totals = [
        F.sum(when(col("table") == table, col("count"))).alias(column)
        for table, column in RECEIPT_COLUMNS.items()
    ]
    account_totals = reduce(DataFrame.union, counts).groupBy("user_id").agg(*totals)
    return accounts.select("user_id").join(account_totals, "user_id", "left").fillna(0)


def user_log_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sessions, logs and spam labels without deleted accounts' rows, and return receipts.

    The five tables and the receipts are published atomically and always derived from the input, so
    the job is idempotent and safe to restart. Erased rows are never written; the keys used to find
    them are scratch data that is removed when the run ends.
    """
    users, messages, delete_requests = read_tables(
        spark, data_dir, "users", "messages", "delete_requests"
    )
    tables = {table: read_table(spark, data_dir, table) for table in RECEIPT_COLUMNS}
    with Store(spark, output_dir).transaction() as store:
        accounts = materialize(find_accounts_to_erase(users, delete_requests))
        targets = find_erasure_targets(accounts, messages, tables)
        for table, df in tables.items():
            store.replace(table, targets[table].removed_from(df))
        return store.replace(RECEIPTS, receipts(accounts, targets))
