"""Check unique and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chatloom.operators.joins import join_summary
from chatloom.sources.tables import read_table, read_tables

UNIQUE_KEYS = {
    "rooms": ("id", "slug"),
    "users": ("id", "username"),
    "messages": ("id",),
    "sessions": ("session_key",),
    "frames": ("frame_id",),
    "requests": ("request_id",),
    "signups": ("signup_id",),
    "room_changes": ("change_id",),
    "delete_requests": ("delete_id",),
}


class IntegrityError(RuntimeError):
    """Raised when tables about to be published violate a constraint."""


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every duplicated value of a unique key in the given tables."""
    violations = [
        df.groupBy(key)
        .agg(count("*").alias("n"))
        .filter(col("n") > 1)
        .select(
            lit(table).alias("table_name"),
            lit(key).alias("key_name"),
            col(key).cast("string").alias("key_value"),
            "n",
        )
        for table, df in tables.items()
        for key in UNIQUE_KEYS[table]
    ]
    return reduce(DataFrame.union, violations)


def find_missing_parents(
    messages: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the distinct values of ``foreign_key`` with no matching id in ``parents``.

    The result is usually small, so joining it back is cheaper than joining messages to all parents.
    """
    parent_ids = parents.select(col("id").alias(foreign_key))
    return (
        messages.select(foreign_key)
        .distinct()
        .join(parent_ids, foreign_key, "left_anti")
    )


def find_orphans(messages: DataFrame, rooms: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per message ``id`` and ``missing`` parent (room or user), with its id."""

    def find_orphans_for(kind: str, parents: DataFrame) -> DataFrame:
        key = f"{kind}_id"
        orphans = join_summary(
            messages, find_missing_parents(messages, key, parents), key
        )
        return orphans.select(
            "id", lit(kind).alias("missing"), col(key).alias("missing_id")
        )

    return find_orphans_for("room", rooms).union(find_orphans_for("user", users))


def require_no_violations(violations: DataFrame, description: str) -> None:
    """Raise ``IntegrityError`` with a few examples if there are any violations."""
    if examples := violations.take(3):
        raise IntegrityError(f"found {description}, such as {examples}")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the unique keys of the stored tables and the logs, listing every duplicate value."""
    return find_duplicate_keys(
        {table: read_table(spark, data_dir, table) for table in UNIQUE_KEYS}
    )


def orphan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the foreign keys, listing the messages whose room or author is missing."""
    return find_orphans(*read_tables(spark, data_dir, "messages", "rooms", "users"))
