"""Load the database exports into tables that satisfy the service's constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from chatloom.functions.rules import room_error, username_error
from chatloom.plans.integrity import find_missing_parents
from chatloom.sources.schemas import STORE_TABLES
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Snapshot, Store, Transaction
from chatloom.sources.tables import check_schemas, read_table, require_non_null


def load_exports(
    store: Transaction, rooms: DataFrame, users: DataFrame, messages: DataFrame
) -> None:
    """Write each export's valid rows to its table and invalid rows to ``quarantined_<table>``.

    Messages of a quarantined room or user are also quarantined.
    """
    user_outcome = when(username_error(col("username")).isNotNull(), "bad_username")
    room_outcome = room_error(col("name"), col("slug"))
    rooms = _write_valid_and_quarantined(
        store, "rooms", rooms.withColumn("outcome", room_outcome)
    )
    users = _write_valid_and_quarantined(
        store, "users", users.withColumn("outcome", user_outcome)
    )

    # Materialize so Spark knows their size. While they are small enough to broadcast, message
    # content is never shuffled.
    missing_rooms = materialize(find_missing_parents(messages, "room_id", rooms))
    missing_users = materialize(find_missing_parents(messages, "user_id", users))
    validated = (
        messages.join(
            missing_rooms.withColumn("room_fault", lit("no_room")), "room_id", "left"
        )
        .join(missing_users.withColumn("user_fault", lit("no_user")), "user_id", "left")
        .select(
            *messages.columns, coalesce("room_fault", "user_fault").alias("outcome")
        )
    )
    _write_valid_and_quarantined(store, "messages", validated)


def _write_valid_and_quarantined(
    store: Transaction, table: str, validated: DataFrame
) -> DataFrame:
    is_valid = col("outcome").isNull()
    store.replace(f"quarantined_{table}", validated.filter(~is_valid))
    return store.replace(table, validated.filter(is_valid).drop("outcome"))


def build_load_report(store: Snapshot) -> DataFrame:
    """Return the row count and id range written by a load, per table and outcome."""
    outcomes = [
        store.read(f"quarantined_{table}")
        .select("id", "outcome")
        .union(store.read(table).select("id", lit("loaded")))
        .withColumn("table_name", lit(table))
        for table in STORE_TABLES
    ]
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("table_name", "outcome")
        .agg(
            count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def chat_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exported rooms, users and messages, quarantining rows that violate a constraint.

    A missing or mistyped column fails the load with an error naming the column. A rerun overwrites
    the previous load.
    """
    check_schemas(spark, data_dir, *STORE_TABLES)
    exports = [
        require_non_null(read_table(spark, data_dir, table), table)
        for table in STORE_TABLES
    ]
    with Store(spark, output_dir).transaction() as store:
        load_exports(store, *exports)
    return build_load_report(store)
