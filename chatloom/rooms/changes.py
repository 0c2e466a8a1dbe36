"""Apply room forms as one batch, validating each against the rooms as they were before the batch.

``chatloom.rooms.replay`` applies them sequentially instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from chatloom.functions.rules import room_error
from chatloom.functions.text import strip_whitespace
from chatloom.operators.ids import get_max_id, with_new_ids
from chatloom.operators.incremental import filter_new_records
from chatloom.sources.schemas import get_column_names
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store, Transaction
from chatloom.sources.tables import read_tables


def check_room_forms(room_changes: DataFrame, rooms: DataFrame) -> DataFrame:
    """Deduplicate forms by ``change_id``, trim values and validate all but slug availability.

    ``error`` is the first of ``unknown_id``, ``bad_name`` and ``bad_slug`` that applies, or null.
    A null ``id`` requests a new room.
    """
    is_unknown = col("id").isNotNull() & col("exists").isNull()
    error = when(is_unknown, "unknown_id").otherwise(
        room_error(col("name"), col("slug"))
    )
    return (
        room_changes.dropDuplicates(["change_id"])
        .withColumns(
            {"name": strip_whitespace("name"), "slug": strip_whitespace("slug")}
        )
        .join(rooms.select("id", lit(True).alias("exists")), "id", "left")
        .select(*get_column_names("room_changes"), error.alias("error"))
    )


def validate_room_changes(room_changes: DataFrame, rooms: DataFrame) -> DataFrame:
    """Assign each form a ``status``: its validation error, ``slug_taken``, ``conflict`` or ``ok``.

    A slug is taken if another room had it before the batch. Among the remaining forms, one is in
    conflict if a form with a lower ``change_id`` has the same slug or edits the same room.
    """
    slug_owners = rooms.select("slug", col("id").alias("holder"))
    is_taken = col("holder").isNotNull() & ~col("holder").eqNullSafe(col("id"))
    forms = materialize(
        check_room_forms(room_changes, rooms)
        .join(slug_owners, "slug", "left")
        .withColumn("error", coalesce("error", when(is_taken, "slug_taken")))
    )

    def get_first_change_per(column: str) -> DataFrame:
        candidates = forms.filter(col("error").isNull() & col(column).isNotNull())
        first_changes = candidates.groupBy(column).agg(
            F.min("change_id").alias("change_id")
        )
        return first_changes.select("change_id", lit(True).alias(f"wins_{column}"))

    is_conflict_free = col("wins_slug") & (col("wins_id") | col("id").isNull())
    status = coalesce("error", when(is_conflict_free, "ok").otherwise("conflict"))
    return (
        forms.join(get_first_change_per("slug"), "change_id", "left")
        .join(get_first_change_per("id"), "change_id", "left")
        .select(*get_column_names("room_changes"), status.alias("status"))
    )


def upsert_rooms(rooms: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``name`` and ``slug`` from ``changes``, which must be unique by ``room_id``."""
    updates = changes.select(col("room_id").alias("id"), "name", "slug")
    return rooms.join(updates, "id", "left_anti").unionByName(updates)


def store_room_changes(
    store: Transaction, rooms: DataFrame, room_changes: DataFrame, id_offset: int
) -> None:
    """Apply the changes that the store has not yet processed to ``rooms``.

    Overwrites the ``rooms`` table, and appends to ``rejected_room_changes`` and to
    ``room_change_outcomes``, whose ``room_id`` is the room that a change edited or created.
    """
    new_changes = filter_new_records(
        store, "room_change_outcomes", room_changes, ["change_id"], "changed_at"
    )
    validated = materialize(validate_room_changes(new_changes, rooms))
    changes_with_ids = with_new_ids(validated, "change_id", id_offset, "room_id")
    is_applied = col("status") == "ok"
    outcomes = store.append(
        "room_change_outcomes",
        changes_with_ids.withColumn(
            "room_id", when(is_applied, coalesce("id", "room_id"))
        ),
    )
    store.replace("rooms", upsert_rooms(rooms, outcomes.filter(is_applied)))
    store.append("rejected_room_changes", outcomes.filter(~is_applied).drop("room_id"))


def room_change_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a batch of room creations and edits without applying them."""
    validated = validate_room_changes(
        *read_tables(spark, data_dir, "room_changes", "rooms")
    )
    return validated.drop("changed_at")


def room_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a batch of room creations and edits, rejecting invalid and conflicting ones.

    Returns all rooms with the latest change applied to each; ``old_id`` is null for a room that a
    change created. A rerun on the same output directory applies only new changes.
    """
    rooms, room_changes = read_tables(spark, data_dir, "rooms", "room_changes")
    with Store(spark, output_dir).transaction() as store:
        current_rooms = store.read("rooms") if "rooms" in store else rooms
        store_room_changes(
            store, current_rooms, room_changes, get_max_id(current_rooms)
        )
    latest_changes = (
        store.read("room_change_outcomes")
        .groupBy("room_id")
        .agg(
            F.max("change_id").alias("change_id"),
            bool_or(col("id").isNull()).alias("is_new"),
        )
    )
    old_id = when(~col("is_new").eqNullSafe(True), col("id"))
    return (
        store.read("rooms")
        .join(latest_changes, col("id") == col("room_id"), "left")
        .select("slug", "name", "id", old_id.alias("old_id"), "change_id")
    )
