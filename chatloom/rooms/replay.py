"""Replay room changes in submission order, applying each to the state left by earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from chatloom.operators.ids import get_max_id
from chatloom.operators.ordering import (
    top_n_per_group,
    position,
    preceding_value,
    with_running_aggregates,
)
from chatloom.rooms.changes import check_room_forms, upsert_rooms
from chatloom.rooms.slug_claims import resolve_claims
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store
from chatloom.sources.tables import read_tables


def replay_room_changes(
    rooms: DataFrame,
    room_changes: DataFrame,
    id_offset: int,
    deletions: DataFrame | None = None,
) -> DataFrame:
    """Return the outcome of each change, applied in order of ``changed_at``, then ``change_id``.

    ``status`` is the form's validation error, ``slug_taken``, ``created`` or ``edited``. For the
    last two, ``room_id`` identifies the room. For an edit, ``old_slug`` is its previous slug.
    ``turn`` is a sequence number that gives the order in which changes are applied.

    ``deletions`` contains ``id, deleted_at`` for rooms deleted during the replay. From
    ``deleted_at`` onward, the room's slug is available and its id is treated as unknown.
    """
    events = check_room_forms(room_changes, rooms)
    if deletions is not None:
        is_room_deleted = col("deleted_at") <= col("changed_at")
        events = (
            events.join(deletions, "id", "left")
            .withColumn(
                "error", when(is_room_deleted, "unknown_id").otherwise(col("error"))
            )
            .drop("deleted_at")
            .unionByName(deletions.toDF("id", "changed_at"), allowMissingColumns=True)
        )
    events = with_running_aggregates(
        materialize(events), [], ["changed_at", "change_id", "id"], turn=position()
    )
    events = materialize(
        events.withColumn("room_id", coalesce("id", col("turn") + id_offset))
    )

    is_deletion = col("change_id").isNull()
    claims = resolve_claims(
        events.filter(col("error").isNull())
        .select("turn", "room_id", "slug", when(is_deletion, True).alias("granted"))
        .union(rooms.select(lit(0), "id", "slug", lit(True)))
    )
    grants = with_running_aggregates(
        claims.filter("granted"),
        ["room_id"],
        ["turn"],
        old_slug=preceding_value(col("slug")),
    )
    is_granted = col("granted").isNotNull()
    status = (
        when(col("error").isNotNull(), col("error"))
        .when(~is_granted, "slug_taken")
        .when(col("id").isNull(), "created")
        .otherwise("edited")
    )
    return (
        events.filter(~is_deletion)
        .join(
            grants.filter(col("turn") > 0).select("turn", "granted", "old_slug"),
            "turn",
            "left",
        )
        .select(
            "change_id",
            "changed_at",
            "turn",
            status.alias("status"),
            when(is_granted, col("room_id")).alias("room_id"),
            "name",
            "slug",
            "old_slug",
        )
    )


def apply_room_outcomes(rooms: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Upsert each room's latest successful change from ``replay_room_changes`` into ``rooms``."""
    applied_changes = outcomes.filter(col("room_id").isNotNull())
    return upsert_rooms(
        rooms, top_n_per_group(applied_changes, ["room_id"], [desc("turn")], 1)
    )


def room_changes_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply room changes in order, write the final rooms, and return each change's outcome."""
    rooms, room_changes = read_tables(spark, data_dir, "rooms", "room_changes")
    with Store(spark, output_dir).transaction() as transaction:
        outcomes = transaction.replace(
            "replayed_room_changes",
            replay_room_changes(rooms, room_changes, get_max_id(rooms)),
        )
        transaction.replace("rooms", apply_room_outcomes(rooms, outcomes))
    return outcomes.select("change_id", "status", "old_slug")
