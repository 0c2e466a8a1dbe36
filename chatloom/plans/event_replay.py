"""Rebuild the store as of any point in time, validating each event against the state at its time.

Unlike in the batch run, a frame sent before its author signed up is rejected, one sent before its
room was renamed is accepted, and the name of a deleted account or room can be reused. On timestamp
ties, deletions come first, then signups and room changes, then frames.

The logs are not processed row by row. Deletions have no dependencies, signups and room changes
depend only on deletions and on each other, and frames only on name validity intervals, so each log
is processed in bulk. New rooms and users get ids that no delete request references, so requests
affect only exported rooms and users.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from chatloom.accounts.signups import (
    to_signup_outcomes,
    to_users,
    validate_form_fields,
    get_reserved_usernames,
    resolve_username_conflicts,
)
from chatloom.functions.clock import (
    MAX_TIME_MICROS,
    micros_to_timestamp,
    coalesce_end_time,
)
from chatloom.messaging.frames import decode_frames, with_lookup_status
from chatloom.messaging.ingest import to_messages
from chatloom.operators.ids import get_max_id, with_new_ids
from chatloom.operators.ordering import (
    preceding_max,
    preceding_value,
    with_running_aggregates,
)
from chatloom.operators.timeline import aggregate_as_of
from chatloom.plans.batch_run import build_room_report
from chatloom.plans.deletion import find_deletion_targets, exclude_ids
from chatloom.rooms.replay import replay_room_changes, apply_room_outcomes
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store, Transaction
from chatloom.sources.tables import read_table, read_tables

# Maps each timestamped table to its event-time column.
EVENT_TIMES = {
    "users": "date_joined",
    "messages": "date_added",
    "signups": "submitted_at",
    "room_changes": "changed_at",
    "frames": "received_at",
    "delete_requests": "requested_at",
}


def replay_signups(
    forms: DataFrame, users: DataFrame, deleted_users: DataFrame, id_offset: int
) -> DataFrame:
    """Replay validated forms in submission order, returning ``errors`` and each new user ``id``."""
    lifetimes = users.join(deleted_users.toDF("id", "deleted_at"), "id", "left")
    reserved = get_reserved_usernames(lifetimes, until=coalesce_end_time("deleted_at"))
    forms_with_ids = with_new_ids(materialize(forms), "signup_id", id_offset)
    return to_signup_outcomes(
        resolve_username_conflicts(
            forms_with_ids, reserved, ["submitted_at", "signup_id"]
        )
    )


def build_username_intervals(
    users: DataFrame, deleted_users: DataFrame, new_users: DataFrame
) -> DataFrame:
    """Return each ``name`` and its ``holder``, valid from ``at`` to ``until`` (null if open)."""
    exported = users.join(deleted_users.toDF("id", "deleted_at"), "id", "left")
    return (
        exported.select(
            "username", "id", micros_to_timestamp(-MAX_TIME_MICROS), "deleted_at"
        )
        .union(new_users.select("username", "id", "date_joined", lit(None)))
        .toDF("name", "holder", "at", "until")
    )


def build_slug_intervals(
    rooms: DataFrame, deleted_rooms: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Like ``build_username_intervals``, for slugs and the outcomes of ``replay_room_changes``."""
    slug_events = (
        outcomes.filter(col("room_id").isNotNull())
        .select("slug", "room_id", "changed_at", "turn")
        .union(
            rooms.select("slug", "id", micros_to_timestamp(-MAX_TIME_MICROS), lit(0))
        )
        .union(deleted_rooms.select(lit(None), "room_id", "deleted_at", lit(0)))
        .toDF("name", "holder", "at", "turn")
    )
    intervals = with_running_aggregates(
        slug_events,
        ["holder"],
        ["at", "turn"],
        descending=True,
        until=preceding_value(col("at")),
    )
    has_duration = col("at") < coalesce_end_time("until")
    return intervals.filter(col("name").isNotNull() & has_duration).drop("turn")


def replay_frames(
    frames: DataFrame,
    username_intervals: DataFrame,
    slug_intervals: DataFrame,
    id_offset: int,
) -> DataFrame:
    """Resolve each frame's user and room as of ``received_at``, and assign an id if accepted."""
    decoded = materialize(decode_frames(frames).drop("payload"))

    def look_up_ids(name_col: str, intervals: DataFrame, alias: str) -> DataFrame:
        lookup_keys = decoded.select("frame_id", name_col, "received_at").toDF(
            "frame_id", "name", "at"
        )
        interval = when(col("holder").isNotNull(), struct("at", "holder", "until"))
        matches = aggregate_as_of(
            lookup_keys.dropna(),
            materialize(intervals),
            ["name"],
            inclusive=True,
            latest=preceding_max(interval),
        )
        valid_matches = matches.filter(col("at") < coalesce_end_time("latest.until"))
        return valid_matches.select("frame_id", col("latest.holder").alias(alias))

    resolved = (
        with_new_ids(decoded, "frame_id", id_offset)
        .join(
            look_up_ids("username", username_intervals, "user_id"), "frame_id", "left"
        )
        .join(look_up_ids("room", slug_intervals, "room_id"), "frame_id", "left")
    )
    return with_lookup_status(resolved).withColumn(
        "id", when(col("status") == "ok", col("id"))
    )


def replay_logs(
    store: Transaction,
    rooms: DataFrame,
    common_passwords: DataFrame,
    *,
    users: DataFrame,
    messages: DataFrame,
    signups: DataFrame,
    room_changes: DataFrame,
    frames: DataFrame,
    delete_requests: DataFrame,
) -> None:
    """Replay the logs into users, rooms and messages, writing outcomes to ``replayed_<log>``."""

    def get_id_offset(parents: DataFrame, foreign_key: str) -> int:
        return get_max_id(
            parents, messages.select(foreign_key), delete_requests.select(foreign_key)
        )

    deleted_users = materialize(find_deletion_targets(delete_requests, users, "user"))
    forms = validate_form_fields(signups, common_passwords)
    signups = store.replace(
        "replayed_signups",
        replay_signups(forms, users, deleted_users, get_id_offset(users, "user_id")),
    )
    new_users = to_users(signups.filter(col("errors") == ""))
    store.replace("users", exclude_ids(users, "id", deleted_users).union(new_users))

    deleted_rooms = materialize(find_deletion_targets(delete_requests, rooms, "room"))
    changes = store.replace(
        "replayed_room_changes",
        replay_room_changes(
            rooms,
            room_changes,
            get_id_offset(rooms, "room_id"),
            deleted_rooms.toDF("id", "deleted_at"),
        ),
    )
    store.replace(
        "rooms", exclude_ids(apply_room_outcomes(rooms, changes), "id", deleted_rooms)
    )

    username_intervals = build_username_intervals(users, deleted_users, new_users)
    slug_intervals = build_slug_intervals(rooms, deleted_rooms, changes)
    frames = store.replace(
        "replayed_frames",
        replay_frames(frames, username_intervals, slug_intervals, get_max_id(messages)),
    )
    all_messages = messages.union(to_messages(frames.filter(col("status") == "ok")))
    store.replace(
        "messages",
        exclude_ids(
            exclude_ids(all_messages, "room_id", deleted_rooms),
            "user_id",
            deleted_users,
        ),
    )


def chat_event_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Rebuild the store from the exports and the events up to a cutoff, and return a room report.

    ``until`` is inclusive; if omitted, all events are replayed. A cutoff before the export excludes
    later users and messages, but cannot undo edits and deletions already reflected in the export.
    """
    tables_as_of = {
        table: read_table(spark, data_dir, table).filter(
            col(time_col) <= coalesce_end_time(lit(until))
        )
        for table, time_col in EVENT_TIMES.items()
    }
    with Store(spark, output_dir).transaction() as store:
        replay_logs(
            store,
            *read_tables(spark, data_dir, "rooms", "common_passwords"),
            **tables_as_of,
        )
    messages = store.read("messages")
    first_new_id = store.read("replayed_frames").agg(F.min("id")).scalar()
    return build_room_report(
        store.read("rooms"), messages, messages.filter(col("id") >= first_new_id)
    )
