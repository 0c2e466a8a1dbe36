"""Exactly-once ingestion of frames into ``messages``, shared by batch and streaming jobs.

The ``frame_outcomes`` table has one row per frame, with ids, a timestamp and a status but no text.
Text is stored only in ``messages`` for accepted frames and ``rejected_frames`` for rejected ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chatloom.messaging.frames import resolve_names, with_decoded_fields
from chatloom.operators.ids import with_next_ids
from chatloom.operators.incremental import filter_new_records
from chatloom.sources.schemas import get_column_names
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Snapshot, Store, Transaction
from chatloom.sources.tables import read_tables

OUTCOMES_TABLE = "frame_outcomes"
QUARANTINE_TABLE = "rejected_frames"


def to_messages(frames: DataFrame) -> DataFrame:
    """Project accepted frames with an assigned ``id`` onto the ``messages`` schema."""
    renamed = frames.withColumnsRenamed(
        {"message": "content", "received_at": "date_added"}
    )
    return renamed.select(get_column_names("messages"))


def filter_new_frames(store: Snapshot, frames: DataFrame) -> DataFrame:
    """Return the frames not yet in the outcomes table, deduplicated by ``frame_id``."""
    return filter_new_records(
        store, OUTCOMES_TABLE, frames, ["frame_id"], "received_at"
    )


def ingest_frames(
    store: Transaction,
    frames: DataFrame,
    users: DataFrame,
    rooms: DataFrame,
    outcomes_table: str = OUTCOMES_TABLE,
) -> DataFrame:
    """Record new, deduplicated frames in the outcomes table and quarantine the rejected ones.

    Name resolution and id assignment run on a narrow projection, and the text is joined back last.
    Returns the decoded accepted frames, which the caller must append to ``messages``.
    """
    decoded = materialize(with_decoded_fields(frames))
    frame_metadata = decoded.select(
        "frame_id", "received_at", "status", "username", "room"
    )
    resolved = resolve_names(
        with_next_ids(store, "messages", frame_metadata, "frame_id"), users, rooms
    )
    is_accepted = col("status") == "ok"
    id_columns = [
        when(is_accepted, col(name)).alias(name)
        for name in ("id", "room_id", "user_id")
    ]
    outcomes = store.append(
        outcomes_table,
        resolved.select("frame_id", "received_at", "status", *id_columns),
    )

    def filter_frames(condition: Column) -> DataFrame:
        return outcomes.filter(condition).join(
            decoded.drop("received_at", "status"), "frame_id"
        )

    store.append(
        QUARANTINE_TABLE,
        filter_frames(~is_accepted).select(*get_column_names("frames"), "status"),
    )
    return filter_frames(is_accepted)


def store_frames(
    store: Transaction,
    frames: DataFrame,
    users: DataFrame,
    rooms: DataFrame,
    outcomes_table: str = OUTCOMES_TABLE,
) -> DataFrame:
    """Ingest new, deduplicated frames, append the accepted ones to ``messages`` and return them."""
    accepted_frames = ingest_frames(store, frames, users, rooms, outcomes_table)
    store.append("messages", to_messages(accepted_frames))
    return accepted_frames


def read_frame_results(
    store: Snapshot, outcomes_table: str = OUTCOMES_TABLE
) -> DataFrame:
    """Return each ingested ``frame_id`` with its ``status`` and, if accepted, its message."""
    outcomes = store.read(outcomes_table)
    recent_messages = store.read("messages").filter(
        col("id") >= outcomes.agg(F.min("id")).first()[0]
    )
    statuses = outcomes.select("frame_id", "status", "id")
    is_accepted = col("status") == "ok"
    accepted_messages = statuses.filter(is_accepted).join(recent_messages, "id")
    return statuses.filter(~is_accepted).unionByName(
        accepted_messages, allowMissingColumns=True
    )


def ingest_log(store: Transaction, data_dir: str) -> None:
    """Seed the message table from the export if needed, then ingest the log's new frames."""
    messages, frames, users, rooms = read_tables(
        store.spark, data_dir, "messages", "frames", "users", "rooms"
    )
    store.seed("messages", messages)
    store_frames(store, filter_new_frames(store, frames), users, rooms)


def message_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the frame log to the message table, quarantining invalid frames.

    Returns the messages created from frames. Reruns on the same output directory are incremental:
    they process only new frames and preserve existing ids.
    """
    with Store(spark, output_dir).transaction() as store:
        ingest_log(store, data_dir)
    return read_frame_results(store).filter(col("status") == "ok").drop("status")


def message_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the frame log to the message table and return the full table."""
    with Store(spark, output_dir).transaction() as store:
        ingest_log(store, data_dir)
    return store.read("messages")
