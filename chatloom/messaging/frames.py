"""Parse and validate the raw frame log into typed rows.

A frame references two rooms: it is stored in its payload's ``room``, but delivered to the
``url_room`` that its socket was opened on. The author is taken from the payload, unauthenticated.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from chatloom.functions.clock import MINUTE, micros_between, utc_day
from chatloom.functions.wire import FIELDS, with_parsed_payload
from chatloom.sources.tables import read_table, read_tables

# A frame logged more than this long after it was received counts as late.
LATENESS_THRESHOLD = 10 * MINUTE


def with_decoded_fields(frames: DataFrame) -> DataFrame:
    """Add ``message``, ``username``, ``room`` and ``status`` to raw frames.

    The status is ``malformed`` if the payload is not a single strict JSON object, ``bad_field`` if
    any of the three fields is missing or not a string, and ``ok`` otherwise. All three fields are
    null unless the status is ``ok``.
    """
    is_complete = reduce(and_, [col(name).isNotNull() for name in FIELDS])
    status = (
        when(is_complete, "ok")
        .when(col("is_object"), "bad_field")
        .otherwise("malformed")
    )
    fields = [when(is_complete, col(name)).alias(name) for name in FIELDS]
    # The generator stops the optimizer from inlining the parsing into each downstream predicate.
    decoded_columns = inline(array(struct(*fields, status.alias("status"))))
    return with_parsed_payload(frames).select(*frames.columns, decoded_columns)


def decode_frames(frames: DataFrame, only: Column | None = None) -> DataFrame:
    """Decode raw frames and deduplicate them by ``frame_id``.

    ``only`` filters the decoded rows. Unlike a filter on the result, it runs before the shuffle.
    """
    decoded = with_decoded_fields(frames)
    if only is not None:
        decoded = decoded.filter(only)
    # Deduplicate last so that columns the caller does not use are pruned before the shuffle.
    return decoded.dropDuplicates(["frame_id"])


def _with_ids(
    decoded: DataFrame, users: DataFrame, rooms: DataFrame, how: str
) -> DataFrame:
    user_ids = users.select("username", col("id").alias("user_id"))
    room_ids = rooms.select(col("slug").alias("room"), col("id").alias("room_id"))
    return decoded.join(user_ids, "username", how).join(room_ids, "room", how)


def resolve_names(decoded: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``room_id`` to decoded frames by exact match on username and room slug.

    A valid frame gets the status ``unknown_user`` if its user is not found, or else ``unknown_room``
    if its room is not. Inactive users still match. ``room_id`` is null unless the status is ``ok``.
    """
    return with_lookup_status(_with_ids(decoded, users, rooms, "left"))


def resolve_frames(frames: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Decode and deduplicate raw frames, then resolve their user and room ids."""
    return resolve_names(decode_frames(frames), users, rooms)


def with_lookup_status(frames: DataFrame) -> DataFrame:
    """Update the status of decoded frames from their ``user_id`` and ``room_id`` lookup results."""
    status = (
        when(col("status") != "ok", col("status"))
        .when(col("user_id").isNull(), "unknown_user")
        .when(col("room_id").isNull(), "unknown_room")
        .otherwise("ok")
    )
    return frames.withColumns(
        {"status": status, "room_id": when(status == "ok", col("room_id"))}
    )


def accept_frames(
    frames: DataFrame, users: DataFrame, rooms: DataFrame, only: Column | None = None
) -> DataFrame:
    """Return the resolved frames with status ``ok``, which the service stores and delivers."""
    return _with_ids(decode_frames(frames, only), users, rooms, "inner").drop("status")


def read_accepted_frames(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> DataFrame:
    """Read the accepted frames in ``data_dir``. See ``decode_frames`` for the ``only`` filter."""
    return accept_frames(
        *read_tables(spark, data_dir, "frames", "users", "rooms"), only
    )


def with_log_metrics(frames: DataFrame) -> DataFrame:
    """Add ``is_late`` and ``n_bytes``, the payload's UTF-8 length, to raw frames."""
    return frames.withColumns(
        {
            "is_late": micros_between("received_at", "logged_at") > LATENESS_THRESHOLD,
            "n_bytes": coalesce(octet_length("payload"), lit(0)),
        }
    )


def look_up_claimed_users(frames: DataFrame, users: DataFrame) -> DataFrame:
    """Count decodable frames per claimed username and look up the matching account, if any."""
    username_counts = (
        decode_frames(frames)
        .filter(col("username").isNotNull())
        .groupBy("username")
        .agg(count("*").alias("n_frames"))
    )
    return username_counts.join(users, "username", "left").select(
        "username", "id", col("id").isNotNull().alias("found"), "n_frames"
    )


def daily_log_health(
    frames: DataFrame, users: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Count frames, duplicates, late frames, distinct sockets and bytes per UTC day and status."""
    duplicate_counts = (
        frames.groupBy("frame_id")
        .agg((count("*") - 1).alias("n_repeats"))
        .filter(col("n_repeats") > 0)
    )
    return (
        resolve_frames(with_log_metrics(frames), users, rooms)
        .join(duplicate_counts, "frame_id", "left")
        .groupBy(utc_day("received_at").alias("day"), "status")
        .agg(
            count("*").alias("n_frames"),
            F.sum(zeroifnull("n_repeats")).alias("n_repeats"),
            count_if("is_late").alias("n_late"),
            count_distinct("channel_id").alias("n_channels"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def frame_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the frame log into typed rows, flagging invalid payloads."""
    decoded = decode_frames(read_table(spark, data_dir, "frames"))
    return decoded.select("frame_id", "url_room", "received_at", *FIELDS, "status")


def frame_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each frame's user and room ids, or report its rejection reason."""
    resolved = resolve_frames(*read_tables(spark, data_dir, "frames", "users", "rooms"))
    return resolved.select("frame_id", "url_room", "status", "user_id", "room_id")


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every username claimed in the frame log, flagging unmatched ones."""
    return look_up_claimed_users(*read_tables(spark, data_dir, "frames", "users"))


def ingest_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of accepted, rejected, duplicate and late frames."""
    return daily_log_health(*read_tables(spark, data_dir, "frames", "users", "rooms"))
