"""Export stored messages as wire frames, HTML, CSV and a daily archive.

Each export is read back from its output files before being returned. A rerun overwrites it.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    lit,
    octet_length,
    sort_array,
    struct,
)

from chatloom.functions.clock import DAY, utc_day_start, add_micros, utc_day
from chatloom.functions.text import escape_html
from chatloom.functions.wire import outbound_payload
from chatloom.operators.ordering import position, with_running_aggregates
from chatloom.rooms.history import (
    MESSAGE_ORDER,
    get_oldest_per_room,
    with_authors,
    with_slugs,
)
from chatloom.sources.store import Store
from chatloom.sources.tables import read_table, read_tables

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def encode_messages(
    messages: DataFrame, users: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Encode each message whose author and room exist as an outbound frame."""
    enriched = with_slugs(with_authors(messages, users, "inner"), rooms)
    fields = enriched.withColumnsRenamed({"content": "message", "slug": "room"})
    return fields.select("id", outbound_payload().alias("payload"))


def render_transcripts(
    messages: DataFrame, rooms: DataFrame, users: DataFrame
) -> DataFrame:
    """Render each room's history as escaped HTML, with author and text paragraphs per message."""
    author = escape_html(coalesce("username", lit("")))
    line = concat(
        lit("<p>"), author, lit("</p><p>"), escape_html("content"), lit("</p>")
    )
    lines = sort_array(collect_list(struct("position", line.alias("line"))))["line"]
    transcripts = (
        with_authors(get_oldest_per_room(messages), users)
        .groupBy(col("room_id").alias("id"))
        .agg(
            count("*").cast("int").alias("n_messages"),
            array_join(lines, "\n").alias("transcript"),
        )
    )
    return (
        rooms.join(transcripts, "id", "left")
        .select("slug", "n_messages", "transcript")
        .fillna({"n_messages": 0, "transcript": ""})
    )


def build_user_message_export(
    messages: DataFrame, users: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Return each existing user's messages with their per-user ``position`` and room slug.

    Ranking and name lookups run on a narrow projection; the message content is joined back last.
    """
    ranked = with_running_aggregates(
        messages.drop("content"), ["user_id"], MESSAGE_ORDER, position=position()
    )
    enriched = with_slugs(with_authors(ranked, users, "inner"), rooms, "left")
    return enriched.join(messages.select("id", "content"), "id").select(
        "username", "position", "id", "slug", "content", "date_added"
    )


def build_archive_manifest(archive: DataFrame) -> DataFrame:
    """Summarize the archived messages per UTC day."""
    return archive.groupBy(utc_day("date_added").alias("day")).agg(
        count("*").alias("n_messages"),
        count_distinct("room_id").alias("n_rooms"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("date_added").alias("first_at"),
        F.max("date_added").alias("last_at"),
        F.sum(octet_length("content")).alias("n_bytes"),
    )


def frame_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stored messages as outbound server frames, for replay elsewhere.

    ``wire_frames`` is text with one frame per line; ``encoded_messages`` also has the message ids.
    """
    encoded = encode_messages(
        *read_tables(spark, data_dir, "messages", "users", "rooms")
    )
    with Store(spark, output_dir).transaction() as store:
        encoded = store.replace("encoded_messages", encoded)
        store.replace("wire_frames", encoded.select("payload"), "text")
    return encoded


def transcript_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every room's history as an HTML-escaped transcript."""
    transcripts = render_transcripts(
        *read_tables(spark, data_dir, "messages", "rooms", "users")
    )
    with Store(spark, output_dir).transaction() as store:
        return store.replace("transcripts", transcripts)


def user_data_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every user's own messages as CSV, for data access requests.

    The files are sorted by user and position; a very active user's rows may span multiple files.
    """
    user_messages = build_user_message_export(
        *read_tables(spark, data_dir, "messages", "users", "rooms")
    )
    with Store(spark, output_dir).transaction() as store:
        store.replace(
            "user_messages",
            user_messages.orderBy("username", "position"),
            "csv",
            **CSV_OPTIONS
        )
    # Spark reads a quoted empty string as null unless nullValue is a sentinel absent from the data.
    return store.read("user_messages", nullValue=uuid.uuid4().hex)


def message_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Archive all messages partitioned by UTC day, and return the archive's manifest.

    If ``day`` is given, only that day's partition is overwritten.
    """
    messages = read_table(spark, data_dir, "messages")
    if day is not None:
        start = utc_day_start(lit(day))
        messages = messages.filter(
            col("date_added").between(start, add_micros(start, DAY - 1))
        )
    partition_col = utc_day("date_added").alias("day")
    partition_values = day and [day.isoformat()]
    with Store(spark, output_dir).transaction() as store:
        store.replace_partitions(
            "message_archive", messages, partition_col, partition_values
        )
    return build_archive_manifest(store.read("message_archive"))
