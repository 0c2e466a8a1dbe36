"""Queries for stored messages by room and by author.

Messages are ordered by ``date_added``, then by id. A room's history is its *oldest* 25 messages,
which is what its page displays. Later messages are only visible live or through scrollback.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, max_by, min_by

from chatloom.functions.clock import floor_div
from chatloom.operators.ordering import (
    top_n_per_group,
    position,
    with_running_aggregates,
)
from chatloom.sources.schemas import get_column_names
from chatloom.sources.tables import read_tables

HISTORY_LENGTH = 25
MESSAGE_ORDER = ["date_added", "id"]

# The default room for all users, and the service account.
LOBBY = "lobby"
HELPER_BOT = "helper_bot"


def with_authors(messages: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``user_id`` to add ``username``. By default, it is null for missing users."""
    return messages.join(
        users.select(col("id").alias("user_id"), "username"), "user_id", how
    )


def with_slugs(messages: DataFrame, rooms: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``room_id`` to add ``slug``. By default, rows with no matching room are dropped."""
    return messages.join(
        rooms.select(col("id").alias("room_id"), "slug"), "room_id", how
    )


def get_room_messages(messages: DataFrame, rooms: DataFrame, slug: str) -> DataFrame:
    """Return a room's messages, or an empty DataFrame if the slug is unknown."""
    return _filter_by_parent(messages, "room_id", rooms.filter(col("slug") == slug))


def get_user_messages(
    messages: DataFrame, users: DataFrame, username: str
) -> DataFrame:
    """Return a user's messages, or an empty DataFrame if the username is unknown."""
    return _filter_by_parent(
        messages, "user_id", users.filter(col("username") == username)
    )


def _filter_by_parent(
    messages: DataFrame, foreign_key: str, parent: DataFrame
) -> DataFrame:
    """Filter on the parent id as a literal, so predicate pushdown can skip row groups."""
    parent_row = parent.select("id").first()
    return messages.filter(col(foreign_key) == (parent_row.id if parent_row else None))


def with_chronological_position(messages: DataFrame) -> DataFrame:
    """Add a 1-based chronological ``position``. Scales to any number of messages."""
    numbered = with_running_aggregates(messages, [], MESSAGE_ORDER, position=position())
    return numbered.select("position", *get_column_names("messages"))


def get_oldest_per_room(messages: DataFrame) -> DataFrame:
    """Return the oldest ``HISTORY_LENGTH`` messages per room, with their ``position``."""
    return top_n_per_group(messages, ["room_id"], MESSAGE_ORDER, HISTORY_LENGTH)


def get_room_history(
    messages: DataFrame,
    rooms: DataFrame,
    users: DataFrame,
    slug: str,
    limit: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return a room's oldest messages with their authors, sorted oldest first.

    The ``limit`` messages are selected without reading their content. Their keys are then pushed
    down as literals, which skips most row groups if the table is roughly sorted by time or id.
    """
    messages_in_room = get_room_messages(messages, rooms, slug)
    keys = messages_in_room.select("user_id", *MESSAGE_ORDER)
    oldest_keys = keys.orderBy(MESSAGE_ORDER).limit(limit).toArrow().to_pydict()
    oldest_messages = messages_in_room.filter(
        col("id").isin(oldest_keys["id"])
        & col("date_added").isin(oldest_keys["date_added"])
    )
    authors = users.filter(col("id").isin(oldest_keys["user_id"]))
    return (
        top_n_per_group(
            with_authors(oldest_messages, authors), ["room_id"], MESSAGE_ORDER, limit
        )
        .select("position", "id", "username", "content", "date_added")
        .orderBy("position")
        .limit(limit)
    )


def get_all_histories(
    messages: DataFrame, rooms: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the history of every existing room, with authors."""
    return with_authors(with_slugs(get_oldest_per_room(messages), rooms), users).select(
        "slug", "position", "id", "username", "content", "date_added"
    )


def build_history_table(
    messages: DataFrame, rooms: DataFrame, users: DataFrame
) -> DataFrame:
    """Project ``get_all_histories`` to the schema that ``extend_histories`` accepts and returns."""
    return get_all_histories(messages, rooms, users).select(
        "slug",
        "position",
        col("id").alias("message_id"),
        lit(None).cast("long").alias("frame_id"),
        "username",
        "content",
        "date_added",
    )


def extend_histories(histories: DataFrame, accepted_frames: DataFrame) -> DataFrame:
    """Merge accepted frames into the room histories. On timestamp ties, frames sort last."""
    new_messages = accepted_frames.select(
        col("room").alias("slug"),
        "frame_id",
        "username",
        col("message").alias("content"),
        col("received_at").alias("date_added"),
    )
    candidates = histories.drop("position").unionByName(
        new_messages, allowMissingColumns=True
    )
    order_by = ["date_added", asc_nulls_last("message_id"), "frame_id"]
    return top_n_per_group(candidates, ["slug"], order_by, HISTORY_LENGTH).select(
        histories.columns
    )


def build_scrollback_pages(
    messages: DataFrame, rooms: DataFrame, size: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the page boundaries for each existing room, starting from its newest message."""
    keys = messages.select("room_id", *MESSAGE_ORDER)
    ranked = with_running_aggregates(
        keys, ["room_id"], MESSAGE_ORDER, descending=True, rank=position()
    )
    pages = ranked.groupBy(
        "room_id", (floor_div(col("rank") - 1, size) + 1).alias("page")
    ).agg(
        count("*").cast("int").alias("n_messages"),
        min_by("id", "rank").alias("newest_id"),
        F.max("date_added").alias("newest_at"),
        max_by("id", "rank").alias("oldest_id"),
        F.min("date_added").alias("oldest_at"),
    )
    return with_slugs(pages, rooms).select("slug", *pages.columns[1:])


def room_history(
    spark: SparkSession, data_dir: str, slug: str = LOBBY, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """List a room's oldest messages with their authors, as displayed on its page."""
    return get_room_history(
        *read_tables(spark, data_dir, "messages", "rooms", "users"), slug, limit
    )


def room_history_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the oldest 25 messages of every room, with their authors."""
    return get_all_histories(
        *read_tables(spark, data_dir, "messages", "rooms", "users")
    )


def room_messages(spark: SparkSession, data_dir: str, slug: str = LOBBY) -> DataFrame:
    """Number all messages in a room, oldest first."""
    messages, rooms = read_tables(spark, data_dir, "messages", "rooms")
    return with_chronological_position(get_room_messages(messages, rooms, slug))


def user_messages(
    spark: SparkSession, data_dir: str, username: str = HELPER_BOT
) -> DataFrame:
    """Number a user's messages across all rooms, oldest first."""
    messages, users = read_tables(spark, data_dir, "messages", "users")
    return with_chronological_position(get_user_messages(messages, users, username))


def message_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the author's username to every message that has an author."""
    messages_with_authors = with_authors(
        *read_tables(spark, data_dir, "messages", "users"), "inner"
    )
    return messages_with_authors.select(
        "id", "room_id", "username", "content", "date_added"
    )


def room_scrollback(
    spark: SparkSession, data_dir: str, size: int = HISTORY_LENGTH
) -> DataFrame:
    """Paginate every room's messages, newest first, including those beyond its history."""
    return build_scrollback_pages(
        *read_tables(spark, data_dir, "messages", "rooms"), size
    )
