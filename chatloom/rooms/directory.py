"""List and look up rooms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from chatloom.functions.clock import floor_div
from chatloom.functions.routes import room_url
from chatloom.operators.ordering import (
    top_n_per_group,
    position,
    with_running_aggregates,
)
from chatloom.rooms.history import MESSAGE_ORDER, with_authors
from chatloom.sources.store import Store
from chatloom.sources.tables import read_table, read_tables

ADMIN_PAGE_SIZE = 100


def list_rooms(rooms: DataFrame) -> DataFrame:
    """Return every room's name, slug and URL."""
    return rooms.select("name", "slug", room_url("slug").alias("url"))


def look_up_rooms(slugs: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return each distinct slug in a single-column DataFrame with its matching room, if any."""
    distinct_slugs = slugs.toDF("slug").distinct()
    return distinct_slugs.join(rooms, "slug", "left").select(
        "slug", "id", "name", col("id").isNotNull().alias("found")
    )


def paginate_rooms(
    rooms: DataFrame, page: int | None = None, size: int = ADMIN_PAGE_SIZE
) -> DataFrame:
    """Paginate rooms by descending id, adding a 1-based ``page`` and ``position`` within it."""
    if size < 1 or (page is not None and page < 1):
        raise ValueError("pages count from 1 and hold at least one room")
    offset = 0 if page is None else (page - 1) * size
    if page is not None:
        rooms = rooms.orderBy(desc("id")).offset(offset).limit(size)
    row_index = col("rank") + (offset - 1)
    pages = with_running_aggregates(
        rooms, [], ["id"], descending=True, rank=position()
    ).select(
        (floor_div(row_index, size) + 1).alias("page"),
        (row_index % size + 1).cast("int").alias("position"),
        *rooms.columns,
    )
    return pages if page is None else pages.orderBy("position")


def with_room_activity(rooms: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``n_messages``, ``n_authors``, ``first_at`` and ``last_at`` to every room."""
    activity = messages.groupBy(col("room_id").alias("id")).agg(
        count("*").alias("n_messages"),
        count_distinct("user_id").alias("n_authors"),
        F.min("date_added").alias("first_at"),
        F.max("date_added").alias("last_at"),
    )
    return rooms.join(activity, "id", "left").fillna(0, ["n_messages", "n_authors"])


def summarize_rooms(
    rooms: DataFrame, messages: DataFrame, users: DataFrame
) -> DataFrame:
    """Return every room with activity metrics and the author and content of its latest message."""
    latest_messages = top_n_per_group(
        messages, ["room_id"], [desc(column) for column in MESSAGE_ORDER], 1
    )
    previews = with_authors(latest_messages, users).select(
        col("room_id").alias("id"),
        col("username").alias("last_username"),
        col("content").alias("last_content"),
    )
    room_activity = with_room_activity(rooms.select("id", "slug", "name"), messages)
    return room_activity.join(previews, "id", "left").drop("id")


def room_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the directory of all rooms with their URLs."""
    with Store(spark, output_dir).transaction() as store:
        return store.replace(
            "room_directory", list_rooms(read_table(spark, data_dir, "rooms"))
        )


def room_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every room requested by a socket, flagging unmatched slugs."""
    conn_events, rooms = read_tables(spark, data_dir, "conn_events", "rooms")
    return look_up_rooms(conn_events.select("url_room"), rooms)


def room_page(
    spark: SparkSession,
    data_dir: str,
    page: int | None = None,
    size: int = ADMIN_PAGE_SIZE,
) -> DataFrame:
    """Paginate the admin room list by descending id, returning all pages or the requested one."""
    return paginate_rooms(read_table(spark, data_dir, "rooms"), page, size)


def room_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rooms with activity metrics and a preview of their latest message."""
    return summarize_rooms(*read_tables(spark, data_dir, "rooms", "messages", "users"))
