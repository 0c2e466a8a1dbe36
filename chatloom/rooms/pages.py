"""The read path: compute the service's response to each logged room page request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, sort_array, struct, when

from chatloom.accounts.logins import validate_sessions
from chatloom.functions.routes import DIRECTORY_PATH, extract_room_slug
from chatloom.rooms.history import MESSAGE_ORDER, get_oldest_per_room
from chatloom.sources.tables import read_tables


def serve_pages(
    requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    rooms: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """Return one row per directory or room request, with its ``outcome`` and page content.

    The outcome is ``login`` without a valid session, otherwise ``directory``, ``unknown_room`` or
    ``room``. ``message_ids`` lists the room's history as of the request time.
    """
    page_requests = (
        requests.withColumn("slug", extract_room_slug("path"))
        .filter((col("path") == DIRECTORY_PATH) | col("slug").isNotNull())
        .select("request_id", "session_key", "ts", "slug")
        .distinct()
    )
    # Histories are append-only, so one small array per room covers every request time.
    histories = (
        get_oldest_per_room(messages.select("room_id", *MESSAGE_ORDER))
        .groupBy("room_id")
        .agg(sort_array(collect_list(struct(*MESSAGE_ORDER))).alias("history"))
    )
    pages = rooms.withColumnRenamed("id", "room_id").join(histories, "room_id", "left")

    outcome = (
        when(col("reason") != "ok", "login")
        .when(col("slug").isNull(), "directory")
        .when(col("room_id").isNull(), "unknown_room")
        .otherwise("room")
    )
    visible_messages = F.filter(
        "history", lambda message: message["date_added"] < col("ts")
    )
    message_ids = concat_ws(",", visible_messages["id"].cast("array<string>"))
    return (
        validate_sessions(page_requests, "ts", sessions, users)
        .join(pages, "slug", "left")
        .select(
            "request_id",
            outcome.alias("outcome"),
            col("username").alias("viewer"),
            when(outcome == "room", col("name")).alias("room_name"),
            when(outcome == "room", message_ids).alias("message_ids"),
        )
    )


def room_page_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each logged page request, validate its session, and look up its room and history."""
    return serve_pages(
        *read_tables(
            spark, data_dir, "requests", "sessions", "users", "rooms", "messages"
        )
    )
