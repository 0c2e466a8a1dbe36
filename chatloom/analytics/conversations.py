"""Conversation analytics: sessionization, reply latency, threads, mentions and duplicate sends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from chatloom.analytics.network import find_mentions
from chatloom.functions.clock import MINUTE, SECOND, micros_between
from chatloom.functions.text import extract_leading_mention, digest
from chatloom.operators.graphs import find_roots
from chatloom.operators.ordering import (
    group_size,
    preceding_min,
    position,
    preceding_value,
    with_running_aggregates,
)
from chatloom.operators.sessions import sessionize
from chatloom.operators.timeline import aggregate_as_of
from chatloom.rooms.history import MESSAGE_ORDER
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_table, read_tables

MAX_CONVERSATION_GAP = 30 * MINUTE
DOUBLE_SEND_GAP = 5 * SECOND


def split_conversations(messages: DataFrame) -> DataFrame:
    """Sessionize each room's messages on gaps over 30 minutes, returning one row per conversation."""
    conversations = sessionize(
        messages, "room_id", "date_added", "id", "user_id", MAX_CONVERSATION_GAP
    )
    return conversations.withColumnsRenamed(
        {"n_events": "n_messages", "n_items": "n_authors"}
    )


def reply_latency_percentiles(messages: DataFrame) -> DataFrame:
    """Return exact per-room latency percentiles for messages that follow another user's message."""
    with_previous = with_running_aggregates(
        messages.select("room_id", "user_id", *MESSAGE_ORDER),
        ["room_id"],
        MESSAGE_ORDER,
        before=preceding_value(struct("user_id", "date_added")),
    )
    responses = with_previous.filter(col("before.user_id") != col("user_id")).select(
        "room_id",
        "id",
        micros_between("before.date_added", "date_added").alias("delay"),
    )
    ranked = with_running_aggregates(
        materialize(responses),
        ["room_id"],
        ["delay", "id"],
        rank=position(),
        n=group_size(),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("n") * percent
        return F.min(when(reaches_percentile, col("delay"))).alias(f"p{percent}_us")

    return ranked.groupBy("room_id").agg(
        count("*").alias("n_responses"),
        percentile(50),
        percentile(90),
        F.max("delay").alias("max_us"),
    )


def find_double_sends(messages: DataFrame) -> DataFrame:
    """Return messages that duplicate their author's text in the same room within five seconds."""
    hashed = messages.select(
        "room_id", "user_id", digest("content").alias("text"), *MESSAGE_ORDER
    )
    with_previous = with_running_aggregates(
        hashed,
        ["room_id", "user_id", "text"],
        MESSAGE_ORDER,
        before=preceding_value(struct(*MESSAGE_ORDER)),
    )
    return with_previous.select(
        "id",
        "room_id",
        "user_id",
        col("before.id").alias("previous_id"),
        micros_between("before.date_added", "date_added").alias("gap_us"),
    ).filter(col("gap_us") <= DOUBLE_SEND_GAP)


def build_threads(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return each message's parent, thread root and depth.

    A message starting with ``@name`` is a reply to that user's latest prior message in the room.
    """
    posts = messages.select(
        "room_id", "user_id", *MESSAGE_ORDER, lit(True).alias("is_post")
    )
    leading_mentions = (
        messages.select(
            "room_id",
            *MESSAGE_ORDER,
            extract_leading_mention("content").alias("username"),
        )
        .join(users.select("username", col("id").alias("user_id")), "username")
        .withColumn("is_post", lit(False))
        .select(posts.columns)
    )
    # A mention row sorts just before the post that contains it, so no message is its own parent.
    timeline = with_running_aggregates(
        posts.union(materialize(leading_mentions)),
        ["room_id", "user_id"],
        [*MESSAGE_ORDER, "is_post"],
        parent_id=preceding_value(when(col("is_post"), col("id"))),
    )
    replies = materialize(
        timeline.filter(~col("is_post")).select("id", "parent_id").dropna()
    )
    roots = find_roots(replies.toDF("node", "parent")).toDF("id", "root_id", "depth")
    return (
        messages.select("id")
        .join(replies.join(roots, "id"), "id", "left")
        .withColumns(
            {"root_id": coalesce("root_id", "id"), "depth": zeroifnull("depth")}
        )
    )


def build_inboxes(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return each mention with ``answered_at``, when the mentioned user next posted in the room."""
    mentions = materialize(find_mentions(messages, users))
    posts = messages.select(
        "room_id", "user_id", col("date_added").alias("at"), col("id").alias("post_id")
    )
    with_next_post = aggregate_as_of(
        mentions.withColumnRenamed("date_added", "at"),
        posts,
        ["room_id", "user_id"],
        inclusive=False,
        descending=True,
        answered_at=preceding_min(when(col("post_id").isNotNull(), col("at"))),
    )
    return with_next_post.withColumnRenamed("at", "date_added")


def conversation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each room's messages into conversations at inactivity gaps."""
    return split_conversations(read_table(spark, data_dir, "messages"))


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply latency percentiles for each room."""
    return reply_latency_percentiles(read_table(spark, data_dir, "messages"))


def double_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages resent by the same user within seconds."""
    return find_double_sends(read_table(spark, data_dir, "messages"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct reply threads from messages that start with a mention."""
    return build_threads(*read_tables(spark, data_dir, "messages", "users"))


def mention_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's inbox of mentions, with the time they next posted in that room."""
    return build_inboxes(*read_tables(spark, data_dir, "messages", "users"))
