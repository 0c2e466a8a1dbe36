"""Room recommendations using item-based nearest-neighbour collaborative filtering.

Co-occurrences are counted, in both directions, between a user's favourite room and each other room
they have posted in, so each user-room pair counts once. Pairing all of a user's rooms would be
quadratic and would let a bot that posts everywhere dominate the counts.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct

from chatloom.operators.joins import explode_range, join_summary
from chatloom.operators.ordering import (
    top_n_per_group,
    position,
    with_running_aggregates,
)
from chatloom.rooms.history import LOBBY
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_tables

CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)
N_RECOMMENDATIONS = 10
# Minimum co-occurrences per author of a room for another room to count as its neighbour.
MIN_AFFINITY = 0.02


def compute_room_usage(
    messages: DataFrame, rooms: DataFrame, users: DataFrame
) -> DataFrame:
    """Return message ``count`` and ``last_at`` per existing user and room, excluding the lobby."""
    eligible_rooms = rooms.filter(col("slug") != LOBBY).select(
        col("id").alias("room_id")
    )
    return (
        messages.groupBy("user_id", "room_id")
        .agg(count("*").alias("count"), F.max("date_added").alias("last_at"))
        .join(eligible_rooms, "room_id")
        .join(users.select(col("id").alias("user_id")), "user_id")
    )


def compute_room_affinities(usage: DataFrame, author_counts: DataFrame) -> DataFrame:
    """Return each room's neighbours, with co-occurrences per author of the room as ``affinity``."""
    favourites = usage.groupBy("user_id").agg(
        max_by("room_id", struct("count", "last_at", "room_id")).alias("favourite")
    )
    room_id = col("room_id")
    favourite = col("favourite")
    symmetric_pairs = array(
        struct(room_id, favourite.alias("neighbour")),
        struct(favourite.alias("room_id"), room_id.alias("neighbour")),
    )
    cooccurrences = (
        join_summary(usage, favourites, "user_id")
        .filter(room_id != favourite)
        .select(inline(symmetric_pairs))
        .groupBy("room_id", "neighbour")
        .count()
    )
    affinity = (col("count") / col("n_authors")).alias("affinity")
    return (
        cooccurrences.join(author_counts, "room_id")
        .select("room_id", "neighbour", affinity)
        .filter(col("affinity") >= MIN_AFFINITY)
    )


def get_popular_rooms(
    usage: DataFrame, author_counts: DataFrame, limit: int
) -> DataFrame:
    """Return enough of the most popular rooms per user to include ``limit`` they have not used.

    Their ``score`` is negative, so they serve only as a fallback after the model's candidates.
    """
    ranked_rooms = with_running_aggregates(
        author_counts, [], ["n_authors", "room_id"], descending=True, rank=position()
    )
    user_ranks = explode_range(
        usage.groupBy("user_id").count(), "rank", lit(1), col("count") + limit
    )
    return user_ranks.join(materialize(ranked_rooms), "rank").select(
        "user_id", "room_id", (-col("rank")).alias("score")
    )


def recommend_rooms(
    messages: DataFrame,
    rooms: DataFrame,
    users: DataFrame,
    limit: int = N_RECOMMENDATIONS,
) -> DataFrame:
    """Return each author's top-scoring rooms among those that only other users have posted in."""
    usage = materialize(compute_room_usage(messages, rooms, users))
    author_counts = materialize(
        usage.groupBy("room_id").agg(count("*").alias("n_authors"))
    )
    neighbour_scores = (
        usage.join(
            materialize(compute_room_affinities(usage, author_counts)), "room_id"
        )
        .groupBy("user_id", col("neighbour").alias("room_id"))
        .agg(F.sum("affinity").alias("score"))
    )
    candidates = (
        neighbour_scores.union(get_popular_rooms(usage, author_counts, limit))
        .groupBy("user_id", "room_id")
        .agg(F.max("score").alias("score"))
        .join(usage, ["user_id", "room_id"], "left")
        .filter(col("count").isNull())
    )
    # Cast to float so that scores differing only by summation order compare as ties.
    order_by = [col("score").cast("float").desc(), "room_id"]
    return top_n_per_group(candidates, ["user_id"], order_by, limit).select(
        "user_id", "position", "room_id"
    )


def room_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    limit: int = N_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend rooms to each user based on posting activity before a cutoff."""
    messages, rooms, users = read_tables(spark, data_dir, "messages", "rooms", "users")
    return recommend_rooms(
        messages.filter(col("date_added") < cutoff), rooms, users, limit
    )
