"""Message activity metrics by room and user. Days and weeks are UTC, and weeks start on Monday.

Messages are aggregated by day before any window function runs, so a window partition holds at
most one row per calendar day, however active a room or user is.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    grouping_id,
    lead,
    least,
    length,
    lit,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from chatloom.functions.clock import utc_day, utc_week
from chatloom.operators.ordering import top_n_per_group
from chatloom.rooms.history import with_authors, with_slugs
from chatloom.sources.tables import read_table, read_tables

ACTIVE_WINDOW_DAYS = (1, 7, 28)
TOP_POSTERS = 3
# Spike thresholds: minimum message count, and standard deviations above the trailing mean.
SPIKE_MIN_MESSAGES = 10
SPIKE_DEVIATIONS = 3
SPIKE_BASELINE_DAYS = 14


def _distinct_user_days(messages: DataFrame) -> DataFrame:
    return messages.select("user_id", utc_day("date_added").alias("day")).distinct()


def roll_up_activity(messages: DataFrame) -> DataFrame:
    """Aggregate activity at each ``level``: ``room_day``, ``room``, ``day`` and ``all``."""
    per_author = messages.groupBy(
        "room_id", utc_day("date_added").alias("day"), "user_id"
    ).agg(
        F.count("*").alias("n_messages"),
        count_if(col("content") == "").alias("n_empty"),
        F.sum(length("content")).alias("n_chars"),
    )
    sum_cols = ("n_messages", "n_empty", "n_chars")
    level = lit(["room_day", "room", "day", "all"])[grouping_id()]
    return (
        per_author.cube("room_id", "day")
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in sum_cols],
            count_distinct("user_id").alias("n_authors"),
        )
        .select("level", "room_id", "day", *sum_cols, "n_authors")
    )


def rolling_active_users(messages: DataFrame) -> DataFrame:
    """Return exact 1-, 7- and 28-day rolling distinct author counts for each day with messages.

    Each active day starts an interval that ends before the user's next one, so no user is counted
    twice. Intervals are aggregated by start and length before being exploded into days.
    """
    max_window_days = lit(max(ACTIVE_WINDOW_DAYS))
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = (
        _distinct_user_days(messages)
        .withColumn("length", least(datediff(next_day, "day"), max_window_days))
        .groupBy("day", "length")
        .count()
    )
    counts = [
        F.sum(when(col("age") < window_days, col("count"))).alias(
            f"users_{window_days}d"
        )
        for window_days in ACTIVE_WINDOW_DAYS
    ]
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(*counts)
        .filter(col("users_1d").isNotNull())
    )


def weekly_retention(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the count and share of users who posted, by signup cohort and week offset."""
    user_cohorts = users.select(
        col("id").alias("user_id"), utc_week("date_joined").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        messages.select("user_id", utc_week("date_added").alias("week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("n_active"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_offset", "cohort_size", "n_active")
        .withColumn("share", col("n_active") / col("cohort_size"))
    )


def profile_users(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Return per-user message, room and day counts, longest streak, top room and last post time."""
    room_stats = (
        messages.groupBy("user_id", "room_id")
        .agg(F.count("*").alias("n"), F.max("date_added").alias("last_at"))
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_messages"),
            F.count("*").alias("n_rooms"),
            min_by("room_id", struct(-col("n"), "room_id")).alias("top_room_id"),
            F.max("last_at").alias("last_at"),
        )
    )
    rank = row_number().over(Window.partitionBy("user_id").orderBy("day"))
    day_stats = (
        _distinct_user_days(messages)
        .withColumn("streak", date_sub("day", rank))
        .groupBy("user_id", "streak")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("n_days"), F.max("count").alias("longest_streak"))
    )
    count_cols = ["n_messages", "n_rooms", "n_days", "longest_streak"]
    return (
        users.select(col("id").alias("user_id"))
        .join(room_stats, "user_id", "left")
        .join(day_stats, "user_id", "left")
        .select("user_id", *count_cols, "top_room_id", "last_at")
        .fillna(0, count_cols)
    )


def rank_posters(
    messages: DataFrame, rooms: DataFrame, users: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` existing users in each existing room, with their message share."""
    user_counts = messages.groupBy("room_id", "user_id").agg(
        F.count("*").alias("n_messages")
    )
    room_totals = messages.groupBy("room_id").count()
    top_users = top_n_per_group(
        with_authors(user_counts, users, "inner"),
        ["room_id"],
        [desc("n_messages"), "user_id"],
        limit,
    )
    share = col("n_messages") / col("count")
    return with_slugs(top_users.join(room_totals, "room_id"), rooms).select(
        "slug", "position", "username", "n_messages", share.alias("share")
    )


def find_spikes(messages: DataFrame) -> DataFrame:
    """Return days when a room's message count exceeds the z-score threshold for the prior 14 days."""
    days = SPIKE_BASELINE_DAYS
    daily = messages.groupBy("room_id", utc_day("date_added").alias("day")).agg(
        F.count("*").alias("n_messages")
    )
    baseline_window = (
        Window.partitionBy("room_id").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    count = col("n_messages").cast("decimal(14, 0)")
    baselines = daily.withColumns(
        {
            "total": zeroifnull(F.sum(count).over(baseline_window)),
            "squares": zeroifnull(F.sum(count * count).over(baseline_window)),
        }
    )
    # Scaling by the number of days keeps the comparison in integers, so it is exact at the threshold.
    scaled_diff = days * count - col("total")
    scaled_variance = days * col("squares") - col("total") * col("total")
    first_eligible_day = messages.agg(
        date_add(utc_day(F.min("date_added")), days)
    ).scalar()
    return (
        baselines.filter(
            (col("day") >= first_eligible_day) & (count >= SPIKE_MIN_MESSAGES)
        )
        .filter(
            (scaled_diff > 0)
            & (scaled_diff * scaled_diff > SPIKE_DEVIATIONS**2 * scaled_variance)
        )
        .select(
            *daily.columns,
            (col("total").cast("double") / days).alias("mean"),
            (sqrt(scaled_variance) / days).alias("stddev"),
        )
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and authors by room and day, by room, by day and overall."""
    return roll_up_activity(read_table(spark, data_dir, "messages"))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who posted within rolling 1-, 7- and 28-day windows."""
    return rolling_active_users(read_table(spark, data_dir, "messages"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly posting retention for each signup cohort."""
    return weekly_retention(*read_tables(spark, data_dir, "users", "messages"))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's message count, room count, top room and longest daily streak."""
    return profile_users(*read_tables(spark, data_dir, "users", "messages"))


def top_posters(
    spark: SparkSession, data_dir: str, limit: int = TOP_POSTERS
) -> DataFrame:
    """List the most active users in each room."""
    return rank_posters(
        *read_tables(spark, data_dir, "messages", "rooms", "users"), limit
    )


def room_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each room's daily message count."""
    return find_spikes(read_table(spark, data_dir, "messages"))
