"""User segmentation by k-means clustering of posting behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    length,
    lit,
    log1p,
    stddev_pop,
)

from chatloom.functions.clock import utc_day
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_table

N_SEGMENTS = 5
FEATURE_COLUMNS = ("n_messages", "n_rooms", "n_days", "mean_chars")


def build_posting_features(messages: DataFrame) -> DataFrame:
    """Compute each author's message, room and active UTC day counts, and mean message length."""
    daily_activity = messages.groupBy(
        "user_id", "room_id", utc_day("date_added").alias("day")
    ).agg(count("*").alias("n_messages"), F.sum(length("content")).alias("n_chars"))
    return daily_activity.groupBy("user_id").agg(
        F.sum("n_messages").alias("n_messages"),
        count_distinct("room_id").alias("n_rooms"),
        count_distinct("day").alias("n_days"),
        (F.sum("n_chars") / F.sum("n_messages")).alias("mean_chars"),
    )


def segment_users(messages: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return each author's features and ``segment``, using k-means on standardized log features."""
    user_features = materialize(build_posting_features(messages))
    log_cols = [log1p(name) for name in FEATURE_COLUMNS]
    means, stddevs = user_features.agg(
        array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if not any(stddevs):
        return user_features.withColumn("segment", lit(0))
    scaled_cols = [
        (col - mean) / (stddev or 1.0)
        for col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    vectors = user_features.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=n_segments, predictionCol="segment", seed=0, maxIter=50, tol=0.01
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def user_segments(
    spark: SparkSession, data_dir: str, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Segment users by message count, room count, active days and mean message length."""
    return segment_users(read_table(spark, data_dir, "messages"), n_segments)
