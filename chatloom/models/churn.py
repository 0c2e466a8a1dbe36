"""Churn prediction: identify users who are about to stop posting.

The model is trained on a snapshot from two weeks earlier, whose labels are known by the cutoff.
No data from after the cutoff leaks into the scores.
"""

from datetime import UTC, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    count,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from chatloom.functions.clock import DAY, micros_between, floor_div
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_tables

CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)
# A churned user posted within ACTIVE_DAYS before a cutoff but not within INACTIVE_DAYS after it.
ACTIVE_DAYS = 28
INACTIVE_DAYS = 14
LOOK_BACK_DAYS = (7, 14, 28, 56)
REGULARIZATION = 0.01
MAX_ITERATIONS = 25


def build_user_features(
    daily_counts: DataFrame, users: DataFrame, cutoff: datetime, earlier: int
) -> DataFrame:
    """Build ``features`` and ``churned`` for users active as of ``earlier`` days before the cutoff.

    ``daily_counts`` holds each user's message count per ``day``, where day 0 starts at the cutoff.
    """
    days_ago = -col("day") - earlier
    feature_cols = [F.min(when(days_ago > 0, days_ago))]
    for window_days in LOOK_BACK_DAYS:
        window_counts = when(days_ago.between(1, window_days), col("count"))
        feature_cols += [count(window_counts), zeroifnull(F.sum(window_counts))]
    activity = daily_counts.groupBy("user_id").agg(
        array(*map(log1p, feature_cols)).alias("figures"),
        bool_or(days_ago.between(1, ACTIVE_DAYS)).alias("was_active"),
        (~bool_or(days_ago.between(1 - INACTIVE_DAYS, 0))).alias("churned"),
    )
    tenure_days = (
        micros_between("date_joined", lit(cutoff - timedelta(days=earlier))) / DAY
    )
    features = array_append("figures", log1p(greatest(tenure_days, lit(0))))
    return (
        activity.filter("was_active")
        .join(users.select(col("id").alias("user_id"), "date_joined"), "user_id")
        .select("user_id", "churned", array_to_vector(features).alias("features"))
    )


def predict_churn(messages: DataFrame, users: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each recently active user's churn probability (``score``) and actual outcome.

    If the training data does not contain both classes, no model is fitted and every score is 0.5.
    """
    day = floor_div(micros_between(lit(cutoff), "date_added"), DAY)
    daily_counts = materialize(messages.groupBy("user_id", day.alias("day")).count())
    scoring_df = build_user_features(daily_counts, users, cutoff, earlier=0)
    past_features = build_user_features(
        daily_counts.filter(col("day") < 0), users, cutoff, earlier=INACTIVE_DAYS
    )
    train_df = materialize(
        past_features.withColumn("label", col("churned").cast("double"))
    )
    if train_df.select("label").distinct().count() < 2:
        return scoring_df.select("user_id", "churned", lit(0.5).alias("score"))
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS).fit(
        train_df
    )
    score = vector_to_array(col("probability"))[1]
    return model.transform(scoring_df).select(
        "user_id", "churned", score.alias("score")
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict which recently active users will not post in the two weeks after a cutoff."""
    return predict_churn(*read_tables(spark, data_dir, "messages", "users"), cutoff)
