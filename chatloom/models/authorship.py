"""Authorship verification: check whether a frame is consistent with its claimed author.

Each user is modelled by their term and room frequencies. A frame's score is its log-likelihood
ratio under the user's model versus a background model of all users. User models are
Dirichlet-smoothed towards the background (Zhai and Lafferty, 2001), so an author with little
history scores near 0 and is not flagged for lack of evidence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, log1p, zeroifnull

from chatloom.functions.text import terms
from chatloom.messaging.frames import read_accepted_frames
from chatloom.operators.joins import join_summary
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_table

# Weight of the background model, as pseudo-counts of terms and of messages respectively.
TERM_PRIOR = 2000
ROOM_PRIOR = 10
# Flag a frame that is over e^2 (about 7) times likelier under the background than the user model.
FLAG_THRESHOLD = -2


def score_log_likelihood_ratio(
    history: DataFrame, frame_traits: DataFrame, prior: int
) -> DataFrame:
    """Return each frame's ``score``, the log-likelihood ratio of the user and background models.

    ``history`` has one ``user_id, trait`` row per observation; rows with a null user contribute
    only to the background model. ``frame_traits`` also has a ``frame_id``. Traits that do not
    occur in ``history`` are ignored.
    """
    user_counts = materialize(history.groupBy("user_id", "trait").count())
    background = materialize(
        user_counts.groupBy("trait").agg(F.sum("count").alias("overall"))
    )
    user_totals = user_counts.groupBy("user_id").agg(F.sum("count").alias("n_observed"))
    pseudo_count = prior * col("overall") / background.agg(F.sum("overall")).scalar()
    frame_stats = (
        frame_traits.join(background, "trait")
        .join(user_counts, ["user_id", "trait"], "left")
        .withColumn("familiarity", log1p(zeroifnull("count") / pseudo_count))
        .groupBy("frame_id", "user_id")
        .agg(count("*").alias("n_traits"), F.sum("familiarity").alias("familiarity"))
    )
    log_normalizer = col("n_traits") * log1p(col("n_observed") / prior)
    return join_summary(frame_stats, user_totals, "user_id").select(
        "frame_id", (col("familiarity") - log_normalizer).alias("score")
    )


def _explode_distinct_terms(text_col: str) -> Column:
    return explode(array_distinct(terms(text_col))).alias("trait")


def score_authorship(accepted_frames: DataFrame, messages: DataFrame) -> DataFrame:
    """Score each frame's text and room against its claimed ``user_id``, and flag low scores."""
    frames = materialize(
        accepted_frames.select("frame_id", "user_id", "room_id", "message")
    )
    # Only claimed authors need a model. The rest get a null key and are aggregated map-side.
    claimed_authors = materialize(frames.select("user_id").distinct())
    history = messages.withColumnRenamed("user_id", "author_id").join(
        claimed_authors, col("author_id") == col("user_id"), "left"
    )
    room_trait = col("room_id").alias("trait")
    text_scores = score_log_likelihood_ratio(
        history.select("user_id", _explode_distinct_terms("content")),
        frames.select("frame_id", "user_id", _explode_distinct_terms("message")),
        TERM_PRIOR,
    )
    room_scores = score_log_likelihood_ratio(
        history.select("user_id", room_trait),
        frames.select("frame_id", "user_id", room_trait),
        ROOM_PRIOR,
    )
    score = col("text_score") + col("room_score")
    return (
        frames.select("frame_id", "user_id")
        .join(text_scores.toDF("frame_id", "text_score"), "frame_id", "left")
        .join(room_scores.toDF("frame_id", "room_score"), "frame_id", "left")
        .fillna(0.0, ["text_score", "room_score"])
        .withColumns({"score": score, "flagged": score < FLAG_THRESHOLD})
    )


def authorship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accepted frames that are inconsistent with their claimed author's message history."""
    messages = read_table(spark, data_dir, "messages")
    return score_authorship(read_accepted_frames(spark, data_dir), messages)
