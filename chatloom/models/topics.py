"""Topic discovery by clustering all rooms on their term frequencies.

Messages are multilingual, so there is no stop word list. Instead, the vocabulary is limited to
terms concentrated in particular rooms, which excludes greetings and function words. It is kept as
a DataFrame and can be any size: terms are hashed for clustering and mapped to topics by a join.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    log2,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    try_divide,
)

from chatloom.functions.text import terms
from chatloom.operators.joins import join_summary
from chatloom.operators.ordering import top_n_per_group
from chatloom.rooms.history import with_slugs
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_tables

N_TOPICS = 32
N_FEATURES = 2**14
# Minimum room count and clustering ratio (relative to chance) for a term to enter the vocabulary.
MIN_ROOMS = 3
MIN_CLUSTERING_RATIO = 4
# A room is always tagged with its top topic. Further topics need MIN_SHARE of its term counts.
TAGS_PER_ROOM = 3
MIN_SHARE = 0.15
KEYWORDS_PER_TOPIC = 5
UNTAGGED_DEFAULTS = {"position": 1, "topic": -1, "share": 0.0, "keywords": ""}


def count_room_terms(messages: DataFrame) -> DataFrame:
    """Count the messages containing each term per room, ignoring mentions and URLs."""
    cleaned_text = regexp_replace("content", r"(?<!\S)(?:@|https?://)\S*", " ")
    term = explode(array_distinct(terms(cleaned_text))).alias("term")
    return messages.select("room_id", term).groupBy("room_id", "term").count()


def select_vocabulary(term_counts: DataFrame) -> DataFrame:
    """Select every ``term`` that is concentrated in particular rooms.

    The clustering ratio is how much likelier two occurrences of a term are to be in the same room
    than room sizes alone would predict. It is about 1 for a term used evenly across rooms.
    """
    count = col("count").cast("double")
    room_sizes = term_counts.groupBy("room_id").agg(F.sum("count").alias("size"))
    same_room_pairs = F.sum(count * (count - 1) / col("size"))
    term_stats = (
        join_summary(term_counts, room_sizes, "room_id")
        .groupBy("term")
        .agg(
            F.count("*").alias("n_rooms"),
            try_divide(same_room_pairs, F.sum(count) * (F.sum(count) - 1)).alias(
                "closeness"
            ),
        )
    )
    clustering_ratio = col("closeness") * term_counts.agg(F.sum("count")).scalar()
    vocabulary = term_stats.filter(
        (col("n_rooms") >= MIN_ROOMS) & (clustering_ratio >= MIN_CLUSTERING_RATIO)
    )
    return vocabulary.select("term")


def cluster_rooms(term_counts: DataFrame, n_topics: int) -> DataFrame:
    """Assign each room a ``topic`` by spherical k-means on ``room_id, term, count`` rows.

    Counts are summed per hash bucket and log-scaled, which bounds the size of each room's row.
    """
    repeated_terms = array_repeat("term", ceil(log2(col("count") + 1)).cast("int"))
    documents = (
        term_counts.groupBy("room_id", pmod(F.hash("term"), lit(N_FEATURES)))
        .agg(F.min("term").alias("term"), F.sum("count").alias("count"))
        .groupBy("room_id")
        .agg(flatten(collect_list(repeated_terms)).alias("words"))
    )
    hashing_tf = HashingTF(numFeatures=N_FEATURES, inputCol="words", outputCol="counts")
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    vectors = materialize(
        normalizer.transform(hashing_tf.transform(documents)).drop("words", "counts")
    )
    model = KMeans(
        k=n_topics, distanceMeasure="cosine", predictionCol="topic", seed=0
    ).fit(vectors)
    return model.transform(vectors).select("room_id", "topic")


def assign_terms_to_topics(term_counts: DataFrame, n_topics: int) -> DataFrame:
    """Assign each ``term`` to the ``topic`` with the most rooms using it, with that room count."""
    if term_counts.isEmpty():
        return term_counts.sparkSession.createDataFrame(
            [], "term string, n_rooms bigint, topic int"
        )
    return (
        term_counts.join(cluster_rooms(term_counts, n_topics), "room_id")
        .groupBy("term", "topic")
        .agg(F.count("*").alias("n_rooms"))
        .groupBy("term")
        .agg(F.max(struct("n_rooms", "topic")).alias("home"))
        .select("term", "home.*")
    )


def tag_rooms(
    messages: DataFrame, rooms: DataFrame, n_topics: int = N_TOPICS
) -> DataFrame:
    """Return each existing room's top topics, with their keywords and share of its term counts.

    A room whose messages contain no vocabulary terms gets a single row with topic -1.
    """
    term_counts = materialize(count_room_terms(messages))
    vocab_counts = materialize(
        join_summary(term_counts, select_vocabulary(term_counts), "term", "left_semi")
    )
    term_topics = materialize(assign_terms_to_topics(vocab_counts, n_topics))
    top_terms = top_n_per_group(
        term_topics, ["topic"], [desc("n_rooms"), "term"], KEYWORDS_PER_TOPIC
    )
    sorted_terms = sort_array(collect_list(struct("position", "term")))["term"]
    keywords = top_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("keywords")
    )
    topic_shares = (
        vocab_counts.join(term_topics, "term")
        .groupBy("room_id", "topic")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "share", col("count") / F.sum("count").over(Window.partitionBy("room_id"))
        )
    )
    tags = top_n_per_group(
        topic_shares, ["room_id"], [desc("share"), "topic"], TAGS_PER_ROOM
    ).filter((col("position") == 1) | (col("share") >= MIN_SHARE))
    return (
        with_slugs(messages.select("room_id").distinct(), rooms)
        .join(tags.join(keywords, "topic"), "room_id", "left")
        .select("room_id", "slug", *UNTAGGED_DEFAULTS)
        .fillna(UNTAGGED_DEFAULTS)
    )


def room_topics(
    spark: SparkSession, data_dir: str, n_topics: int = N_TOPICS
) -> DataFrame:
    """Discover the topics discussed across rooms, and tag each room with its top topics."""
    return tag_rooms(*read_tables(spark, data_dir, "messages", "rooms"), n_topics)
