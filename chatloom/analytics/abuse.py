"""Detection of coordinated posting: duplicate messages and near-duplicates of known spam."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    length,
    size,
    transform,
    xxhash64,
)

from chatloom.functions.text import digest, terms
from chatloom.operators.graphs import connected_components
from chatloom.operators.joins import join_summary
from chatloom.operators.similarity import find_similar_matches
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_table, read_tables

# Shorter texts match by chance and produce too many false positives.
DUPLICATE_MIN_LENGTH = 60
VARIANT_MIN_TERMS = 8
VARIANT_SIMILARITY = Fraction(7, 10)


def aggregate_spam_labels(spam_labels: DataFrame) -> DataFrame:
    """Return one ``label`` per labelled message ``id``: true if any moderator marked it as spam."""
    return spam_labels.groupBy(col("message_id").alias("id")).agg(
        bool_or("is_spam").alias("label")
    )


def find_spam_rings(messages: DataFrame) -> DataFrame:
    """Return accounts linked by identical long texts, with their ring ID and ring size.

    Linking each poster of a text to the poster with the lowest user ID yields the same connected
    components as linking all pairs.
    """
    user_texts = materialize(
        messages.filter(length("content") >= DUPLICATE_MIN_LENGTH)
        .select(digest("content").alias("text"), "user_id")
        .distinct()
    )
    shared_texts = (
        user_texts.groupBy("text")
        .agg(F.min("user_id").alias("lowest_poster"), count("*").alias("n_posters"))
        .filter(col("n_posters") > 1)
    )
    edges = materialize(
        join_summary(user_texts, shared_texts, "text")
        .groupBy("user_id", "lowest_poster")
        .count()
    )
    rings = connected_components(edges.drop("count").toDF("a", "b")).toDF(
        "user_id", "ring_id"
    )
    ring_sizes = rings.groupBy("ring_id").agg(count("*").alias("ring_size"))
    text_counts = edges.groupBy("user_id").agg(F.sum("count").alias("n_shared_texts"))
    return join_summary(
        rings.join(text_counts, "user_id"), ring_sizes, "ring_id"
    ).select("user_id", "ring_id", "ring_size", "n_shared_texts")


def find_spam_variants(messages: DataFrame, spam_labels: DataFrame) -> DataFrame:
    """Return messages not labelled as spam that share most of their terms with known spam."""
    is_known_spam = col("label").eqNullSafe(True)
    term_hashes = transform(terms("content"), lambda term: xxhash64(term))
    # The explode blocks predicate pushdown, which would otherwise evaluate the tokenizer twice.
    term_set = explode(array(array_distinct(term_hashes)))
    tokenized = materialize(
        messages.select("id", "room_id", term_set.alias("terms"))
        .filter(size("terms") >= VARIANT_MIN_TERMS)
        .join(aggregate_spam_labels(spam_labels).filter("label"), "id", "left")
    )
    matches = find_similar_matches(
        tokenized.filter(~is_known_spam),
        tokenized.filter(is_known_spam),
        VARIANT_SIMILARITY,
    )
    return tokenized.join(matches, "id").select(
        "id", "room_id", col("known_id").alias("spam_id"), "similarity"
    )


def copy_paste_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts linked, directly or transitively, by posting identical long texts."""
    return find_spam_rings(read_table(spark, data_dir, "messages"))


def approx_spam_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates and near-duplicates of moderator-labelled spam across all rooms."""
    return find_spam_variants(*read_tables(spark, data_dir, "messages", "spam_labels"))
