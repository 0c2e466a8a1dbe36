"""Mention graph analysis and room similarity by author overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from chatloom.functions.text import extract_mentions
from chatloom.operators.graphs import page_rank, propagate_labels
from chatloom.operators.joins import join_summary
from chatloom.operators.similarity import find_similar_sets
from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_tables

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85
COMMUNITY_ITERATIONS = 10
RELATED_SIMILARITY = Fraction(1, 4)
RELATED_MIN_AUTHORS = 3


def find_mentions(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per message and existing user mentioned as ``@name``, excluding the author."""
    mentions = messages.filter(col("content").contains("@")).select(
        col("id").alias("message_id"),
        "room_id",
        col("user_id").alias("author_id"),
        "date_added",
        explode(extract_mentions("content")).alias("username"),
    )
    return (
        mentions.join(users.select("username", col("id").alias("user_id")), "username")
        .filter(col("user_id") != col("author_id"))
        .select("user_id", "message_id", "room_id", "author_id", "date_added")
    )


def build_mention_edges(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``src, dst, weight`` mention edges between existing users, weighted by message count."""
    return materialize(
        find_mentions(messages, users)
        .groupBy(col("author_id").alias("src"), col("user_id").alias("dst"))
        .agg(count("*").alias("weight"))
        .join(users.select(col("id").alias("src")), "src", "left_semi")
    )


def rank_influence(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return the PageRank score and in-degree of each user in the mention graph."""
    edges = build_mention_edges(messages, users)
    in_degrees = edges.groupBy("dst").count().toDF("user_id", "n_mentioners")
    scores = page_rank(edges, PAGERANK_ITERATIONS, PAGERANK_DAMPING).toDF(
        "user_id", "score"
    )
    return scores.join(in_degrees, "user_id", "left").fillna(0, ["n_mentioners"])


def find_communities(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Assign users to communities by label propagation on the undirected mention graph."""
    edges = build_mention_edges(messages, users)
    undirected_edges = (
        edges.union(edges.select("dst", "src", "weight"))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    labels = propagate_labels(undirected_edges, COMMUNITY_ITERATIONS).toDF(
        "user_id", "community"
    )
    sizes = labels.groupBy("community").agg(count("*").alias("community_size"))
    return join_summary(labels, sizes, "community").select(
        *labels.columns, "community_size"
    )


def find_related_rooms(messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return pairs of existing rooms with at least three shared authors and 25% author overlap."""
    authors = messages.select(
        col("room_id").alias("set_id"), col("user_id").alias("item")
    )
    room_authors = authors.join(
        rooms.select(col("id").alias("set_id")), "set_id", "left_semi"
    )
    pairs = find_similar_sets(room_authors, RELATED_SIMILARITY, RELATED_MIN_AUTHORS)
    return pairs.withColumnsRenamed({"set_a": "room_a", "set_b": "room_b"})


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by PageRank in the mention graph."""
    return rank_influence(*read_tables(spark, data_dir, "messages", "users"))


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities in the mention graph."""
    return find_communities(*read_tables(spark, data_dir, "messages", "users"))


def related_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rooms with high author overlap, as candidates for linking or merging."""
    return find_related_rooms(*read_tables(spark, data_dir, "messages", "rooms"))
