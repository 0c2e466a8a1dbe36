"""Keyword search, trending terms and term frequencies. Stop words are not removed."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from chatloom.functions.clock import utc_week
from chatloom.functions.text import terms
from chatloom.operators.ordering import top_n_per_group
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store
from chatloom.sources.tables import files_fingerprint, read_table

INDEX_SHARDS = 1024
TRENDING_TERMS = 20
TRENDING_MIN_MESSAGES = 5
# A term is frequent if it accounts for at least 1 / FREQUENT_TERM_DIVISOR of all occurrences.
FREQUENT_TERM_DIVISOR = 1000


def _shard() -> Column:
    return pmod(F.hash("term"), lit(INDEX_SHARDS))


def build_term_index(messages: DataFrame) -> DataFrame:
    """Build an inverted index with the frequency (``hits``) of each term in each message.

    Rows are partitioned by ``shard``, a hash of the term, and sorted so that a search reads few
    row groups. Rebalancing splits the skewed shard of a very common term across several files.
    """
    sorted_terms = col("found")
    run_starts = col("starts")

    def run_start(term: Column, index: Column) -> Column:
        return when(~term.eqNullSafe(get(sorted_terms, index - 1)), index)

    def count_run(start: Column, index: Column) -> Column:
        stop = coalesce(get(run_starts, index + 1), size(sorted_terms))
        return struct(sorted_terms[start].alias("term"), (stop - start).alias("hits"))

    return (
        messages.withColumn("found", sort_array(terms("content")))
        .withColumn("starts", array_compact(transform(sorted_terms, run_start)))
        .select(inline(transform(run_starts, count_run)), "id", "date_added")
        .withColumn("shard", _shard())
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "term")
    )


def search_index(
    index: DataFrame, messages: DataFrame, query: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` messages that match any term of ``query``.

    Results are ranked by distinct terms matched, then total hits, then recency. The query terms
    and the top ids are collected as literals so the filters are pushed down to the Parquet scans.
    """
    spark = index.sparkSession
    query_terms = spark.tvf.explode(terms(lit(query))).toDF("term")
    lookup_keys = query_terms.withColumn("shard", _shard()).collect()
    sort_order = [desc(name) for name in ("n_terms", "n_hits", "date_added", "id")]
    top_matches = (
        index.filter(col("shard").isin([row.shard for row in lookup_keys]))
        .filter(col("term").isin([row.term for row in lookup_keys]))
        .groupBy("id", "date_added")
        .agg(count("*").cast("int").alias("n_terms"), F.sum("hits").alias("n_hits"))
        .orderBy(sort_order)
        .limit(limit)
        .toArrow()
    )
    top_matches = top_matches.append_column(
        "position", pa.array(range(1, len(top_matches) + 1), pa.int32())
    )
    return (
        messages.filter(col("id").isin(top_matches["id"].to_pylist()))
        .join(spark.createDataFrame(top_matches), ["id", "date_added"])
        .select(
            "position", "id", "room_id", "content", "date_added", "n_terms", "n_hits"
        )
        .orderBy("position")
        .limit(limit)
    )


def weekly_trends(messages: DataFrame, limit: int = TRENDING_TERMS) -> DataFrame:
    """Return the top terms by week-over-week growth in message count, skipping the first week."""
    n, n_before = col("n"), col("n_before")
    weekly_counts = (
        messages.select(
            utc_week("date_added").alias("week"),
            explode(array_distinct(terms("content"))).alias("term"),
        )
        .groupBy("term", "week")
        .agg(count("*").alias("n"))
    )
    prev_week_window = (
        Window.partitionBy("term").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    first_week = messages.agg(utc_week(F.min("date_added"))).scalar()
    trending = (
        weekly_counts.withColumn(
            "n_before", zeroifnull(F.sum(n).over(prev_week_window))
        )
        .filter(
            (col("week") > first_week) & (n >= TRENDING_MIN_MESSAGES) & (n > n_before)
        )
        .withColumn("growth", (n + 1) / (n_before + 1))
    )
    ranked = top_n_per_group(
        trending, ["week"], [desc("growth"), desc("n"), "term"], limit
    )
    return ranked.select("week", "position", "term", "n", "n_before", "growth")


def frequent_terms(messages: DataFrame) -> DataFrame:
    """Return the terms that account for at least 0.1% of all occurrences.

    Despite its name, ``n_estimate`` is exact. Counts are partially aggregated before the shuffle,
    so a sketch would save little compared with the cost of scanning the text, which is done once.
    """
    counts = materialize(
        messages.select(explode(terms("content")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_estimate"))
    )
    with_total = counts.withColumn("n_total", counts.agg(F.sum("n_estimate")).scalar())
    return with_total.filter(
        col("n_estimate") * FREQUENT_TERM_DIVISOR >= col("n_total")
    )


def message_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = "release broken tonight",
    limit: int = 100,
) -> DataFrame:
    """Write an inverted index of all messages and run a keyword search against it.

    Later searches with the same output directory reuse the index until the message files change.
    """
    messages = read_table(spark, data_dir, "messages")
    store = Store(spark, output_dir)
    fingerprint = files_fingerprint(spark, data_dir, "messages")
    if store.snapshot().counters.get("indexed_files") != fingerprint:
        with store.transaction() as txn:
            txn.replace("term_index", build_term_index(messages))
            txn.counters["indexed_files"] = fingerprint
    return search_index(store.read("term_index"), messages, query, limit)


def trending_terms(
    spark: SparkSession, data_dir: str, limit: int = TRENDING_TERMS
) -> DataFrame:
    """Find the terms with the highest week-over-week growth."""
    return weekly_trends(read_table(spark, data_dir, "messages"), limit)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms across all messages."""
    return frequent_terms(read_table(spark, data_dir, "messages"))
