"""Corpus pipeline: quality filtering, document and substring deduplication, mixing, tokenization.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
return the ``documents`` schema, with ``n_chars`` recomputed; other input columns are dropped. See
each operator for how it handles nulls, duplicate rows and empty tables.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from chatloom.cli import main
from chatloom.llm.bpe import encode
from chatloom.llm.documents import WORD_CHARACTER, read_corpus_table
from chatloom.llm.jaccard import drop_near_duplicates
from chatloom.llm.jobs import (
    PASSAGE_BYTES,
    PASSAGE_WORDS,
    SOURCE_WEIGHTS,
    TOKEN_VOCABULARY,
)
from chatloom.llm.mixing import round_robin_weights, plan_mix
from chatloom.llm.quality_rules import apply_quality_rules
from chatloom.llm.repeats import remove_repeats
from chatloom.llm.vocabulary import read_ranks, vocabulary_file
from chatloom.session import apply_defaults
from chatloom.sources.scratch import materialize_result


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate lines from the rest."""
    apply_defaults(spark)
    return _as_documents(apply_quality_rules(docs).filter("kept"), col("clean_text"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    apply_defaults(spark)
    return drop_near_duplicates(_as_documents(docs, col("text")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings and drop documents left without any words as a result."""
    apply_defaults(spark)
    remaining_text = col("kept").cast("string")
    is_unchanged = size("spans") == 0
    deduplicated = remove_repeats(
        docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS, whole_characters=True
    )
    filtered = deduplicated.filter(is_unchanged | remaining_text.rlike(WORD_CHARACTER))
    return _as_documents(
        filtered, when(is_unchanged, col("text")).otherwise(remaining_text)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in weighted mix order, with each appearing at most twice."""
    apply_defaults(spark)
    return _as_documents(
        plan_mix(docs, round_robin_weights(*SOURCE_WEIGHTS)).apply(docs), col("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its ``token_ids`` and token count."""
    apply_defaults(spark)
    encoded = encode(docs, read_ranks(vocabulary_file(TOKEN_VOCABULARY)))
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _as_documents(df: DataFrame, text: Column) -> DataFrame:
    n_chars = length(text).cast("bigint")
    return df.select(
        "doc_id", text.alias("text"), "lang", "source", n_chars.alias("n_chars")
    )


if __name__ == "__main__":
    main(jobs={"run": run})
