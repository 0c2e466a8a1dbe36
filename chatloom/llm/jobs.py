"""Report jobs that run each operator on a corpus directory with production parameters.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    length,
    sha2,
    size,
)

from chatloom.llm import bpe, neighbours, warc
from chatloom.llm.documents import document_key, in_fold, read_corpus_table, text_bytes
from chatloom.llm.jaccard import assign_jaccard_clusters
from chatloom.llm.language import identify_language, train_language_model
from chatloom.llm.licenses import scan_licenses
from chatloom.llm.mixing import round_robin_weights, plan_mix
from chatloom.llm.quality_model import score_quality, train_quality_model
from chatloom.llm.quality_rules import apply_quality_rules
from chatloom.llm.repeats import remove_repeats
from chatloom.llm.vocabulary import read_ranks, vocabulary_file
from chatloom.operators.joins import join_summary
from chatloom.sources.scratch import materialize_result, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_VOCABULARY = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.7
# A repeat that reaches either length is treated as a copied passage rather than a common phrase.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, round_robin_weights(*SOURCE_WEIGHTS)).report()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word shingle similarity and report each one's cluster and edge count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_jaccard_clusters(docs).select("doc_id", "class_id", "n_links")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove long duplicate substrings and report what remains of each document.

    A copied passage of short words may fall below ``min_bytes`` and be retained, so
    ``n_passage_bytes`` also reports the bytes covered by repeats of at least ``PASSAGE_WORDS``
    words or ``PASSAGE_BYTES`` bytes, whether or not they were removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    n_bytes = length(text_bytes()).cast("bigint")
    key = document_key().alias("key")
    n_covered = n_bytes - length("kept")

    def measure_passages() -> DataFrame:
        deduplicated = remove_repeats(docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS)
        return deduplicated.select(key, n_covered.alias("n_passage_bytes")).distinct()

    passage_stats = materialize_result(spark, measure_passages)
    report = remove_repeats(docs, min_bytes).select(
        key,
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_covered.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return join_summary(report, passage_stats, "key").drop("key")


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back and resolve revisit records."""
    archive_dir = output_dir or new_scratch_path(spark)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_records(spark, archive_dir)).drop("url")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token IDs and decoded bytes."""
    pieces = read_ranks(vocabulary_file(TOKEN_VOCABULARY, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    ids_string = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.decode(bpe.encode(docs, pieces), pieces).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose ID is a multiple of ``query_every``."""
    index = neighbours.build_index(read_corpus_table(spark, data_dir, "embeddings"))
    return neighbours.search(index, index.filter(col("vec_id") % query_every == 0), k)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 75% of the labels and score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = in_fold(4, 2)
    network = train_quality_model(docs, labels.filter(~held_out))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices detected in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs).select(
        "doc_id",
        size("licenses").alias("n_licenses"),
        array_join("licenses", " AND ").alias("licenses"),
        array_max("matches.containment").alias("containment"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate line count and filter decision."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "removed_chars"),
        size("removed_lines").alias("n_removed_lines"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train the language classifier on 80% of the documents and predict the language of all."""
    pieces = read_ranks(vocabulary_file(LANGUAGE_VOCABULARY, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_language_model(docs.filter(~held_out), pieces)
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


JOBS = {
    job.__name__: job
    for job in (
        source_mix,
        near_duplicate_classes,
        repeated_passages,
        page_archives,
        token_round_trip,
        nearest_embeddings,
        quality_scores,
        license_findings,
        quality_verdicts,
        document_languages,
    )
}
