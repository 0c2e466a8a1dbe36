"""Rule-based quality filtering using only native DataFrame operations.

The base rules check each text on its own, for minimum word count and excessive repetition. The
boilerplate rule works across documents: it removes lines shared by many documents from the same
host and rejects documents with too little text left. Near-duplicates also share lines, so at least
one document in each near-duplicate group retains its text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from chatloom.llm.documents import (
    SPACE,
    WORD_CHARACTER,
    join_annotations,
    text_or_empty,
    expand_struct,
    extract_words,
)
from chatloom.operators.joins import join_summary, semi_join
from chatloom.sources.scratch import materialize, materialize_result

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 5
# N-gram overlap thresholds: near-duplicates exceed the first; unrelated texts are at or below
# the second.
NEAR_COPY_OVERLAP = 0.8
UNRELATED_OVERLAP = 0.5
# For texts with more n-grams than this, overlap is estimated from a bottom-k hash sketch.
SKETCH_WINDOWS = 128

_LINE = ["host", "line_hash"]
_TEXT = ["host", "text_hash"]
_WORD_COUNTS = ["n_words", "word_chars", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents,
    regardless of host size. Set ``max_line_share`` to exempt lines that appear in at most that
    fraction of the host's documents; by default none are exempt. Exact duplicates count as one
    document and are left to deduplication, which keeps one copy. A document is marked ``depleted``
    if boilerplate accounts for more than ``max_removed_share`` of its word characters.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.0
    max_removed_share: float = 0.8


DEFAULT_LIMITS = QualityThresholds()


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = DEFAULT_LIMITS,
    host_col: str = "source",
) -> DataFrame:
    """Add the ``text_metrics`` columns, the rule results and the text with boilerplate removed.

    ``removed_lines`` holds the 0-based indices of boilerplate lines, ``removed_chars`` counts their
    word characters, and ``clean_text`` is the remaining text. A document is ``kept`` unless it is
    ``base_failed`` or ``depleted``. Lines are compared after lowercasing and collapsing runs of
    whitespace and runs of digits.

    A line that is frequent only because of a near-duplicate group is treated as content. It is
    retained in the group's first document, and in documents that its removal would truncate without
    marking them ``depleted``, so that deduplication can still match them. The rest of the group is
    marked ``depleted``.

    Null text has no words and fails the base rules. Null hosts form their own group. Rows with null
    or duplicate ids are evaluated normally. Empty input returns an empty DataFrame.
    """
    text = text_or_empty()
    key = struct(
        "doc_id", xxhash64(host_col).alias("host"), xxhash64(text).alias("text_hash")
    )
    stats = materialize_result(
        docs.sparkSession, lambda: _compute_document_stats(docs, key, limits)
    )
    # Compute metrics before the join so the text is shuffled only if it is used downstream.
    annotated = join_annotations(
        docs.withColumns(_basic_metrics(text)), key, stats
    ).withColumns(
        {
            "removed_lines": coalesce("removed_lines", array()),
            "removed_chars": coalesce("removed_chars", lit(0)),
        }
    )
    base_failed = _fails_base_rules(col("n_words"), col("n_repeat_words"), limits)
    is_depleted = col("removed_chars") > limits.max_removed_share * col("word_chars")
    return annotated.withColumns(
        {
            "base_failed": base_failed,
            "depleted": is_depleted,
            "kept": ~base_failed & ~is_depleted,
            "clean_text": _remove_lines(col("text"), col("removed_lines")),
        }
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics for a non-null text.

    ``n_words`` counts words, ``word_chars`` the code points in those words, ``n_symbols`` markup
    characters, ``n_dup_lines`` lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` words covered by a 5-gram that occurs more than once.
    """

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            **_basic_metrics(text),
            "n_repeat_words": _n_repeat_words(words),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return _let(extract_words(text), build_metrics)


def _basic_metrics(text: Column) -> dict[str, Column]:
    """Return the metrics that do not require splitting the text into words."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return {
        "n_symbols": regexp_count(text, lit(SYMBOL)).cast("bigint"),
        "n_dup_lines": _let(lines, _n_duplicates).cast("bigint"),
    }


def _fails_base_rules(
    n_words: Column, n_repeat_words: Column, limits: QualityThresholds
) -> Column:
    is_repetitive = 100 * n_repeat_words > limits.max_repeat_percent * n_words
    return (n_words < limits.min_words) | is_repetitive


def _normalize_text(text: Column) -> Column:
    return regexp_replace(lower(text), "[0-9]+", "0")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def _n_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _n_repeat_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, skipping the sort if all n-gram hashes differ."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + step] for step in range(WINDOW_WORDS)]

    def ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (get(ngrams, index + step)["words"] for step in (-1, 1))
            return (ngram["words"] == before) | (ngram["words"] == after)

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeats: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(lit(WINDOW_WORDS), start - get(repeats, index - 1))

        return aggregate(
            transform(repeats, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    repeats = _let(sort_array(transform(starts, ngram_struct)), find_repeat_starts)
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_let(hashes, _n_duplicates) == 0, 0)
        .otherwise(_let(repeats, count_covered_words))
    )


def _compute_document_stats(
    docs: DataFrame, key: Column, limits: QualityThresholds
) -> DataFrame:
    """Compute each document's word counts and boilerplate lines, sharing one n-gram pass."""
    texts = docs.select(key.alias("key"), "text")
    profiles = materialize(
        expand_struct(texts, _text_profile(text_or_empty())).drop("text")
    )
    counts = profiles.select("key", *_WORD_COUNTS).distinct()
    return counts.join(_find_boilerplate(texts, profiles, limits), "key", "left")


def _find_boilerplate(
    texts: DataFrame, profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return ``removed_lines`` and ``removed_chars`` for each document with boilerplate."""
    normalized_line = col("spaced")
    # Skip single spaces: they make up most of the whitespace and need no replacement.
    space_regex = rf"{SPACE}{{2,}}|[\x09-\x0D]"
    lines = materialize(
        texts.select("key", split(text_or_empty(), "\n").alias("lines"))
        .select("key", posexplode_outer("lines").alias("number", "line"))
        .filter(col("line").rlike(WORD_CHARACTER))
        .select(
            "key",
            "number",
            trim(regexp_replace("line", space_regex, " ")).alias("spaced"),
        )
        .select(
            "key.*",
            "number",
            xxhash64(_normalize_text(normalized_line)).alias("line_hash"),
            length(replace(normalized_line, lit(" "))).alias("n_chars"),
        )
    )

    n_documents = count_distinct("text_hash")
    boilerplate = (
        lines.groupBy("host", "line_hash")
        .agg(n_documents.alias("with_line"))
        .filter(col("with_line") > limits.max_line_documents)
    )
    if limits.max_line_share:
        host_counts = lines.groupBy("host").agg(n_documents.alias("on_host"))
        boilerplate = join_summary(boilerplate, host_counts, "host").filter(
            col("with_line") > limits.max_line_share * col("on_host")
        )
    frequent_lines = materialize(join_summary(lines, boilerplate, _LINE, "left_semi"))
    exempt_lines = _find_exempt_lines(
        materialize(_frequent_line_documents(frequent_lines, profiles, limits)),
        profiles,
        limits,
    )
    zero = lit(0).cast("bigint")
    return (
        join_summary(frequent_lines, exempt_lines, [*_TEXT, "line_hash"], "left_anti")
        .groupBy(struct("doc_id", *_TEXT).alias("key"))
        .agg(sort_array(collect_set(struct("number", "n_chars"))).alias("removed"))
        .select(
            "key",
            col("removed.number").alias("removed_lines"),
            aggregate("removed.n_chars", zero, lambda acc, x: acc + x).alias(
                "removed_chars"
            ),
        )
    )


def _text_profile(text: Column) -> Column:
    """Return a struct of word counts and a bottom-k ``sketch`` of normalized n-gram hashes."""

    def hash_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(lit(1), size(words) - WINDOW_WORDS + 1))
        hashes = transform(
            starts, lambda start: F.hash(F.slice(words, start, WINDOW_WORDS))
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            array_distinct(hashes).alias("hashes"),
        )

    def build_profile(ngram_stats: Column) -> Column:
        n_words = ngram_stats["n_words"]
        hashes = ngram_stats["hashes"]
        all_unique = size(hashes) > n_words - WINDOW_WORDS
        n_repeat_words = when(all_unique, 0).otherwise(
            _let(extract_words(text), _n_repeat_words)
        )
        word_chars = length(regexp_replace(replace(text, lit(" ")), SPACE, ""))
        return struct(
            n_words.alias("n_words"),
            word_chars.cast("bigint").alias("word_chars"),
            n_repeat_words.cast("bigint").alias("n_repeat_words"),
            F.slice(sort_array(hashes), 1, SKETCH_WINDOWS).alias("sketch"),
        )

    return _let(_let(extract_words(_normalize_text(text)), hash_ngrams), build_profile)


def _frequent_line_documents(
    frequent_lines: DataFrame, profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return one row per frequent line and distinct text, summing ``n_chars`` over occurrences.

    ``rank`` orders texts that pass the base rules first, then by ascending id.
    """
    line_totals = (
        frequent_lines.groupBy(*_TEXT, "line_hash", "number", "n_chars")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy(*_TEXT, "line_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("n_chars").alias("n_chars"))
    )
    min_hash = col("sketch")[0].alias("min_hash")
    texts = profiles.select("key.host", "key.text_hash", *_WORD_COUNTS, min_hash)
    fails = _fails_base_rules(col("n_words"), col("n_repeat_words"), limits).alias(
        "fails"
    )
    rank = struct(fails, isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    return line_totals.join(texts.dropDuplicates(_TEXT), _TEXT).select(
        *_TEXT, "line_hash", "n_chars", "word_chars", "min_hash", rank.alias("rank")
    )


def _compare_with_references(line_docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each text's ``overlap`` with the reference text of each of its frequent lines.

    A line's reference (the ``model`` column) is the first-ranked text among those with the most
    common minimum hash. This makes it representative, so a group of any size needs only one
    comparison per member. ``leads`` is true for the reference and any text ranked before it.
    Sketches are wide, so they are joined last, once per text and reference rather than per line.
    """
    references = materialize(
        line_docs.groupBy(*_LINE, "min_hash")
        .agg(F.count("*").alias("votes"), F.min("rank").alias("model"))
        .groupBy(*_LINE)
        .agg(F.min(struct(-col("votes"), "model"))["model"].alias("model"))
    )
    ranks_at_or_before_ref = (col("rank") <= col("model")).alias("leads")
    pairs = (
        join_summary(line_docs, references, _LINE)
        .groupBy(
            *_TEXT, col("model.text_hash").alias("model_hash"), ranks_at_or_before_ref
        )
        .agg(collect_list("line_hash").alias("lines"))
    )
    sketches = profiles.select("key.host", "key.text_hash", "sketch").dropDuplicates(
        _TEXT
    )
    ref_sketches = semi_join(
        sketches, references.select("host", "model.text_hash")
    ).select(
        "host",
        col("text_hash").alias("model_hash"),
        col("sketch").alias("model_sketch"),
    )
    n_shared = size(array_intersect("sketch", "model_sketch"))
    pairs_with_sketches = pairs.join(sketches, _TEXT)
    return (
        # Use a sort-merge join: broadcasting the reference sketches would add memory pressure to
        # tasks that already sort two tables.
        join_summary(
            pairs_with_sketches.hint("merge"), ref_sketches, ["host", "model_hash"]
        )
        .withColumn(
            "overlap", n_shared / greatest(size("sketch"), size("model_sketch"))
        )
        .select(*_TEXT, explode("lines").alias("line_hash"), "overlap", "leads")
    )


def _find_exempt_lines(
    line_docs: DataFrame, profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the frequent lines each text retains as content shared with its near-duplicates.

    A line counts as content if most texts containing it are near-duplicates and too few are
    unrelated for it to qualify as boilerplate.
    """
    overlaps = materialize(_compare_with_references(line_docs, profiles))
    is_near_duplicate = col("overlap") > NEAR_COPY_OVERLAP
    n_unrelated = count_if(col("overlap") <= UNRELATED_OVERLAP)
    mostly_duplicates = 2 * count_if(is_near_duplicate) > F.count("*")
    content_lines = (
        overlaps.groupBy(*_LINE)
        .agg(
            (mostly_duplicates & (n_unrelated <= limits.max_line_documents)).alias(
                "is_content"
            )
        )
        .filter("is_content")
    )
    is_depleted = F.sum("n_chars") > limits.max_removed_share * F.max("word_chars")
    return (
        join_summary(
            overlaps.filter(is_near_duplicate), content_lines, _LINE, "left_semi"
        )
        .groupBy(*_TEXT)
        .agg(collect_list("line_hash").alias("lines"), bool_and("leads").alias("leads"))
        .join(line_docs.groupBy(*_TEXT).agg(is_depleted.alias("depleted")), _TEXT)
        .filter(col("leads") | ~col("depleted"))
        .select(*_TEXT, explode("lines").alias("line_hash"))
    )


def _remove_lines(text: Column, indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(size(indices) == 0, text).otherwise(
        _let(split(text, "\n"), join_remaining)
    )
