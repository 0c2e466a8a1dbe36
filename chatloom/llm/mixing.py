"""Mix sources to target weights, interleaved so the weights hold over any contiguous range.

Each source's documents are shuffled once per epoch and concatenated into a stream of words, which
is truncated at the source's target and split into fixed-size blocks. The mix has one slot per
block. Slots are mapped onto a ring with a golden-ratio stride, and each source is assigned a range
of the ring proportional to its block count, which spreads its slots evenly. A source's n-th slot
receives its n-th block.

Only DataFrame operations are used. Running totals within a source are computed in slices, so there
is no limit on the size or number of sources.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from chatloom.llm.documents import (
    SPACE,
    WORD_CHARACTER,
    document_key,
    text_or_empty,
    temp_column_name,
    extract_words,
)
from chatloom.operators.ordering import position, with_running_aggregates, total
from chatloom.session import SLICE_ROWS, settings, get_slice_rows
from chatloom.sources.scratch import materialize

INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2

# Sources are few and heavily skewed, so split even moderately sized ones across several tasks.
_MIN_SLICE_SIZE = 2048
_MAX_STEP_CANDIDATES = 64
_MAX_POINTS_PER_CELL = 4096


@dataclass(frozen=True)
class MixPlan:
    """Plan for a data mix. None of its DataFrames contains document text.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``documents`` has each
    row's ``size``. ``pieces`` defines the mix: each row maps ``n_words`` words of a document,
    starting at ``first_word``, to word offset ``place`` in the block at ``slot``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, first_slot`` per input row."""
        usage = self.pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        words_taken = coalesce("taken", lit(0)).alias("taken")
        return self.documents.join(usage, "row_id", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "key.source",
            "first_slot",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled occurrence of a document, with its ``epoch`` and ``slot``.

        ``docs`` must be the data the plan was built from. Rows are sorted by the position of their
        first word in the mix, so each output file is a contiguous range that preserves the weights.
        The document in which a source reaches its target is truncated after that word. Rows with
        the same id, source and text all take their remaining columns from one of those rows.
        """
        join_key = temp_column_name(docs)
        sample_col = f"{join_key}use"
        start_aggs = F.min("slot").alias("slot"), min_by("place", "slot").alias("place")
        sample_struct = struct(
            "epoch", "size", *start_aggs, F.sum("n_words").alias("n_words")
        )
        samples = (
            self.pieces.groupBy("key", "row_id", "epoch", "size")
            .agg(sample_struct.alias(sample_col))
            .select(col("key").alias(join_key), sample_col)
        )
        sample = col(sample_col)
        spaced_words = split("text", f"(?<={WORD_CHARACTER})(?={SPACE})")
        truncated = array_join(
            F.slice(spaced_words, 1, sample["n_words"].cast("int")), ""
        )
        text = when(sample["n_words"] < sample["size"], truncated).otherwise(
            col("text")
        )
        # Cast to the stored key's type up front: an implicit cast in the join would reshuffle the text.
        typed_key = document_key("source").cast(samples.schema[join_key].dataType)
        return (
            docs.withColumn(join_key, typed_key)
            .dropDuplicates([join_key])
            .join(samples, join_key)
            .orderBy(sample["slot"], sample["place"])
            .withColumns(
                {"text": text, "epoch": sample["epoch"], "slot": sample["slot"]}
            )
            .drop(join_key, sample_col)
        )


def round_robin_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, ordered by source name."""
    weight_idx = (col("source_rank") - 1) % len(weights)
    return array(*map(lit, weights))[weight_idx.cast("int")]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated by ``source``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (1-based, in
    code point order). Targets are capped at ``max_epochs`` times the source's size, and the excess
    is redistributed to the other sources by weight. Each source contributes its target, rounded to
    the nearest word.

    A null source is treated as a separate source and ranks last. Sources without a positive weight
    and null or blank texts contribute nothing. Every row counts as a document, even if its id is
    null or duplicated. The plan depends only on the rows and ``seed``, and is empty for empty input.
    """
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            document_key("source").alias("key"),
            F.size(extract_words(text_or_empty())).cast("bigint").alias("size"),
        )
    )
    sources = _with_targets(_weight_sources(doc_sizes, weight), budget, max_epochs)
    documents = materialize(
        doc_sizes.join(sources, col("key.source").eqNullSafe(col("source"))).drop(
            "source"
        )
    )
    spark = docs.sparkSession
    with settings(
        spark, {SLICE_ROWS: str(min(_MIN_SLICE_SIZE, get_slice_rows(spark)))}
    ):
        blocks = _build_blocks(documents, max_epochs, block_words, seed)
        pieces = blocks.join(
            _build_schedule(sources, block_words), ["source_rank", "block"]
        )
    return MixPlan(sources, documents, pieces.withColumn("doc_id", col("key.doc_id")))


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / phi`` that is coprime to ``n_slots``, so it visits all points.

    Prefers small terms in the continued fraction of ``stride / n_slots``, as these spread the
    points more evenly.
    """

    def sum_partial_quotients(stride: int) -> int:
        acc, dividend = 0, n_slots
        while stride:
            acc, dividend, stride = acc + dividend // stride, stride, dividend % stride
        return acc

    ideal = round(n_slots * INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(1, ideal - _MAX_STEP_CANDIDATES), ideal + _MAX_STEP_CANDIDATES
    )
    coprimes = [stride for stride in candidates if math.gcd(stride, n_slots) == 1]
    return min(
        coprimes,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _quota() -> Column:
    return F.round("target").cast("bigint")


def _weight_sources(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    sizes = materialize(
        doc_sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    )
    sizes = sizes.withColumn("is_unnamed", col("source").isNull())
    ranked = with_running_aggregates(
        sizes, [], ["is_unnamed", "source"], source_rank=position()
    ).drop("is_unnamed")
    return materialize(
        ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: the weight times a common level, up to the source's cap.

    Sources saturate in order of cap / weight. Treating any prefix of them as saturated and dividing
    the remaining budget among the rest gives a candidate level. The highest candidate is the one
    that uses the full budget.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative = with_running_aggregates(
        sources.filter(weight > 0).withColumn("full_at", cap / weight),
        [],
        ["full_at", "source_rank"],
        caps=total(cap),
        weights=total(weight),
    )
    remaining_words = lit(total_words) * budget - (col("caps") - cap)
    remaining_weight = greatest(weight, lit(total_weight) - (col("weights") - weight))
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, weight * level))


def _build_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``source_rank`` and one of that source's ``block`` indices to each 0-based ``slot``."""
    n_blocks = col("n_blocks")
    block_counts = sources.filter(_quota() > 0).select(
        "source_rank",
        _int_div(_quota() + (block_words - 1), block_words).alias("n_blocks"),
    )
    n_sources, n_slots = block_counts.agg(
        count("*"), coalesce(F.sum(n_blocks), lit(0))
    ).first()

    # Bucket the ring into cells to turn the point-in-range join into an equi-join.
    cell_size = min(_MAX_POINTS_PER_CELL, 1 + n_slots // max(1, n_sources))
    stop, point = col("stop"), col("point")
    cells = sequence(
        _int_div(stop - n_blocks, cell_size), _int_div(stop - 1, cell_size)
    )
    ranges = with_running_aggregates(
        block_counts, [], ["source_rank"], stop=total(n_blocks)
    )
    ring_offset = col("slot").cast("decimal(19)") * golden_ratio_stride(n_slots)
    slots = materialize(
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("point", (ring_offset % max(1, n_slots)).cast("bigint"))
        .withColumn("cell", _int_div(point, cell_size))
        .join(ranges.withColumn("cell", explode(cells)).hint("merge"), "cell")
        .filter((stop - n_blocks <= point) & (point < stop))
        .select("slot", "source_rank")
    )
    ranked = with_running_aggregates(slots, ["source_rank"], ["slot"], block=position())
    return ranked.withColumn("block", col("block") - 1)


def _build_blocks(
    documents: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split each source's word stream into blocks and return the document pieces per ``block``."""
    size, block = col("size"), col("block")
    samples = (
        documents.filter(size > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(col("epoch") * col("source_size") < _quota())
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    stream = with_running_aggregates(
        samples, ["source_rank"], ["epoch", "draw", "row_id"], end=total(size)
    )
    start = col("end") - size
    stop = least("end", _quota())
    spanned_blocks = sequence(
        _int_div(start, block_words), _int_div(stop - 1, block_words)
    )
    piece_start = greatest(start, block * block_words)
    return (
        stream.filter(start < stop)
        .withColumn("block", explode(spanned_blocks))
        .select(
            *("source_rank", "block", "row_id", "key", "size", "epoch"),
            (piece_start - block * block_words).alias("place"),
            (piece_start - start).alias("first_word"),
            (least(stop, (block + 1) * block_words) - piece_start).alias("n_words"),
        )
    )
