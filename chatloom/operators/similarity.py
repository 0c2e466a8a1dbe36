"""Jaccard similarity joins that avoid all-pairs comparison."""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from chatloom.operators.bloom import build_bloom_filter, might_contain
from chatloom.operators.joins import join_summary, semi_join
from chatloom.operators.ordering import group_size, position, with_running_aggregates
from chatloom.sources.scratch import materialize

# LSH false negative rate for a pair exactly at the threshold. It is far lower for closer pairs.
MISS_CHANCE = 0.01
# Bands are made as wide, and therefore as selective, as this limit allows.
MAX_BANDS = 64
# Each comparison round searches this many times deeper into the buckets.
WAVE_GROWTH = 32

# Checks whether two sets overlap enough, given the overlap and the sum of their sizes.
OverlapPredicate = Callable[[Column, Column], Column]


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_overlap: int
) -> DataFrame:
    """Find all set pairs with at least ``min_overlap`` shared items and ``threshold`` similarity.

    Takes ``set_id, item`` rows and returns ``set_a < set_b``, ``n_shared`` and ``similarity``.
    The result is exact.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). With items ordered rarest first, similar sets must share an item in their
    prefixes. Frequent blocking keys are extended with subsequent items, so that very common items
    only pair sets that share at least ``min_overlap`` items.
    """
    members = materialize(members.distinct())
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    ranked = with_running_aggregates(
        materialize(join_summary(members, frequencies, "item")),
        ["set_id"],
        ["frequency", "item"],
        descending=True,
        tail=position(),
        size=group_size(),
    )
    ranked = materialize(
        ranked.filter(col("frequency") > 1).select("item", "set_id", "size", "tail")
    )

    def has_enough_overlap(overlap: Column, total_size: Column) -> Column:
        return (overlap >= min_overlap) & _meets_threshold(
            threshold, overlap, total_size
        )

    candidates = _candidate_pairs(
        _generate_blocking_keys(ranked, has_enough_overlap, min_overlap),
        has_enough_overlap,
    )
    n_shared = col("n_shared")
    return (
        candidates.join(ranked.select(col("set_id").alias("small"), "item"), "small")
        .join(ranked.select(col("set_id").alias("large"), "item"), ["large", "item"])
        .groupBy("small", "large", "sizes")
        .agg(count("*").alias("n_shared"))
        .filter(has_enough_overlap(n_shared, col("sizes")))
        .select(
            least("small", "large").alias("set_a"),
            greatest("small", "large").alias("set_b"),
            n_shared,
            (n_shared / (col("sizes") - n_shared)).alias("similarity"),
        )
    )


def _generate_blocking_keys(
    ranked: DataFrame, suffices: OverlapPredicate, max_items: int
) -> DataFrame:
    """Generate each set's blocking keys: hashes of the first items it could share with another set.

    ``at_most`` is an upper bound on the overlap: the key's items plus all more frequent ones. A key
    is extended by one item whenever that produces fewer rows than pairing its sets would.
    """
    max_overlap = col("at_most")
    suffix_length = col("tail")
    can_match = suffices(max_overlap, col("size") + max_overlap)
    blocking_keys = ranked.select(
        xxhash64("item").alias("key"),
        "set_id",
        "size",
        suffix_length,
        suffix_length.alias("at_most"),
    ).filter(can_match)
    next_items = ranked.select("set_id", "item", suffix_length.alias("next_tail"))
    for n_items in range(1, max_items):
        costs = blocking_keys.groupBy("key").agg(
            (count("*") ** 2 > 4 * F.sum(suffix_length)).alias("is_crowded")
        )
        hot_keys = materialize(costs.filter("is_crowded").select("key"))
        extended_keys = (
            blocking_keys.join(hot_keys, "key", "left_semi")
            .join(next_items, "set_id")
            .filter(col("next_tail") < suffix_length)
            .select(
                xxhash64("key", "item").alias("key"),
                *("set_id", "size", col("next_tail").alias("tail")),
                (col("next_tail") + n_items).alias("at_most"),
            )
        )
        unchanged_keys = blocking_keys.join(hot_keys, "key", "left_anti")
        blocking_keys = materialize(
            unchanged_keys.union(extended_keys.filter(can_match))
        )
    return blocking_keys


def _candidate_pairs(points: DataFrame, suffices: OverlapPredicate) -> DataFrame:
    """Return ``small, large, sizes`` for pairs that share a blocking key and may overlap enough."""

    def alias_join_side(name: str, df: DataFrame) -> DataFrame:
        return df.drop("tail").toDF("key", name, f"{name}_size", f"{name}_at_most")

    smaller = alias_join_side(
        "small", points.filter(suffices(col("at_most"), 2 * col("size")))
    )
    total_size = col("small_size") + col("large_size")
    return (
        smaller.join(alias_join_side("large", points), "key")
        .filter(array("small_size", "small") < array("large_size", "large"))
        .filter(suffices(least("small_at_most", "large_at_most"), total_size))
        .select("small", "large", total_size.alias("sizes"))
        .distinct()
    )


def find_similar_matches(
    texts: DataFrame, known: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one ``known_id`` and its ``similarity`` for each near-duplicate of a known text.

    Both inputs are materialized ``id, terms`` tables, where ``terms`` is a non-empty array of
    distinct 64-bit hashes. Every match is verified, so there are no false positives, but MinHash
    banding may produce a few false negatives.

    A campaign can put a huge number of variants in one bucket. Each text is therefore compared with
    a single known text from its smallest bucket first, then with the rest in growing batches until
    it matches or runs out of candidates. Identical term sets are deduplicated.

    Most texts have no match. They are removed first by prefilters that add no false negatives,
    which avoids shuffling all their band keys and spurious candidate pairs.
    """

    def deduplicate_by_terms(df: DataFrame, id_col: str) -> DataFrame:
        return materialize(df.groupBy(term_set).agg(F.min("id").alias(id_col)))

    term_set = sort_array("terms").alias("terms")
    known = deduplicate_by_terms(known, "known_id")
    lsh_index = materialize(
        known.withColumns(_parity_signature("known_")).select(
            "known_id", "known_n_terms", "known_parity", _explode_lsh_buckets(threshold)
        )
    )
    texts = _filter_candidates(texts.select("id", "terms"), lsh_index, threshold)
    distinct_texts = deduplicate_by_terms(texts, "id")
    matched = _match_distinct(distinct_texts, known, lsh_index, threshold).join(
        distinct_texts, "id"
    )
    return texts.select("id", term_set).join(matched.drop("id"), "terms").drop("terms")


def _filter_candidates(
    texts: DataFrame, lsh_index: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep texts that share an LSH bucket with a known text whose signature allows a match."""
    with_signatures = texts.withColumns(_parity_signature())
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(lsh_index, "bucket")
    )
    join_condition = (col("bucket") == col("known_bucket")) & _passes_signature_filter(
        threshold
    )
    candidate_signatures = materialize(
        with_signatures.select(
            "n_terms", "parity", _explode_lsh_buckets(threshold, bloom_filter)
        )
        .distinct()
        .join(
            lsh_index.withColumnRenamed("bucket", "known_bucket"),
            join_condition,
            "left_semi",
        )
        .select("n_terms", "parity")
        .distinct()
    )
    bloom_filter.unpersist()
    return materialize(
        semi_join(with_signatures, candidate_signatures).select(texts.columns)
    )


def _parity_signature(prefix: str = "") -> dict[str, Column]:
    """Build a set signature: ``n_terms`` and a 64-bit ``parity`` where each term flips one bit."""

    def flip_bit(bits: Column, term: Column) -> Column:
        bit_index = term.bitwiseAND(63).cast("int")
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    parity = aggregate("terms", lit(0).cast("long"), flip_bit)
    return {f"{prefix}n_terms": size("terms"), f"{prefix}parity": parity}


def _passes_signature_filter(threshold: Fraction) -> Column:
    """Check whether a text and a known text could meet ``threshold``, based on their signatures.

    Shared terms flip the same bits in both parities, so each differing bit implies an unshared term.
    """
    n_terms = col("n_terms")
    known_n_terms = col("known_n_terms")
    hamming_distance = bit_count(col("parity").bitwiseXOR(col("known_parity")))
    min_unshared = greatest(hamming_distance, F.abs(n_terms - known_n_terms))
    total_size = n_terms + known_n_terms
    return _meets_threshold(
        threshold, shiftright(total_size - min_unshared, 1), total_size
    )


def _match_distinct(
    texts: DataFrame, known: DataFrame, lsh_index: DataFrame, threshold: Fraction
) -> DataFrame:
    with_sort_key = lsh_index.withColumn("draw", xxhash64("known_id", "bucket"))
    buckets = materialize(
        with_running_aggregates(
            with_sort_key, ["bucket"], ["draw"], place=position(), size=group_size()
        ).drop("draw")
    )
    bucket_heads = buckets.filter(col("place") == 1).select(
        "bucket", "size", col("known_id").alias("head")
    )
    probes = texts.withColumns(_parity_signature()).select(
        "id", "n_terms", "parity", _explode_lsh_buckets(threshold)
    )
    # Spark's size estimates ignore explodes, so without the hint it might broadcast the probes.
    pending = materialize(probes.hint("merge").join(bucket_heads, "bucket"))

    initial_pairs = pending.groupBy("id").agg(
        min_by("head", struct("size", "head")).alias("known_id")
    )
    matches = materialize(_closest(initial_pairs, texts, known, threshold))
    offset, batch_end = 0, WAVE_GROWTH
    while True:
        pending = materialize(
            pending.filter(col("size") > offset).join(matches, "id", "left_anti")
        )
        if pending.isEmpty():
            return matches
        batch = buckets.filter(col("place").between(offset + 1, batch_end))
        candidates = pending.join(batch, "bucket").filter(
            _passes_signature_filter(threshold)
        )
        pairs = candidates.select("id", "known_id").distinct()
        matches = matches.union(materialize(_closest(pairs, texts, known, threshold)))
        offset = batch_end
        batch_end = batch_end * WAVE_GROWTH


def _closest(
    pairs: DataFrame, texts: DataFrame, known: DataFrame, threshold: Fraction
) -> DataFrame:
    overlap = size(array_intersect("terms", "known_terms"))
    total_size = size("terms") + size("known_terms")
    match = struct((overlap / (total_size - overlap)).alias("similarity"), "known_id")
    return (
        pairs.join(texts, "id")
        .join(known.withColumnRenamed("terms", "known_terms"), "known_id")
        .filter(_meets_threshold(threshold, overlap, total_size))
        .groupBy("id")
        .agg(F.max(match).alias("best"))
        .select("id", "best.known_id", "best.similarity")
    )


def _meets_threshold(
    threshold: Fraction, overlap: Column, total_size: Column
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    weight = threshold.numerator + threshold.denominator
    return (
        overlap.cast("long") * weight >= total_size.cast("long") * threshold.numerator
    )


def _explode_lsh_buckets(
    threshold: Fraction, bloom_filter: Broadcast | None = None
) -> Column:
    """Emit one ``bucket`` per MinHash band, using enough bands to satisfy ``MISS_CHANCE``.

    If ``bloom_filter`` is given, buckets that are not in it are skipped.
    """
    band_width = max(
        1, math.floor(math.log(1 - MISS_CHANCE ** (1 / MAX_BANDS), threshold))
    )
    n_bands = math.ceil(math.log(MISS_CHANCE, 1 - float(threshold) ** band_width))
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(n_bands, band_width), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def band_keys(term_hashes: pa.Array) -> pa.Array:
        hashes = term_hashes.flatten().to_numpy().view(np.uint64)
        lengths = term_hashes.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        keys = np.zeros((n_bands, len(lengths)), np.uint64)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key += np.minimum.reduceat(hashes * multiplier, starts)
        keys = keys.T.view(np.int64)
        mask = (
            might_contain(bloom_filter.value, keys)
            if bloom_filter
            else np.ones(keys.shape, bool)
        )
        offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, keys[mask])

    return explode(band_keys("terms")).alias("bucket")
