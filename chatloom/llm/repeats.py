"""Exact substring deduplication: remove every long string that occurs more than once in a corpus.

A global suffix array would be many times the size of the corpus, so suffix arrays are built per
bucket, and only where needed. A *window* is a substring of the minimum length. Its *anchor* is its
minimizer: the position with the smallest rolling hash among its first ``search_width`` positions.
Its *bucket* is the substring starting at the anchor that any window with that anchor must contain,
so equal windows share a bucket. Consecutive windows in one bucket are grouped into a *segment*.

1. Shuffle the fingerprints of all segments. Buckets that occur only once contain no repeats.
2. Deduplicate identical segments, so that copies of a text add no sorting work.
3. Fetch the bytes of the unresolved buckets and suffix-sort them with prefix-free parsing, which
   is efficient here because the segments in a bucket are nearly identical.
4. Recursively split buckets too large for one task using a smaller search width, which lengthens
   the bucket key. At a width of one, a bucket is a single window.

An optional minimum word count also covers the few word n-grams that are shorter than a window.
These are matched by fingerprint and need no sorting.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    substring,
)

from chatloom.llm.arrays import flatten_bytes, run_start_mask
from chatloom.llm.documents import (
    join_annotations,
    document_key,
    text_bytes,
    expand_struct,
)
from chatloom.llm.prefix_free import TRIGGER_BYTES, repeated_spans, rolling_hashes
from chatloom.operators.joins import join_summary
from chatloom.session import get_shuffle_partitions
from chatloom.sources.scratch import materialize, materialize_result

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_WINDOW_BATCH_SIZE = 1 << 16
_REACH_DIVISOR = 16


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    min_words: int | None = None,
    whole_characters: bool = False,
    bucket_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Adds ``spans``, the maximal removed ranges as byte offsets into the UTF-8 text, and ``kept``,
    the remaining bytes. All occurrences are removed, including overlapping ones within a text, and
    matches never cross text boundaries. ``whole_characters`` expands spans to character boundaries
    so that ``kept`` is valid UTF-8. ``bucket_bytes`` limits how much a task sorts at once and does
    not affect the result. If ``min_words`` is set, repeated sequences of that many whole words are
    also removed, regardless of their byte length.

    Null text is treated as empty, and texts shorter than every minimum are unchanged. Ids may be
    null or duplicated; duplicate rows count as repeats. Empty input returns an empty DataFrame.
    """
    if min_bytes < 3 * TRIGGER_BYTES:
        raise ValueError(f"min_bytes must be at least {3 * TRIGGER_BYTES}")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(document_key().alias("key"), text_bytes().alias("data"))

    def find_all_spans() -> DataFrame:
        spans = _find_spans(texts, min_bytes, 2 * min_bytes // 3, bucket_bytes)
        if min_words is None:
            return spans
        return (
            spans.union(_repeated_short_runs(texts, min_words, min_bytes))
            .groupBy("key")
            .agg(sort_array(flatten(collect_set("spans"))).alias("spans"))
        )

    doc_spans = materialize_result(docs.sparkSession, find_all_spans)

    @arrow_udf(f"spans {_SPANS_TYPE}, kept binary")
    def strip_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
        rows = zip(data.to_pylist(), spans.to_pylist())
        results = [
            _remove_spans(text, ranges or [], whole_characters) for text, ranges in rows
        ]
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
        )

    return expand_struct(
        join_annotations(docs, document_key(), doc_spans),
        strip_spans(text_bytes(), "spans"),
    )


def _find_spans(
    texts: DataFrame, length: int, search_width: int, bucket_bytes: int
) -> DataFrame:
    """Return sorted, possibly overlapping ``spans`` for each ``key, data`` row with a repeat."""
    segments = materialize_result(
        texts.sparkSession,
        lambda: _filter_shared_buckets(_build_segments(texts, length, search_width)),
    )
    distinct_segments = materialize(
        segments.groupBy("bucket", "digest", "size").agg(
            (count("*") + count_if(col("echo") > 0)).alias("copies"),
            F.min(struct("key", "start")).alias("place"),
        )
    )
    unresolved = materialize(_unresolved_bucket_data(distinct_segments, texts))

    segment_key = struct("bucket", "digest").alias("key")
    full_span = array(
        struct(lit(0).cast("bigint").alias("start"), col("size").alias("stop"))
    )
    matches = distinct_segments.filter(col("copies") > 1).select(
        segment_key, full_span.alias("spans")
    )
    is_oversized = (col("total") > bucket_bytes) & lit(search_width > 1)
    matches = matches.union(
        _find_bucket_spans(unresolved.filter(~is_oversized), length)
    )
    oversized = unresolved.filter(is_oversized).select(segment_key, "data")
    if not oversized.isEmpty():
        reduced_width = max(1, search_width // _REACH_DIVISOR)
        matches = matches.union(
            _find_spans(oversized, length, reduced_width, bucket_bytes)
        )

    start = col("offset") + col("start")
    stop = col("offset") + col("stop") + col("echo")
    span = struct(start.alias("start"), stop.alias("stop"))
    return (
        segments.withColumnsRenamed({"key": "text", "start": "offset"})
        .select("text", "offset", "echo", segment_key)
        .join(matches, "key")
        .select("text", "offset", "echo", inline("spans"))
        .groupBy(col("text").alias("key"))
        .agg(sort_array(collect_set(span)).alias("spans"))
    )


def _build_segments(texts: DataFrame, length: int, search_width: int) -> DataFrame:
    """Return each segment's position and fingerprints. Every window is in exactly one segment."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            for start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
                chunk = data[start : start + _WINDOW_BATCH_SIZE + length - 1]
                rows, columns = _split_into_segments(
                    chunk, offsets - start, length, search_width
                )
                yield pa.record_batch({"key": batch["key"].take(rows), **columns})

    fields_ddl = (
        "start long, size long, echo long, bucket long, digest long, n_anchors long"
    )
    return texts.mapInArrow(
        segment_batches, f"key {dict(texts.dtypes)['key']}, {fields_ddl}"
    )


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, search_width: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Segment a chunk of texts starting at ``offsets``, returning text indices and segment columns.

    Periodic text has a new anchor in each period, all in the same bucket. If their windows are also
    equal, only the first period's segment is emitted, and ``echo`` holds the number of bytes by
    which the repetition extends past it.
    """
    n_windows = len(data) - length + 1
    anchors = _minimizer_positions(data, search_width)[:n_windows]
    text_bounds = np.concatenate([offsets, offsets - length + 1]).clip(0, n_windows)
    bounds = np.union1d(np.flatnonzero(run_start_mask(anchors)), text_bounds)
    starts = bounds[:-1]
    stops = bounds[1:] + length - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_text = stops <= offsets[rows + 1]
    rows = rows[within_text]
    starts = starts[within_text]
    stops = stops[within_text]

    raw = data.tobytes()
    # Use two independent hashes so that bucket and digest form a 128-bit segment fingerprint.
    hash_buckets = partial(_hash_slices, xxhash.xxh64_intdigest, raw)
    hash_segments = partial(_hash_slices, xxhash.xxh3_64_intdigest, raw)
    buckets = hash_buckets(anchors[starts], anchors[starts] + length - search_width + 1)
    digests = hash_segments(starts, stops)
    is_first = run_start_mask(buckets) | run_start_mask(rows)
    repeats_previous = ~is_first & ~run_start_mask(digests)
    is_periodic = repeats_previous | np.roll(repeats_previous, -1)
    first_idx = np.flatnonzero(is_first | run_start_mask(digests * is_periodic))
    n_anchors = np.diff(first_idx, append=len(rows))
    rows = rows[first_idx]
    starts = starts[first_idx]
    run_stops = stops[first_idx + n_anchors - 1]
    stops = np.where(is_periodic[first_idx], stops[first_idx], run_stops)
    return rows, {
        "start": starts - offsets[rows],
        "size": stops - starts,
        "echo": run_stops - stops,
        "bucket": buckets[first_idx],
        "digest": hash_segments(starts, stops),
        "n_anchors": n_anchors,
    }


def _minimizer_positions(data: np.ndarray, search_width: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each range of ``search_width`` hashes."""
    hashes = rolling_hashes(data)
    minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < search_width:
        step = min(width, search_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.uint32).astype(np.int64)


def _hash_slices(
    hash_of: Callable[[bytes], int], raw: bytes, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    slices = map(raw.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(map(hash_of, slices), np.uint64).view(np.int64)


def _filter_shared_buckets(segments: DataFrame) -> DataFrame:
    segments = materialize(segments)
    anchor_counts = segments.groupBy("bucket").agg(
        F.sum("n_anchors").alias("n_anchors")
    )
    shared_buckets = anchor_counts.filter(col("n_anchors") > 1).select("bucket")
    return join_summary(
        segments.drop("n_anchors"), shared_buckets, "bucket", "left_semi"
    )


def _unresolved_bucket_data(
    distinct_segments: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch segment ``data`` and ``total`` size for buckets with a segment that occurs once."""
    unresolved_buckets = (
        distinct_segments.groupBy("bucket")
        .agg(F.sum("size").alias("total"), F.min("copies").alias("fewest"))
        .filter(col("fewest") == 1)
    )
    segment = struct("bucket", "digest", "total", "place.start", "size")
    segments_by_text = (
        join_summary(distinct_segments, unresolved_buckets, "bucket")
        .groupBy("place.key")
        .agg(collect_list(segment).alias("segments"))
    )
    data = substring("data", (col("start") + 1).cast("int"), col("size").cast("int"))
    return (
        join_summary(texts, segments_by_text, "key")
        .select("data", inline("segments"))
        .select("bucket", "digest", "total", data.alias("data"))
        .distinct()
    )


def _find_bucket_spans(segments: DataFrame, length: int) -> DataFrame:
    """Return the spans of each segment that cover windows repeated within its bucket."""
    return (
        segments.select("bucket", "digest", "data")
        .repartition(get_shuffle_partitions(segments.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_sort_buckets, length=length),
            "bucket bigint, digest bigint, start bigint, stop bigint",
        )
        .select(struct("bucket", "digest").alias("key"), array(struct("start", "stop")))
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for bucket_batch in _batch_buckets(batches):
        buckets, digests, texts = zip(*bucket_batch)
        rows, starts, stops = repeated_spans(texts, length)
        key_columns = {
            "bucket": np.array(buckets)[rows],
            "digest": np.array(digests)[rows],
        }
        yield pa.record_batch({**key_columns, "start": starts, "stop": stops})


def _batch_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Group consecutive buckets into batches large enough to amortize building a suffix array."""
    segments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    bucket_batch, n_bytes = [], 0
    for _, bucket in groupby(segments, itemgetter(0)):
        for segment in bucket:
            bucket_batch.append(segment)
            n_bytes += len(segment[-1])
        if n_bytes >= _WINDOW_BATCH_SIZE:
            yield bucket_batch
            bucket_batch, n_bytes = [], 0
    if bucket_batch:
        yield bucket_batch


def _repeated_short_runs(texts: DataFrame, n_words: int, length: int) -> DataFrame:
    """Return ``key, spans`` for each repeated ``n_words``-gram shorter than ``length`` bytes."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            rows, starts, stops = _short_runs(data, offsets, n_words, length)
            raw = data.tobytes()
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": starts - offsets[rows],
                    "stop": stops - offsets[rows],
                    "bucket": _hash_slices(xxhash.xxh64_intdigest, raw, starts, stops),
                    "digest": _hash_slices(
                        xxhash.xxh3_64_intdigest, raw, starts, stops
                    ),
                }
            )

    fields_ddl = "start long, stop long, bucket long, digest long"
    ngrams = materialize(
        texts.mapInArrow(hash_ngrams, f"key {dict(texts.dtypes)['key']}, {fields_ddl}")
    )
    duplicates = ngrams.groupBy("bucket", "digest").count().filter(col("count") > 1)
    return join_summary(ngrams, duplicates, ["bucket", "digest"], "left_semi").select(
        "key", array(struct("start", "stop")).alias("spans")
    )


def _short_runs(
    data: np.ndarray, offsets: np.ndarray, n_words: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and stop of each ``n_words``-gram under ``length`` bytes."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    stops = np.flatnonzero(in_word & ~continues_word[1:])[n_words - 1 :] + 1
    starts = np.flatnonzero(in_word & ~continues_word[:-1])[: len(stops)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_short = (stops - starts < length) & (stops <= offsets[rows + 1])
    return rows[is_short], starts[is_short], stops[is_short]


def _remove_spans(
    text: bytes, spans: list[dict[str, int]], whole_characters: bool
) -> dict:
    """Merge overlapping or adjacent sorted spans and return them with the remaining bytes."""
    merged, kept_parts, cursor = [], [], 0
    for span in spans:
        start = span["start"]
        stop = max(cursor, span["stop"])
        while whole_characters and _is_inside_character(text, start):
            start -= 1
        while whole_characters and _is_inside_character(text, stop):
            stop += 1
        if start > cursor or not merged:
            kept_parts.append(text[cursor:start])
            merged.append({"start": start})
        merged[-1]["stop"] = cursor = stop
    return {"spans": merged, "kept": b"".join([*kept_parts, text[cursor:]])}


def _is_inside_character(text: bytes, offset: int) -> bool:
    return 0 < offset < len(text) and text[offset] & 0xC0 == 0x80
