"""Detect license notices anywhere in a text using only DataFrame operations.

Texts and templates are tokenised into lowercase alphanumeric terms, then into three-term shingles.
Each text is covered by sliding windows of shingles with 50% overlap. MinHash LSH bands match each
window to templates with a similar window, which also gives the template's likely start position
in the text. Each candidate passage is verified by exact containment: the fraction of the
template's shingles that it contains.

Templates are indexed at every offset, so a verbatim notice always collides. For edited notices,
the number of bands is derived from the worst-case similarity of the best window. Templates are
broadcast, and only candidate passages are shuffled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chatloom.llm.documents import join_annotations, document_key, text_or_empty
from chatloom.llm.license_notices import NOTICES
from chatloom.sources.scratch import materialize

SHINGLE_TERMS = 3
WINDOW_SHINGLES = 4
ROWS_PER_BAND = 2
# Limits the size of the broadcast index, which has a few rows per template character.
MAX_TEMPLATE_CHARACTERS = 200_000


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    min_containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Add the sorted ``licenses`` detected in each text and their supporting ``matches``.

    Each match holds the ``license``, its template's ``containment``, and the passage's
    ``first_term`` and ``n_terms``. A template matches at most once per text, at the position with
    the highest containment (the earliest on ties), and is dropped if a better match overlaps it. A
    passage with word substitutions that still meets ``min_containment`` is retrieved with
    probability at least ``recall``. Verification is quadratic in the match length, so represent
    long licenses by their distinctive paragraphs.

    Null and empty texts have no licenses. Rows with null or duplicate ids are scanned normally.
    Empty input returns an empty DataFrame.
    """
    templates = _build_templates(docs.sparkSession, notices)
    n_bands: dict[int, int] = {}
    for width, n_shingles in (
        templates.select("width", _n_shingles()).distinct().collect()
    ):
        min_bands = required_bands(width, n_shingles, min_containment, recall)
        n_bands[width] = max(min_bands, n_bands.get(width, 1))

    candidates = _find_candidates(docs, templates, n_bands)
    best_matches = _best_matches(
        _verify_candidates(candidates, templates, min_containment)
    )
    annotated = join_annotations(docs, document_key(), best_matches)
    matches = coalesce("matches", array())
    licenses = sort_array(array_distinct(matches["license"]))
    return annotated.withColumns({"licenses": licenses, "matches": matches})


def required_bands(
    width: int, n_shingles: int, min_containment: float, recall: float
) -> int:
    """Return the bands needed for an edited copy of a template to collide with probability ``recall``.

    For any window alignment, the copy contains at least ``n_windows`` disjoint windows. By the
    pigeonhole principle, one of them is missing no more than the average number of shingles.
    """
    n_windows = (n_shingles - _stride(width) + 1) // width
    n_missing = math.floor(round((1 - min_containment) * n_shingles, 9)) // n_windows
    if n_missing == 0:
        return 1
    if n_missing >= width:
        raise ValueError(
            f"a containment of {min_containment} is too low to be found reliably"
        )
    jaccard = (width - n_missing) / (width + n_missing)
    return math.ceil(math.log(1 - recall) / math.log(1 - jaccard**ROWS_PER_BAND))


def _stride(width: int) -> int:
    return max(1, width // 2)


def _terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0).alias("terms")


def _n_shingles() -> Column:
    return size("terms") - (SHINGLE_TERMS - 1)


def _distinct_shingles() -> Column:
    def shingle_at(start: Column) -> Column:
        return concat_ws(" ", F.slice("terms", start, SHINGLE_TERMS))

    return array_distinct(transform(sequence(lit(1), _n_shingles()), shingle_at))


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per ``template`` with its ``license``, ``terms`` and window ``width``."""
    texts = [(name, text) for name, variants in notices.items() for text in variants]
    if not 0 < sum(len(text) for _, text in texts) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the notices must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    entries = array(*[array(lit(name), lit(text)) for name, text in texts])
    has_full_window = _n_shingles() >= WINDOW_SHINGLES + _stride(WINDOW_SHINGLES) - 1
    templates = materialize(
        spark.range(1, numPartitions=1)
        .select(posexplode(entries).alias("template", "entry"))
        .select("template", col("entry")[0].alias("license"), _terms(col("entry")[1]))
        .withColumn("width", when(has_full_window, WINDOW_SHINGLES).otherwise(1))
    )
    if not templates.filter(_n_shingles() < 1).isEmpty():
        raise ValueError(f"a notice needs at least {SHINGLE_TERMS} words")
    return templates


def _with_bands(df: DataFrame, stride: Column, n_bands: Mapping[int, int]) -> DataFrame:
    """Explode ``terms, width`` rows into one row per window ``start`` and LSH ``bucket``."""
    width = col("width")
    start = col("start")
    band = col("band")

    def shingle_hash(offset: int) -> Column:
        # Narrow windows are padded with their last shingle, which does not affect the MinHash.
        first_term = start + least(lit(offset), width - 1)
        return xxhash64(*[get("terms", first_term + i) for i in range(SHINGLE_TERMS)])

    hashes = {
        f"shingle_{offset}": shingle_hash(offset) for offset in range(WINDOW_SHINGLES)
    }
    bands = coalesce(
        *[when(width == w, lit(list(range(n)))) for w, n in n_bands.items()]
    )
    seeds = [band * ROWS_PER_BAND + row for row in range(ROWS_PER_BAND)]
    minhashes = [
        least(*[xxhash64(seed.bitwiseXOR(col(name))) for name in hashes])
        for seed in seeds
    ]
    starts = when(
        _n_shingles() >= width, sequence(lit(0), _n_shingles() - width, stride)
    )
    return (
        df.withColumn("start", explode(starts))
        .withColumns(hashes)
        .withColumn("band", explode(bands))
        .select(*df.columns, "start", xxhash64(width, *minhashes).alias("bucket"))
    )


def _find_candidates(
    docs: DataFrame, templates: DataFrame, n_bands: Mapping[int, int]
) -> DataFrame:
    """Return the candidate ``passage`` around each ``first_term`` where a ``template`` may start."""
    index = _with_bands(templates, lit(1), n_bands).select(
        "bucket",
        "template",
        col("start").alias("offset"),
        size("terms").alias("n_terms"),
    )
    specs = [
        struct(lit(w).alias("width"), lit(_stride(w)).alias("stride")) for w in n_bands
    ]
    texts = docs.select(document_key().alias("key"), _terms(text_or_empty()))
    windows = _with_bands(
        texts.select("*", inline(array(*specs))), col("stride"), n_bands
    )

    # Add a margin on both sides to allow for inserted words.
    first_term = col("start") - col("offset")
    margin = shiftright("n_terms", 2)
    passage_terms = F.slice(
        "terms", greatest(lit(0), first_term - margin) + 1, col("n_terms") + 2 * margin
    )
    return (
        windows.join(broadcast(index), "bucket")
        .select(
            "key",
            "template",
            greatest(lit(0), first_term).alias("first_term"),
            concat_ws(" ", passage_terms).alias("passage"),
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    template_shingles = templates.select(
        "template",
        "license",
        size("terms").alias("n_terms"),
        _distinct_shingles().alias("wanted"),
    )
    containment = size(array_intersect("wanted", _distinct_shingles())) / size("wanted")
    return (
        candidates.withColumn("terms", split("passage", " "))
        .join(broadcast(template_shingles), "template")
        .withColumn("containment", containment)
        .filter(col("containment") >= min_containment)
    )


def _best_matches(verified: DataFrame) -> DataFrame:
    """Return the ``matches`` for each document ``key``, by position and at most one per template."""

    def is_suppressed(match: Column) -> Column:
        def is_better_overlap(other: Column) -> Column:
            stops = [m["first_term"] + m["n_terms"] for m in (match, other)]
            overlaps = greatest(match["first_term"], other["first_term"]) < least(
                *stops
            )
            return overlaps & (other["containment"] > match["containment"])

        return exists("matches", is_better_overlap)

    match = struct("first_term", "n_terms", "license", "containment")
    return (
        verified.groupBy("key", "template")
        .agg(min_by(match, struct(-col("containment"), "first_term")).alias("match"))
        .groupBy("key")
        .agg(sort_array(collect_list("match")).alias("matches"))
        .withColumn("matches", F.filter("matches", lambda match: ~is_suppressed(match)))
    )
