"""Tests for generic operators against brute-force results, with large-input code paths forced."""

import itertools
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    last,
    lit,
    row_number,
    spark_partition_id,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chatloom.operators import bloom, joins, similarity, timeline
from chatloom.operators.graphs import connected_components, find_roots
from chatloom.operators.ids import get_max_id, with_new_ids
from chatloom.operators.joins import join_summary
from chatloom.operators.ordering import (
    group_size,
    preceding_max,
    preceding_min,
    position,
    preceding_value,
    with_running_aggregates,
    total,
)
from chatloom.operators.similarity import find_similar_matches, find_similar_sets
from chatloom.session import settings
from chatloom.sources.scratch import materialize
from tests.support import at, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")


def largest_task_share(df) -> float:
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_functions(spark, by, descending):
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", None, "a", "b"]
    df = spark.createDataFrame(
        [
            (
                rng.choice(keys),
                rng.randrange(5),
                row_id,
                rng.choice([None] * 9 + [row_id - 99]),
            )
            for row_id in range(400)
        ],
        "key string, time int, id int, value bigint",
    )
    value = col("value")
    result_df = with_running_aggregates(
        df,
        by,
        ["time", "id"],
        descending=descending,
        position=position(),
        size=group_size(),
        total=total(value),
        highest=preceding_max(value),
        lowest=preceding_min(value),
        previous=preceding_value(value),
    )
    window = Window.partitionBy(*by).orderBy(
        *map(desc if descending else asc, ["time", "id"])
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        row_number().over(window),
        count("*").over(Window.partitionBy(*by)),
        zeroifnull(F.sum(value).over(window)),
        F.max(value).over(preceding_window),
        F.min(value).over(preceding_window),
        last(value, ignorenulls=True).over(preceding_window),
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_running_aggregates_avoid_skew_for_single_key_and_timestamp(spark):
    df = spark.range(20_000).withColumns({"key": col("id") * 0, "time": col("id") * 0})
    assert (
        largest_task_share(
            with_running_aggregates(df, ["key"], ["time", "id"], n=position())
        )
        < 0.35
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 100)
    df = spark.range(0, 40_000, 1, 8).withColumn("key", key)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert largest_task_share(df.join(df.groupBy("key").count(), "key")) >= 0.5
        assert (
            largest_task_share(join_summary(df, df.groupBy("key").count(), "key")) < 0.2
        )


def test_range_join_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(timeline, "EVENTS_PER_BLOCK", 3)
    monkeypatch.setattr(joins, "NUMBERS_PER_BUNDLE", 4)
    rng = random.Random(1)
    events = [(rng.choice("aab"), at(rng.randrange(30)), -n) for n in range(150)]
    intervals = []
    for n in range(60):
        start = rng.randrange(-2, 32)
        end = rng.choice([None, at(start), at(start + rng.randrange(9))])
        intervals.append((rng.choice("abc"), n, at(start), end))

    joined_df = timeline.range_join(
        spark.createDataFrame(
            intervals, "key string, span int, start timestamp, end timestamp"
        ),
        spark.createDataFrame(events, "key string, at timestamp, event bigint"),
        ["key"],
        ("start", "end"),
        "event",
    )
    expected = []
    for key, interval_id, start, end in intervals:
        matching_events = [
            row
            for row in sorted(events)
            if row[0] == key and start <= row[1] < (end or at(99))
        ]
        expected += [
            (interval_id, nth, row[2]) for nth, row in enumerate(matching_events, 1)
        ]
    assert collect_sorted_rows(joined_df, "span", "nth", "event") == expected


def test_range_join_prunes_partitions_on_both_sides(spark, capsys):
    intervals = [
        ("a", 1, at(0), None),
        ("a", 1, at(0), None),
        ("a", None, at(2), at(3)),
    ]
    intervals += [(None, 2, at(0), None), ("a", 3, at(1), at(1)), ("", 4, at(0), None)]
    events = [
        ("a", at(1), 1),
        ("a", at(2), 2),
        ("a", at(2), 2),
        (None, at(1), 3),
        ("", at(1), 4),
    ]
    joined_df = timeline.range_join(
        spark.createDataFrame(
            intervals, "key string, span int, start timestamp, end timestamp"
        ),
        spark.createDataFrame(events, "key string, at timestamp, event bigint"),
        ["key"],
        ("start", "end"),
        "event",
    )
    joined_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"PartitionFilters: .*_is_probe", plan))
        == plan.count("ReadSchema")
        == 2
    )
    expected = [(None, 1, 2), (None, 2, 2), (1, 1, 1), (1, 2, 2), (1, 3, 2), (4, 1, 4)]
    assert collect_sorted_rows(joined_df, "span", "nth", "event") == expected


@pytest.mark.parametrize(
    "rows", [[], [(True, 1)], [(None, 1), (False, None), (True, 3)]]
)
def test_partitioned_materialize_preserves_rows_and_schema(spark, rows):
    df = spark.createDataFrame(rows, "_flag boolean, value int")
    partitioned_df = materialize(df, split_by="_flag")
    assert (
        partitioned_df.dtypes == df.dtypes
        and collect_sorted_rows(partitioned_df) == rows
    )


def test_finds_roots_of_long_chain_and_star_graphs(spark):
    chain = [(node, node - 1) for node in range(1, 700)]
    star = [(node, -1) for node in range(1000, 1100)]
    roots_df = find_roots(
        spark.createDataFrame(chain + star, "node bigint, parent bigint")
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, -1, 1) for node, _ in star
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_connected_components_of_shuffled_paths(spark):
    nodes = random.Random(2).sample(range(-500, 500), 240)
    paths = [nodes[:200], nodes[200:238], nodes[238:]]
    edges = [edge for path in paths for edge in itertools.pairwise(path)] + [(999, 999)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(path)) for path in paths for node in path
    )


def test_similar_sets_match_brute_force_with_frequent_items(spark):
    rng = random.Random(3)
    sets = {
        set_id: {-1, -2, *rng.sample(range(25), rng.randrange(14))}
        for set_id in range(70)
    }
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, "set_id bigint, item bigint"), Fraction(1, 3), 3
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b]) >= max(3, len(sets[a] | sets[b]) / 3)
    ]


def test_frequent_items_do_not_inflate_candidate_pairs(spark, monkeypatch):
    """Any two distinct sets share at most two of their three items, each of which is in 64 sets."""
    triples = list(itertools.product(range(8), range(10, 18), range(20, 28)))
    members = [
        (n, item) for n, items in enumerate([*triples, triples[0]]) for item in items
    ]
    original_candidate_pairs = similarity._candidate_pairs
    candidate_dfs = []

    def spy(*args):
        candidate_dfs.append(original_candidate_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_candidate_pairs", spy)
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, ["set_id", "item"]), Fraction(1, 4), 3
    )
    assert collect_sorted_rows(pairs_df) == [(0, 512, 3, 1.0)] and candidate_dfs[
        0
    ].count() < 4 * len(triples)


def test_single_match_in_large_lsh_bucket_is_not_dropped(spark):
    """Each text shares LSH buckets with hundreds of others, but only one has similarity 0.7."""

    def make_texts_df(term_offset: int):
        rows = [
            (
                n,
                [
                    *range(-13, 0),
                    n,
                    *range(term_offset + 3 * n, term_offset + 3 * n + 3),
                ],
            )
            for n in range(300)
        ]
        hashes = transform("terms", lambda term: xxhash64(term))
        return spark.createDataFrame(rows, ["id", "terms"]).withColumn("terms", hashes)

    matches = collect_sorted_rows(
        find_similar_matches(make_texts_df(1000), make_texts_df(2000), Fraction(7, 10))
    )
    assert all(row == (row[0], row[0], 0.7) for row in matches)
    assert len(matches) >= 285


def test_duplicate_texts_are_compared_once(spark, monkeypatch):
    original_closest = similarity._closest
    pair_counts = []

    def spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_closest(pairs_df, *args)

    monkeypatch.setattr(similarity, "_closest", spy)
    duplicates_df = spark.range(500).withColumn(
        "terms", array(*map(xxhash64, map(lit, "abc")))
    )
    assert find_similar_matches(
        duplicates_df, duplicates_df, Fraction(7, 10)
    ).count() == 500 and pair_counts == [1]


def make_term_sets_df(spark, term_sets):
    df = spark.createDataFrame(
        list(enumerate(term_sets)), "id bigint, terms array<bigint>"
    )
    return df.withColumn("terms", transform("terms", lambda term: xxhash64(term)))


def test_lsh_false_positives_are_pruned_before_comparison(spark, monkeypatch):
    """All texts share 12 of their 20 terms, and only one also appears in the reference set."""
    original_closest = similarity._closest
    pair_counts = []

    def spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_closest(pairs_df, *args)

    monkeypatch.setattr(similarity, "_closest", spy)
    term_sets = [[*range(-12, 0), *range(8 * n, 8 * n + 8)] for n in range(599)]
    matches_df = find_similar_matches(
        make_term_sets_df(spark, term_sets[:300]),
        make_term_sets_df(spark, term_sets[299:]),
        Fraction(7, 10),
    )
    assert collect_sorted_rows(matches_df) == [(299, 0, 1.0)] and sum(pair_counts) < 100


def test_bloom_filter_prunes_most_buckets_without_reference_texts(spark):
    texts_df = make_term_sets_df(
        spark, [list(range(10 * n, 10 * n + 10)) for n in range(1000)]
    )
    index_df = texts_df.filter("id < 50").select(
        "id", similarity._explode_lsh_buckets(Fraction(7, 10))
    )
    bucket_filter = spark.sparkContext.broadcast(
        bloom.build_bloom_filter(index_df, "bucket")
    )
    probes_df = texts_df.select(
        "id", similarity._explode_lsh_buckets(Fraction(7, 10), bucket_filter)
    )
    assert collect_sorted_rows(probes_df.filter("id < 50")) == collect_sorted_rows(
        index_df
    )
    assert probes_df.filter("id >= 50").count() < 950


def test_signature_filter_keeps_pairs_exactly_at_threshold(spark):
    cases = [
        (n, n_exclusive) for n in (1, 2, 3, 10, 40) for n_exclusive in range(3 * n + 1)
    ]
    texts_df = make_term_sets_df(
        spark, [list(range(7 * n + n_exclusive)) for n, n_exclusive in cases]
    )
    reference_df = make_term_sets_df(
        spark, [list(range(n_exclusive, 10 * n)) for n, n_exclusive in cases]
    )
    pairs_df = texts_df.withColumns(similarity._parity_signature()).join(
        reference_df.withColumns(similarity._parity_signature("known_")), "id"
    )
    assert pairs_df.filter(
        similarity._passes_signature_filter(Fraction(7, 10))
    ).count() == len(cases)


def test_overloaded_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 100)
    keys_df = spark.range(2000).select(xxhash64("id").alias("key"))
    bloom_filter = bloom.build_bloom_filter(keys_df, "key")
    assert (
        len(bloom_filter) == 100
        and bloom.might_contain(bloom_filter, keys_df.toArrow()["key"].to_numpy()).all()
    )


@pytest.mark.parametrize("keys", [[5, -3, 9], [2**63 - 1, -(2**63), 0]])
def test_new_ids_are_unique_and_follow_key_order(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    assert collect_sorted_rows(with_new_ids(df, "key", 40)) == list(
        zip(sorted(keys), [41, 42, 43])
    )


def test_id_overflow_raises(spark):
    with pytest.raises(OverflowError, match="not enough ids"):
        with_new_ids(spark.range(2), "id", 2**63 - 2, "new_id")


def test_max_id_includes_in_range_dangling_foreign_keys(spark):
    foreign_keys_df = spark.createDataFrame(
        [(70,), (None,), (2**63 - 1,)], "user_id bigint"
    )
    assert get_max_id(spark.range(10), foreign_keys_df) == 70
    assert get_max_id(spark.range(-9, -2)) == 0
