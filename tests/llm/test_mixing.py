"""Tests for source mixing against a pure Python reference implementation."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from chatloom.llm.mixing import golden_ratio_stride, round_robin_weights, plan_mix
from chatloom.sources.scratch import materialize
from tests.llm.corpus import documents, random_text, words
from tests.support import collect_sorted_rows

SOURCES = ["B", "a", "hot", "hot", "hot", "é", "￮", "😀", None]
ROWS = [(n, random_text(n, n * 7 % 40), "en", SOURCES[n % 9]) for n in range(300)]
ROWS += [ROWS[1], ROWS[1], (None, "no id", None, "a"), (300, None, None, "blank")]
ROWS += [(301, random_text("long", 5000), "en", "hot")]


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    capped_targets: dict[str | None, float] = {}
    while True:
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped_targets[name] = 2 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        documents(spark, ROWS), round_robin_weights(5, 2, 1), block_words=16
    )


def test_sources_meet_targets_within_per_document_epoch_limit(mix):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(words(text))
    targets = reference_targets(sizes)
    report = mix.report().collect()
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (doc_id, len(words(text))) for doc_id, text, *_ in ROWS
    )
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_are_equal_sized_and_interleaved_proportionally(mix):
    blocks = collect_sorted_rows(
        mix.pieces.groupBy("slot", "source_rank", "block").sum("n_words")
    )
    slots, sources, block_indices, sizes = map(np.array, zip(*blocks))
    assert slots.tolist() == list(range(len(slots)))
    for source in set(sources):
        source_mask = sources == source
        assert block_indices[source_mask].tolist() == list(range(source_mask.sum()))
        assert set(sizes[source_mask][:-1]) == {16}
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_plan_is_independent_of_row_order_and_partitioning(spark, mix, as_if_huge):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    repartitioned_mix = plan_mix(docs, round_robin_weights(5, 2, 1), block_words=16)
    assert collect_sorted_rows(repartitioned_mix.report()) == collect_sorted_rows(
        mix.report()
    )


def test_output_contains_exactly_the_sampled_words(spark, mix):
    sampled_counts = Counter()
    output_counts = Counter()
    for row in mix.report().collect():
        sampled_counts[row.doc_id] += row.taken
    originals = {doc_id: text for doc_id, text, *_ in ROWS}
    for doc_id, text, size in collect_sorted_rows(
        mix.apply(documents(spark, ROWS)), "doc_id", "text", "size"
    ):
        assert originals[doc_id].startswith(text) and size == "size"
        output_counts[doc_id] += len(words(text))
    assert output_counts == +sampled_counts


def test_output_order_matches_schedule(spark, mix):
    first_pieces = mix.pieces.filter("first_word = 0")
    scheduled = [
        row[2:]
        for row in collect_sorted_rows(first_pieces, "slot", "place", "doc_id", "epoch")
    ]
    mixed = mix.apply(documents(spark, ROWS)).select("doc_id", "epoch")
    assert [tuple(row) for row in mixed.collect()] == scheduled


def test_text_is_shuffled_once_for_join_and_once_for_sort(
    spark, mix, as_if_huge, capsys
):
    materialized_mix = replace(mix, pieces=materialize(mix.pieces))
    materialized_mix.apply(materialize(documents(spark, ROWS))).explain()
    # The other two exchanges aggregate pieces per document occurrence and repartition them for the join.
    assert capsys.readouterr().out.count("Exchange") == 4


def test_unweighted_source_is_excluded_even_if_budget_is_unmet(spark):
    docs = documents(
        spark, [(1, "a b c", "en", "good"), (2, random_text(0, 50), "en", "bad")]
    )
    plan = plan_mix(docs, when(col("source") == "good", 1))
    assert collect_sorted_rows(plan.report(), "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 0.0, 0),
    ]


@pytest.mark.parametrize("n_slots", [1, 2, 6, 144, 30_030, 7_420_738_134_810])
def test_stride_is_coprime_with_slot_count(n_slots):
    assert math.gcd(golden_ratio_stride(n_slots), n_slots) == 1


def test_empty_input(spark):
    assert (
        plan_mix(documents(spark, []), round_robin_weights(1)).report().collect() == []
    )
