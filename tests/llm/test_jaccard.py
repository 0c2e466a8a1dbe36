"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools

import pytest

from chatloom.llm import jaccard
from chatloom.llm.jaccard import (
    MinHashForest,
    drop_near_duplicates,
    assign_jaccard_clusters,
    jaccard_pairs,
)
from tests.llm.corpus import documents, edited, sort_rows, random_text, words
from tests.support import collect_sorted_rows

# Low limits, so that a few dozen texts produce oversized branches and span many blocks.
SMALL_BLOCK_FOREST = MinHashForest(crowd=4, block_texts=7)


def reference_links(rows: list[tuple]) -> dict[tuple[int, int], float]:
    tokenized = [words(text) for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for tokens in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    similarities = {
        (i, j): len(a & b) / len(a | b) for (i, a), (j, b) in pairs if a & b
    }
    return {pair: value for pair, value in similarities.items() if value >= 0.8}


def reference_classes(rows: list[tuple]) -> list[tuple]:
    edges = reference_links(rows)
    clusters = [{node} for node in range(len(rows))]
    for a, b in edges:
        merged = clusters[a] | clusters[b]
        for node in merged:
            clusters[node] = merged
    member_ids = [
        [rows[node][0] for node in cluster if rows[node][0] is not None]
        for cluster in clusters
    ]
    degrees = [sum(node in edge for edge in edges) for node in range(len(rows))]
    return sort_rows(
        [
            (row[0], min(ids, default=None), n)
            for row, ids, n in zip(rows, member_ids, degrees)
        ]
    )


def make_similar_rows() -> list[tuple]:
    base = random_text("base", 120)
    chain_words = words(random_text("line", 400))
    long_text = random_text("long", 40_000)
    texts = [
        *(edited(base, n, n % 4) for n in range(60)),
        # A chain of sliding windows in shuffled ID order, where only adjacent windows are similar.
        *(" ".join(chain_words[10 * (7 * n % 20) :][:104]) for n in range(20)),
        *(f"{random_text('boilerplate', 70)} {random_text(n, 30)}" for n in range(20)),
        *(
            "a b c d e f g h",
            "a b c d e f g h i",
            "a\tb  c d e f g h\n",
            "a b c d e f g",
        ),
        *(
            long_text,
            edited(long_text, 0, 100),
            "two words",
            "two  words",
            "words two",
            "",
            " \n",
            None,
        ),
    ]
    return [
        *enumerate(texts),
        (None, base),
        (None, "no id"),
        (5, "a second text"),
        (7, texts[7]),
    ]


@pytest.mark.parametrize("forest", [MinHashForest(), SMALL_BLOCK_FOREST])
def test_clusters_and_link_counts_match_brute_force(spark, forest):
    rows = make_similar_rows()
    result = assign_jaccard_clusters(documents(spark, rows), forest)
    assert collect_sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == reference_classes(rows)


def test_returns_each_pair_once_with_exact_similarity(spark):
    rows = [(n, edited(random_text("base", 120), n, 1 + n % 3)) for n in range(40)]
    expected = [
        (*pair, similarity) for pair, similarity in reference_links(rows).items()
    ]
    assert (
        collect_sorted_rows(jaccard_pairs(documents(spark, rows), SMALL_BLOCK_FOREST))
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    base = random_text("base", 200)
    rows = [
        (3, base),
        (2, edited(base, 0, 1)),
        (None, base),
        (4, "a"),
        (4, "a"),
        (None, "b"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        rows[5],
        rows[1],
        rows[3],
    ]


def test_deduplication_neither_drops_nor_merges_clusters(spark):
    rows = make_similar_rows()
    deduplicated = drop_near_duplicates(documents(spark, rows), SMALL_BLOCK_FOREST)
    cluster_ids = {cluster_id for _, cluster_id, _ in reference_classes(rows)}
    assert collect_sorted_rows(deduplicated, "doc_id") == sort_rows(
        [(doc_id,) for doc_id in cluster_ids]
    )


def test_deduplication_of_large_cluster_scales_linearly(spark, monkeypatch):
    n_texts = 600
    tile_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(docs, texts, blocks, pairs):
        tile_counts.append(pairs.count())
        return original_tiles(docs, texts, blocks, pairs)

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    rows = [(n, edited(random_text("base", 200), n, 1)) for n in range(n_texts)]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows), SMALL_BLOCK_FOREST), "doc_id"
    ) == [(0,)]
    assert sum(tile_counts) < 2 * n_texts / SMALL_BLOCK_FOREST.block_texts


def test_stop_depth_decreases_as_more_trees_have_oversized_branches():
    forest = MinHashForest()
    depths = [forest.stop_depth(n) for n in range(forest.n_trees + 1)]
    assert depths == sorted(depths, reverse=True)
    assert forest.depth == depths[1] > depths[-1] > forest.branch_depth
    with pytest.raises(ValueError, match="too few trees"):
        MinHashForest(n_trees=2)


def test_shared_boilerplate_produces_few_candidates(spark):
    rows = [
        (n, f"{random_text('boilerplate', 40)} {random_text(n, 60)}")
        for n in range(2000)
    ]
    texts = jaccard._distinct_texts(documents(spark, rows), SMALL_BLOCK_FOREST)
    n_in_shared_branch = jaccard._shared_paths(texts, SMALL_BLOCK_FOREST).count()
    n_candidates = (
        jaccard._node_memberships(texts, SMALL_BLOCK_FOREST)
        .select("digest")
        .distinct()
        .count()
    )
    assert n_candidates < n_in_shared_branch / 4


def test_empty_input(spark):
    assert assign_jaccard_clusters(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
