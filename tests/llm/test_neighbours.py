"""Tests for LSH forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chatloom.llm import neighbours
from chatloom.llm.jobs import nearest_embeddings
from chatloom.llm.neighbours import build_index, search
from tests.support import collect_sorted_rows


def reference_nearest_neighbours(rows: list[tuple], query_stride: int) -> list[tuple]:
    ids, vectors = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (unit_vectors * unit_vectors[query]).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if row != query][:5]
        results += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, 1)
        ]
    return results


def make_index(spark, rows: list[tuple]):
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return build_index(vectors.withColumns({"hashes": lit(1), "shard": lit("x")}))


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{large_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = {
        (query, neighbour): score
        for query, _, neighbour, score in reference_nearest_neighbours(rows, 50)
    }
    result = collect_sorted_rows(nearest_embeddings(spark, large_dir))
    hits = [
        (expected[q, neighbour], score)
        for q, _, neighbour, score in result
        if (q, neighbour) in expected
    ]
    assert len(result) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(score == pytest.approx(exact, abs=1e-14) for exact, score in hits)


def test_full_recall_search_is_exact_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(0).standard_normal((300, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = make_index(spark, rows)
    result = search(
        index, index.filter("vec_id % 2 = 0"), recall=1, task_components=500
    )
    assert collect_sorted_rows(result) == [
        pytest.approx(row) for row in reference_nearest_neighbours(rows, 2)
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [-1e300, 0.0]), (2, [0.0, 1e-300]), (2, [0.0, 1e-300])]
    rows += [(3, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    index = make_index(spark, rows)
    assert collect_sorted_rows(index, "vec_id") == [(0,), (1,), (2,), (3,)]
    result = search(index, index.filter("vec_id != 1"))
    assert collect_sorted_rows(result) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
    ]


def test_query_with_close_neighbours_scores_few_candidates(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.standard_normal((200, 32)), 10, axis=0)
    vectors += 0.2 * rng.standard_normal(vectors.shape)
    table: pa.Table = (
        make_index(spark, list(enumerate(vectors.tolist()))).toArrow().sort_by("vec_id")
    )
    shard, scored_rows = neighbours._Shard(table), []
    original_cosines = shard._cosines
    monkeypatch.setattr(
        shard,
        "_cosines",
        lambda rows, q: scored_rows.extend(rows) or original_cosines(rows, q),
    )
    ids, _ = shard.nearest(0, vectors[0], neighbours._tree_hash_keys(table)[0], 5, 0.95)
    assert set(ids) < set(range(10)) and len(scored_rows) < 50


def test_empty_input(spark):
    index = make_index(spark, [])
    assert search(index, index).collect() == []
