"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each vector gets one hash per tree, with one bit per random hyperplane. A tree is stored as a sorted
array of hashes, so hashes with a common prefix are contiguous. A query descends to its longest
prefix matches, then ascends all trees synchronously, one bit at a time, scoring new candidates
exactly (Bawa et al., 2005). It stops once a vector as similar as its k-th best would have been
retrieved with the target probability (Aumueller et al., 2019). The recall guarantee therefore holds
for any data; how far a query must ascend depends on how well separated its neighbours are.

The index is hash-partitioned by id into shards of bounded size, each an independent forest, and
queries are sent to every shard in blocks of bounded size. Duplicate vectors are distributed across
shards like any other rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from chatloom.llm.arrays import concat_ranges
from chatloom.operators.ordering import top_n_per_group
from chatloom.sources.scratch import materialize

HASH_BITS = 32


@dataclass(frozen=True)
class HashForest:
    """LSH hash functions for an index. Queries must be hashed with the same functions."""

    n_trees: int = 128
    seed: int = 0

    def hashed(self, vectors: DataFrame) -> DataFrame:
        """Return the valid ``vec_id, embedding`` rows with their ``hashes``, ready to be stored.

        A row is dropped if its id is null, or if its vector is null, zero, or has a null or
        non-finite component. Duplicate ids are deduplicated by keeping the smallest vector.
        """

        @arrow_udf("binary")
        def compute_hashes(embeddings: pa.Array) -> pa.Array:
            signatures = np.empty(
                (len(embeddings), self.n_trees * HASH_BITS // 8), np.uint8
            )
            dims = embeddings.value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                rng = np.random.default_rng([self.seed, dim])
                hyperplanes = rng.standard_normal((self.n_trees, dim, HASH_BITS))
                matrix = _to_scaled_matrix(embeddings.filter(dims == dim))
                sign_bits = [
                    np.packbits(matrix @ planes > 0, axis=1) for planes in hyperplanes
                ]
                signatures[dims == dim] = np.hstack(sign_bits)
            return pa.array([row.tobytes() for row in signatures], pa.binary())

        is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
        is_nonzero = exists("embedding", lambda component: component != 0)
        return (
            vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
            .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
            .agg(F.min("embedding").alias("embedding"))
            .withColumn("hashes", compute_hashes("embedding"))
        )


def build_index(vectors: DataFrame, forest: HashForest = HashForest()) -> DataFrame:
    """Hash and materialize all valid vectors for reuse across searches."""
    return materialize(forest.hashed(vectors))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.95,
    task_components: int = 1 << 20,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id, rank, vec_id, score``.

    Both inputs must come from ``HashForest.hashed``. Each true neighbour is found with probability
    at least ``recall``; a value of 1 makes the search exact. The score is the cosine similarity in
    double precision, with ties broken by the smaller id. A query never matches its own id or
    vectors of a different dimension, and returns all eligible vectors if there are fewer than
    ``k``. Each shard or query block holds about ``task_components`` vector components.
    """
    n_shards, n_blocks = (
        _num_partitions(df, task_components) for df in (index, queries)
    )

    def group_by_partition(df: DataFrame, shard: Column, block: Column):
        keys = {"shard": shard, "block": block, "length": size("embedding")}
        return (
            df.select("vec_id", "embedding", "hashes").withColumns(keys).groupBy(*keys)
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, recall)

    candidates = (
        group_by_partition(
            index, _hash_partition_id(n_shards), _explode_partition_ids(n_blocks)
        )
        .cogroup(
            group_by_partition(
                queries, _explode_partition_ids(n_shards), _hash_partition_id(n_blocks)
            )
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _num_partitions(df: DataFrame, task_components: int) -> int:
    n_components = df.agg(F.sum(size("embedding"))).first()[0]
    return math.ceil((n_components or 1) / task_components)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _tree_hash_keys(table: pa.Table) -> np.ndarray:
    """Return one key per row and tree: the tree index in the high bits, the hash in the low bits."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), ">u4").reshape(
        len(table), -1
    )
    return hashes | np.arange(hashes.shape[1]) << HASH_BITS


class _Shard:
    """LSH forest for one shard, with all trees concatenated into a single sorted array."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.vectors = _to_scaled_matrix(table["embedding"].combine_chunks())
        self.norms = np.linalg.norm(self.vectors, axis=1)
        hash_keys = np.ascontiguousarray(_tree_hash_keys(table).T)
        order = np.argsort(hash_keys, axis=1)
        self.strings = np.take_along_axis(hash_keys, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        hash_keys: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates found by synchronous ascent."""
        shifts = np.arange(HASH_BITS + 1)
        prefixes = hash_keys[:, None] >> shifts
        lows = np.searchsorted(self.strings, prefixes << shifts).T
        highs = np.searchsorted(self.strings, (prefixes + 1) << shifts).T

        is_seen = self.ids == query_id
        ids, scores = self.ids[:0], np.empty(0)
        prev_low = prev_high = lows[0]
        for depth, low, high in zip(range(HASH_BITS, -1, -1), lows, highs):
            new_idx = concat_ranges(
                np.r_[low, prev_high], np.r_[prev_low - low, high - prev_high]
            )
            prev_low, prev_high = low, high
            if len(new_idx):
                was_seen = is_seen.copy()
                is_seen[self.rows[new_idx]] = True
                new_rows = np.flatnonzero(is_seen & ~was_seen)
                ids, scores = _top_k(
                    np.r_[ids, self.ids[new_rows]],
                    np.r_[scores, self._cosines(new_rows, vector)],
                    k,
                )
            if (
                len(ids) == k
                and _miss_chance(scores[-1], depth, len(hash_keys)) < 1 - recall
            ):
                break
        return ids, scores

    def _cosines(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds identical rows the same way, so duplicates tie exactly.
        dot_products = np.einsum("ij,j->i", self.vectors[rows], vector)
        return dot_products / (self.norms[rows] * np.linalg.norm(vector))


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _miss_chance(cosine: float, depth: int, n_trees: int) -> float:
    """Return the probability that no tree matches a vector at this cosine on ``depth`` prefix bits."""
    collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return (1 - collision_prob**depth) ** n_trees


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, recall: float
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(shard) and len(queries):
        forest = _Shard(shard)
        vectors = _to_scaled_matrix(queries["embedding"].combine_chunks())
        for query in zip(
            queries["vec_id"].to_pylist(), vectors, _tree_hash_keys(queries)
        ):
            ids, scores = forest.nearest(*query, k, recall)
            results["query_id"] += [query[0]] * len(ids)
            results["vec_id"] += ids.tolist()
            results["score"] += scores.tolist()
    column_types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table(results, pa.schema(column_types))
