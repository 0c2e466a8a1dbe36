"""Graph algorithms implemented as iterative joins, materializing each iteration to scratch."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
)

from chatloom.session import get_shuffle_partitions, get_slice_rows
from chatloom.sources.scratch import materialize, materialize_result


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth`` in a forest of ``node, parent`` rows.

    Roots have no row of their own. Pointer jumping doubles the distance covered in each iteration,
    so the iteration count is logarithmic in the depth. Nodes drop out once their root is resolved.
    """
    root = col("root")
    depth = col("depth")
    is_done = col("is_done")
    state = materialize(
        parents.select(
            "node",
            col("parent").alias("root"),
            lit(1).alias("depth"),
            lit(False).alias("is_done"),
        )
    )
    resolved = state.filter(is_done)
    while not state.filter(~is_done).isEmpty():
        unresolved = state.filter(~is_done)
        ancestors = unresolved.union(resolved).toDF(
            "root", "next_root", "next_depth", "next_is_done"
        )
        state = materialize(
            unresolved.join(ancestors, "root", "left").select(
                "node",
                coalesce("next_root", root).alias("root"),
                (depth + coalesce("next_depth", lit(0))).alias("depth"),
                coalesce("next_is_done", lit(True)).alias("is_done"),
            )
        )
        resolved = resolved.union(state.filter(is_done))
    return resolved.drop("is_done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between ``a`` and ``b``.

    Nodes may be of any orderable type. A component's ID is its smallest node, and nodes with only
    self-loops are omitted. Each round contracts every node into its smallest neighbour, then
    repeats on the edges between the contracted groups until none remain.
    """
    return materialize_result(
        edges.sparkSession, lambda: _contract_edges(_simplify_edges(edges))
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
    node_roots = materialize(
        find_roots(parents)
        .select("node", "root")
        .union(edges.select("a", "a"))
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    contracted_edges = _simplify_edges(
        edges.join(node_roots.toDF("a", "root_a"), "a")
        .join(node_roots.toDF("b", "root_b"), "b")
        .select(col("root_a").alias("a"), col("root_b").alias("b"))
    )
    if contracted_edges.isEmpty():
        return node_roots.toDF("node", "component")
    root_components = _contract_edges(contracted_edges).toDF("root", "component")
    return node_roots.join(root_components, "root", "left").select(
        "node", coalesce("component", "root").alias("component")
    )


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from ``src, dst, weight`` rows.

    Rank mass lost to damping or dangling nodes is redistributed uniformly, so the scores always
    sum to 1.
    """
    out_weights = materialize(
        links.select(col("src").alias("node"), "weight")
        .union(links.select("dst", lit(0)))
        .groupBy("node")
        .agg(F.sum("weight").alias("total"))
    )
    n_nodes = max(1, out_weights.count())
    transitions = links.join(out_weights.toDF("src", "total"), "src").select(
        "src", "dst", (damping * col("weight") / col("total")).alias("weight")
    )
    with _partition_links(
        transitions.union(out_weights.select("node", "node", lit(0.0)))
    ) as (nodes, edges):
        scores = nodes.withColumn("score", lit(1 / n_nodes))
        for _ in range(iterations):
            inflows = materialize(
                _propagate_values(edges, scores, "score")
                .groupBy("node", "n_lanes")
                .agg(F.sum(col("score") * col("weight")).alias("inflow"))
            )
            teleport_score = (1 - inflows.agg(F.sum("inflow")).scalar()) / n_nodes
            scores = inflows.withColumn("score", col("inflow") + teleport_score)
    return scores.select("node", "score")


def propagate_labels(links: DataFrame, iterations: int) -> DataFrame:
    """Run synchronous label propagation over ``src, dst, weight`` rows given in both directions.

    Every ``node`` starts with its own ID as ``label``. In each iteration it adopts the label with
    the most votes, breaking ties by smallest label. Neighbours vote with their edge weight. A node
    also votes for its own label with its maximum edge weight, which stops pairs from oscillating.
    """
    self_votes = links.groupBy("src").agg(F.max("weight").alias("weight"))
    with _partition_links(links.union(self_votes.select("src", "src", "weight"))) as (
        nodes,
        edges,
    ):
        labels = nodes.withColumn("label", col("node"))
        for _ in range(iterations):
            labels = materialize(
                _propagate_values(edges, labels, "label")
                .groupBy("node", "n_lanes", "label")
                .agg(F.sum("weight").alias("votes"))
                .groupBy("node", "n_lanes")
                .agg(min_by("label", struct(-col("votes"), "label")).alias("label"))
            )
    return labels.select("node", "label")


@contextmanager
def _partition_links(links: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Partition the edges once for all iterations. Every node must have a self-loop.

    Each node's outgoing edges are salted into buckets (``lane``) of bounded size, so high-degree
    nodes do not cause task skew. Yields the ``node, n_lanes`` table and the cached edges.
    """
    spark = links.sparkSession
    links = materialize(links)
    bucket_size = get_slice_rows(spark)
    nodes = materialize(
        links.groupBy(col("src").alias("node")).agg(
            ceil(count("*") / bucket_size).cast("int").alias("n_lanes")
        )
    )
    n_partitions = min(
        get_shuffle_partitions(spark), max(1, math.ceil(links.count() / bucket_size))
    )
    edges = (
        links.join(nodes.toDF("src", "src_lanes"), "src")
        .select(
            "src",
            pmod(F.hash("dst"), "src_lanes").alias("lane"),
            col("dst").alias("node"),
            "weight",
        )
        .join(nodes, "node")
        .repartition(n_partitions, "src", "lane")
        .persist()
    )
    try:
        yield nodes, edges
    finally:
        edges.unpersist()


def _propagate_values(edges: DataFrame, state: DataFrame, value_col: str) -> DataFrame:
    """Join each edge to its source node's ``value_col``. ``node`` is the edge's destination."""
    salt = explode(sequence(lit(0), col("n_lanes") - 1))
    source_values = state.select(
        col("node").alias("src"), salt.alias("lane"), value_col
    )
    return edges.join(source_values, ["src", "lane"])
