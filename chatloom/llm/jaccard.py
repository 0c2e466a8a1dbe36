"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

Each distinct text has one *path* of MinHash labels per tree (Bawa et al., 2005). A tree is a trie
of paths in which each node is a prefix, so a sort-merge join on prefixes traverses the sorted
tries. The search starts at a text's leaves and shortens the prefix that candidates must match. In
small branches it goes all the way to the minimum depth. In crowded branches, such as those caused
by boilerplate, it stops as soon as the forest as a whole meets the target recall.

Candidate pairs are never materialized. Texts are packed into size-bounded *blocks* by *home* node,
the largest node they stop at. Two blocks that share a candidate pair form a *tile*, whose exact
similarities are computed as a matrix product. Each text belongs to one block, so each pair is
verified once, no matter how many trees find it. Pairs at or above the threshold are the edges of
the similarity graph, and its connected components are the clusters.

Counting edges requires every tile, but clustering does not. A first pass over a binary tree of each
large node's blocks finds *cluster groups* (the ``circle`` column): at least a block's worth of
texts known to be in the same cluster. Texts within a group are not compared again, so a very large
set of near-duplicates takes linear time. Texts outside the group are still compared with all their
candidates.

Null texts and texts with no words are all treated as duplicates of each other. Every row counts as
a document, even if its ID is null or duplicated. Empty input gives empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from chatloom.llm.documents import (
    join_annotations,
    text_bytes,
    temp_column_name,
    valid_text,
)
from chatloom.llm.shingles import jaccard_matrix, minhash_labels
from chatloom.operators.graphs import connected_components
from chatloom.operators.joins import join_summary, semi_join
from chatloom.session import get_shuffle_partitions
from chatloom.sources.scratch import materialize, materialize_result

_LABEL_BYTES = 2
# A distinct text is identified by its minimum doc_id. Texts without an ID sort last.
_TEXT_NAME = "struct<lacks_id: boolean, doc_id: bigint, digest: binary>"
# Sentinel for ungrouped texts. A cluster group is identified by its representative's digest.
_NO_CIRCLE = b""
# Grouping columns shared by all texts in a block.
_GROUP = ["home", "circle"]


@dataclass(frozen=True)
class MinHashForest:
    """Similarity threshold and search parameters for the LSH forest.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold``; more similar
    pairs are far less likely to be missed. A branch with more than ``crowd`` texts is considered
    crowded. Blocks are limited to roughly ``block_texts`` texts or ``block_bytes`` bytes of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    n_trees: int = 32
    depth: int = 8
    crowd: int = 64
    block_texts: int = 1024
    block_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.n_trees <= 256:
            raise ValueError("a forest has 1 to 256 trees")
        if self._miss_chance(1, 1, 0) > self._allowed_miss:
            raise ValueError("too few trees to reach this recall at this threshold")

    @property
    def branch_depth(self) -> int:
        """Minimum prefix length: one less than the depth that meets the recall using all trees."""
        depth = self.depth
        while self._miss_chance(depth, depth, 0) > self._allowed_miss:
            depth -= 1
        return max(1, depth - 1)

    def stop_depth(self, n_crowded: int) -> int:
        """Return the prefix length a text must match in its ``n_crowded`` crowded trees."""
        depth = self.depth
        while (
            self._miss_chance(self.branch_depth, depth, n_crowded) > self._allowed_miss
        ):
            depth -= 1
        return depth

    @property
    def _allowed_miss(self) -> float:
        # The stop depth is data-dependent, so split the false negative budget across all depths.
        return (1 - self.recall) / self.depth

    def _miss_chance(self, min_depth: int, depth: int, n_crowded: int) -> float:
        """Bound the false negative probability, even if a pair matches best in the crowded trees.

        A pair is missed only if no tree matches ``depth`` labels and at most ``n_crowded`` trees
        match ``min_depth`` labels.
        """
        p_mismatch = 1 - self.threshold**min_depth
        p_partial = self.threshold**min_depth - self.threshold**depth
        return sum(
            math.comb(self.n_trees, n) * p_partial**n * p_mismatch ** (self.n_trees - n)
            for n in range(n_crowded + 1)
        )


NEAR_DUPLICATES = MinHashForest()


def assign_jaccard_clusters(
    docs: DataFrame, forest: MinHashForest = NEAR_DUPLICATES
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows at or above the threshold.

    ``class_id`` is the minimum non-null ``doc_id`` in the row's cluster (connected component).
    """
    clusters = materialize_result(
        docs.sparkSession, lambda: _cluster_texts(docs, forest)
    )
    annotations = clusters.select(
        col("name.digest").alias("key"),
        col("leader.doc_id").alias("class_id"),
        "n_links",
    )
    return join_annotations(docs, _digest(), annotations)


def drop_near_duplicates(
    docs: DataFrame, forest: MinHashForest = NEAR_DUPLICATES
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping a row with the minimum ``doc_id``."""
    representatives = materialize_result(
        docs.sparkSession, lambda: _cluster_representatives(docs, forest)
    )
    key_col = temp_column_name(docs)
    return (
        docs.withColumn(key_col, _row_key())
        .join(
            representatives.select(struct("name.doc_id", "name.digest").alias(key_col)),
            key_col,
            "left_semi",
        )
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def jaccard_pairs(
    docs: DataFrame, forest: MinHashForest = NEAR_DUPLICATES
) -> DataFrame:
    """Find similar pairs of distinct texts, identifying each text by its minimum ``doc_id``.

    Returns ``left_id, right_id, similarity``. The row count can be quadratic in the cluster size.
    """
    texts = _distinct_texts(docs, forest)
    tiles = _candidate_tiles(docs, texts, _assign_home_nodes(texts, forest))
    schema = "left_id bigint, right_id bigint, similarity double"
    return tiles.mapInArrow(partial(_list_edges, forest=forest), schema)


def _digest() -> Column:
    return unhex(substring(sha2(text_bytes(), 256), 1, 32)).alias("digest")


def _row_key() -> Column:
    """Build the join key used to look up a text's representative row.

    Unlike the digest alone, it spreads exact duplicates across partitions, avoiding skew.
    """
    return struct(col("doc_id").cast("bigint").alias("doc_id"), _digest())


def _cluster_texts(docs: DataFrame, forest: MinHashForest) -> DataFrame:
    """Return each distinct text's ``name``, cluster representative ``leader`` and ``n_links``."""
    texts = _distinct_texts(docs, forest)
    edges = _build_edges(
        _candidate_tiles(docs, texts, _assign_home_nodes(texts, forest)), forest
    )
    n_links = col("copies") - 1 + coalesce("n_near", lit(0))
    return (
        texts.join(
            edges.groupBy("name").agg(F.sum("n_near").alias("n_near")), "name", "left"
        )
        .join(_component_representatives(edges), "name", "left")
        .select(
            "name", coalesce("leader", "name").alias("leader"), n_links.alias("n_links")
        )
    )


def _cluster_representatives(docs: DataFrame, forest: MinHashForest) -> DataFrame:
    """Return the minimum ``name`` of each cluster."""
    texts = _distinct_texts(docs, forest)
    home_nodes = _assign_home_nodes(texts, forest)
    crowded_blocks = _assign_blocks(_find_large_home_neighbours(home_nodes))
    initial_edges = _build_edges(
        _tiles(docs, texts, crowded_blocks, _block_parent_pairs(crowded_blocks)), forest
    )
    home_nodes = _with_cluster_groups(
        home_nodes, _component_representatives(initial_edges)
    )
    edges = initial_edges.union(
        _build_edges(_candidate_tiles(docs, texts, home_nodes), forest)
    )
    duplicates = _component_representatives(edges).filter(col("name") != col("leader"))
    return texts.select("name").join(duplicates, "name", "left_anti")


def _build_edges(tiles: DataFrame, forest: MinHashForest) -> DataFrame:
    """Build ``name, reaches`` edges that span each cluster, with partial ``n_near`` counts."""
    schema = f"name {_TEXT_NAME}, reaches {_TEXT_NAME}, n_near bigint"
    return materialize(
        tiles.mapInArrow(partial(_summarize_edges, forest=forest), schema)
        .groupBy("name", "reaches")
        .agg(F.sum("n_near").alias("n_near"))
    )


def _component_representatives(edges: DataFrame) -> DataFrame:
    endpoints = edges.select("name", "reaches").toDF("a", "b")
    return connected_components(endpoints).toDF("name", "leader")


def _distinct_texts(docs: DataFrame, forest: MinHashForest) -> DataFrame:
    """Deduplicate by text, returning ``name, copies, n_bytes`` and all MinHash ``labels``."""

    @arrow_udf("binary")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        n_labels = forest.n_trees * forest.depth
        labels = minhash_labels(texts, forest.shingle_words, n_labels, forest.seed)
        return pa.array([row.tobytes() for row in labels], pa.binary())

    min_id = F.min("doc_id").cast("bigint")
    name = struct(min_id.isNull().alias("lacks_id"), min_id.alias("doc_id"), "digest")
    return materialize(
        docs.select(
            "doc_id",
            _digest(),
            length(text_bytes()).alias("n_bytes"),
            minhash_udf(valid_text()).alias("labels"),
        )
        .groupBy("digest", "n_bytes", "labels")
        .agg(name.alias("name"), count("*").alias("copies"))
    )


def _prefix(path: Column, depth: Column) -> Column:
    return substring(path, lit(1), 1 + _LABEL_BYTES * depth)


def _shared_paths(texts: DataFrame, forest: MinHashForest) -> DataFrame:
    """Collect each text's ``paths`` in branches shared with other texts, flagging crowded ones."""
    path_bytes = _LABEL_BYTES * forest.depth
    all_paths = [
        concat(
            lit(bytes([tree])), substring("labels", 1 + tree * path_bytes, path_bytes)
        )
        for tree in range(forest.n_trees)
    ]
    paths = texts.select("digest", "n_bytes", explode(array(*all_paths)).alias("path"))
    branch = _prefix(col("path"), lit(forest.branch_depth))
    branch_sizes = (
        paths.groupBy(branch.alias("branch")).count().filter(col("count") > 1)
    )
    entry = struct("path", (col("count") > forest.crowd).alias("is_crowded"))
    return materialize(
        paths.hint("merge")
        .join(branch_sizes.hint("rebalance"), branch == col("branch"))
        .groupBy("digest", "n_bytes")
        .agg(collect_list(entry).alias("paths"))
    )


def _node_memberships(texts: DataFrame, forest: MinHashForest) -> DataFrame:
    """Return one row per text and ``node``, for shared nodes where at least one text ``stops``."""
    stop_depths = array(*[lit(forest.stop_depth(n)) for n in range(forest.n_trees + 1)])
    n_crowded = size(F.filter("paths", lambda path: path["is_crowded"]))
    min_depth = lit(forest.branch_depth)
    is_crowded = col("is_crowded")
    depth = col("depth")
    crowded_depths = sequence(array_min(stop_depths), lit(forest.depth))
    memberships = (
        _shared_paths(texts, forest)
        .select(
            "digest", "n_bytes", stop_depths[n_crowded].alias("stop"), inline("paths")
        )
        .withColumn(
            "depth",
            explode(when(is_crowded, crowded_depths).otherwise(array(min_depth))),
        )
        .select(
            "digest",
            "n_bytes",
            _prefix(col("path"), depth).alias("node"),
            (~is_crowded | (depth == col("stop"))).alias("stops"),
        )
    )
    nodes = memberships.groupBy("node").agg(
        count("*").alias("size"), F.max("stops").alias("is_used")
    )
    shared_nodes = nodes.filter(col("is_used") & (col("size") > 1)).drop("is_used")
    return join_summary(memberships.hint("merge"), shared_nodes, "node")


def _assign_home_nodes(texts: DataFrame, forest: MinHashForest) -> DataFrame:
    """Assign each text a ``home`` node, the largest node it stops at.

    Also returns its node memberships (``visits``) and the fraction of a block it fills (``load``).
    """
    load = greatest(col("n_bytes") / forest.block_bytes, lit(1 / forest.block_texts))
    home_nodes = (
        _node_memberships(texts, forest)
        .groupBy("digest", "n_bytes")
        .agg(
            F.max(struct("stops", "size", "node"))["node"].alias("home"),
            collect_list(struct("node", "stops")).alias("visits"),
        )
    )
    return materialize(home_nodes).withColumns(
        {"load": load, "circle": lit(_NO_CIRCLE)}
    )


def _block_counts(home_nodes: DataFrame) -> DataFrame:
    return home_nodes.groupBy(*_GROUP).agg(ceil(F.sum("load")).alias("n_blocks"))


def _block_index(name: str) -> Column:
    return pmod(xxhash64(name), "n_blocks")


def _block_id(share: Column) -> Column:
    return xxhash64(*_GROUP, share)


def _assign_blocks(home_nodes: DataFrame) -> DataFrame:
    """Hash-partition the texts of each home node and cluster group into blocks.

    Adds the block index within the group (``share``) and the global block ID (``block``).
    """
    block_index = _block_index("digest")
    with_counts = join_summary(home_nodes, _block_counts(home_nodes), _GROUP)
    return materialize(
        with_counts.withColumns({"share": block_index, "block": _block_id(block_index)})
    )


def _find_large_home_neighbours(home_nodes: DataFrame) -> DataFrame:
    """Select the texts whose home node contains a text from a multi-block home.

    Adds ``anchor``, the ID of one block of the largest such home.
    """
    largest_homes = (
        join_summary(
            home_nodes, _block_counts(home_nodes).filter(col("n_blocks") > 1), _GROUP
        )
        .select(
            explode("visits.node").alias("node"),
            struct("n_blocks", *_GROUP).alias("of"),
        )
        .groupBy("node")
        .agg(F.max("of").alias("of"))
        .select("node", "of.*")
    )
    anchors = largest_homes.select("node", _block_id(_block_index("node"))).toDF(
        "home", "anchor"
    )
    return join_summary(home_nodes, anchors, "home")


def _with_cluster_groups(
    home_nodes: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Set ``circle`` for texts that share a representative and together exceed one block."""
    home_nodes = home_nodes.drop("circle")
    group_ids = representatives.select(
        "name.digest", col("leader.digest").alias("circle")
    )
    clustered = home_nodes.join(group_ids, "digest")
    large_groups = (
        clustered.groupBy("circle")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > 1)
    )
    members = materialize(
        join_summary(clustered, large_groups, "circle", "left_semi").select(
            group_ids.columns
        )
    )
    group_id = coalesce("circle", lit(_NO_CIRCLE))
    return home_nodes.join(members, "digest", "left").withColumn("circle", group_id)


def _distinct_unordered_pairs(
    pairs: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    ordered_cols = least(left_col, right_col).alias("low"), greatest(
        left_col, right_col
    ).alias("high")
    return pairs.select(*ordered_cols).distinct()


def _block_parent_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with its parent in a binary tree, skipping empty parents.

    The parent of a home node's first block is its anchor.
    """
    parent = when(col("share") > 0, _block_id(shiftright("share", 1)))
    pairs = blocks.select(
        "block", coalesce(parent, "anchor").alias("parent")
    ).distinct()
    return _distinct_unordered_pairs(
        semi_join(pairs, blocks.select("block").toDF("parent")), "block", "parent"
    )


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return block pairs ``low, high`` where one block stops at a node containing the other.

    A block may be paired with itself. A grouped block only probes the other groups at a node, so
    the join never produces pairs within a cluster group.
    """
    node_blocks = materialize(
        blocks.select("block", "circle", inline("visits"))
        .groupBy("node", "circle", "block")
        .agg(F.max("stops").alias("stops"))
    )
    probes = (
        node_blocks.filter("stops")
        .select("node", col("block").alias("asker"), col("circle").alias("own_circle"))
        .transform(
            join_summary, node_blocks.select("node", "circle").distinct(), "node"
        )
        .filter(
            (col("circle") != col("own_circle")) | (col("circle") == lit(_NO_CIRCLE))
        )
    )
    return _distinct_unordered_pairs(
        probes.join(node_blocks.hint("merge"), ["node", "circle"]), "asker", "block"
    )


def _candidate_tiles(
    docs: DataFrame, texts: DataFrame, home_nodes: DataFrame
) -> DataFrame:
    blocks = _assign_blocks(home_nodes)
    return _tiles(docs, texts, blocks, _candidate_block_pairs(blocks))


def _tiles(
    docs: DataFrame, texts: DataFrame, blocks: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Collect the ``texts`` of each block pair as two adjacent rows, or one row for a self-pair."""
    block_members = blocks.join(texts, "digest").select(
        struct("name.doc_id", "digest").alias("key"), "block", "name", "copies"
    )
    block_contents = (
        docs.select(_row_key().alias("key"), valid_text().alias("text"))
        .join(block_members, "key")
        .dropDuplicates(["key"])
        .groupBy("block")
        .agg(collect_list(struct("name", "copies", "text")).alias("texts"))
    )
    pair_blocks = explode(array_distinct(array("low", "high")))
    exploded_pairs = pairs.withColumn("block", pair_blocks)
    return (
        join_summary(exploded_pairs.hint("merge"), block_contents, "block")
        .repartition(get_shuffle_partitions(docs.sparkSession), "low", "high")
        .sortWithinPartitions("low", "high", "block")
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], forest: MinHashForest
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the texts, edge endpoint indices and exact similarities of each tile that has edges."""
    for batch in batches:
        lows, highs, blocks = (
            batch[name].to_pylist() for name in ("low", "high", "block")
        )
        for low, high, block, row in zip(lows, highs, blocks, batch["texts"]):
            if block == low:
                left = row.values
            if block != high:
                continue
            texts = left if low == high else pa.concat_arrays([left, row.values])
            right_offset = len(texts) - len(row.values)
            similarity = jaccard_matrix(
                texts.field("text"),
                forest.shingle_words,
                slice(len(left)),
                slice(right_offset, None),
            )
            src, dst = np.nonzero(
                np.triu(similarity >= forest.threshold, 1 - right_offset)
            )
            if len(src):
                yield texts, src, dst + right_offset, similarity[src, dst]


def _list_edges(
    batches: Iterator[pa.RecordBatch], forest: MinHashForest
) -> Iterator[pa.RecordBatch]:
    for texts, src, dst, similarity in _verify_tiles(batches, forest):
        names, ranks = _sorted_names(texts)
        left, right = (
            names.field("doc_id").take(indices)
            for indices in np.sort(ranks[[src, dst]], axis=0)
        )
        yield pa.record_batch(
            {"left_id": left, "right_id": right, "similarity": similarity}
        )


def _summarize_edges(
    batches: Iterator[pa.RecordBatch], forest: MinHashForest
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tile and matched text, with its similar row count and component root."""
    for texts, src, dst, _ in _verify_tiles(batches, forest):
        copies = texts.field("copies").to_numpy()
        n_near = np.bincount(src, copies[dst], len(texts)) + np.bincount(
            dst, copies[src], len(texts)
        )
        names, ranks = _sorted_names(texts)
        roots = names.take(_component_roots(ranks[src], ranks[dst], len(texts))[ranks])
        summary = {
            "name": texts.field("name"),
            "reaches": roots,
            "n_near": n_near.astype(int),
        }
        yield pa.record_batch(summary).filter(n_near > 0)


def _sorted_names(texts: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the sorted ``name`` values and each text's rank in that order."""
    names = texts.field("name")
    order = pc.sort_indices(names, [(field.name, "ascending") for field in names.type])
    return names.take(order), np.argsort(order.to_numpy())


def _component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
