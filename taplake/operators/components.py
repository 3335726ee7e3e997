"""Compute the connected components of a graph from an edge list.

The graph is contracted iteratively: each task merges the nodes connected by its partition of the
edges, and the edges are then relabeled with the merged nodes. Each merged node is represented by
the member with the lowest hash, with a new salt per iteration, so even a long chain shrinks by
a constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.operators.skew import null_safe_join, with_group_aggregates
from taplake.workspace import materialize

LINKS_PER_TASK = 500_000


def lowest_connected(
    source: np.ndarray, target: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component. Nodes are indexed from 0."""
    root = np.arange(num_nodes)
    while len(source):
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        source, target = root[source], root[target]
        is_unmerged = source != target
        source = source[is_unmerged]
        target = target[is_unmerged]
    return root


def _find_local_components(batches: list[pa.RecordBatch]) -> pa.Table:
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    encoded = endpoints.combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    hashes = np.empty(len(encoded.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate([edges["source_hash"], edges["target_hash"]])

    hash_order = np.argsort(hashes)
    ranks = np.argsort(hash_order)[codes]
    root = lowest_connected(ranks[: len(edges)], ranks[len(edges) :], len(hash_order))
    nodes = encoded.dictionary.take(hash_order)
    return pa.table(
        {"node": nodes, "root": nodes.take(root), "root_hash": hashes[hash_order][root]}
    )


def _contract(
    edges: DataFrame, edge_count: int, salt: int, links_per_task: int
) -> DataFrame:
    """Run one contraction step, mapping every ``node`` to a ``parent`` in its component."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield from _find_local_components(buffer).to_batches()
                buffer = []
        if buffer:
            yield from _find_local_components(buffer).to_batches()

    hashed_edges = edges.withColumns(
        {
            f"{column}_hash": F.xxhash64(F.lit(salt), column)
            for column in ("source", "target")
        }
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    node_type = edges.schema["source"].dataType.simpleString()
    return (
        hashed_edges.repartition(
            max(parallelism, math.ceil(edge_count / links_per_task))
        )
        .mapInArrow(
            contract_partition, f"node {node_type}, root {node_type}, root_hash long"
        )
        .groupBy("node")
        .agg(F.min(F.struct("root_hash", "root"))["root"].alias("parent"))
    )


def _relabel_nodes(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    lookup = parents.select(
        F.col("node").alias(column), F.col("parent").alias("renamed")
    )
    joined = null_safe_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the ``source``-``target`` edges with its ``component``.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.
    """
    not_self_loop = F.col("source") != F.col("target")
    edges = materialize(edges.select("source", "target").filter(not_self_loop))
    mappings = []
    while edge_count := edges.count():
        mappings.append(
            materialize(_contract(edges, edge_count, len(mappings), links_per_task))
        )
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "source", mappings[-1]), "target", mappings[-1]
        )
        canonical_edges = relabeled.select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        edges = materialize(canonical_edges.filter(not_self_loop).distinct())

    labels = mappings.pop() if mappings else edges.toDF("node", "parent")
    for parents in reversed(mappings):
        labels = _relabel_nodes(parents, "parent", labels)
    return labels.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``; an isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    labeled = null_safe_join(df, labels, [node_col], "left")
    return labeled.withColumn("component", F.coalesce("component", node_col))


def group_ids(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Given distinct ids, add their component's minimum id (``group_id``) and ``group_size``."""
    labeled = with_component(ids, "id", edges)
    groups = with_group_aggregates(
        labeled, ["component"], group_id=F.min("id"), group_size=F.count("*")
    )
    return groups.drop("component")


def build_edges_by_key(members: DataFrame, keys: list[str]) -> DataFrame:
    """Connect every ``id`` to the minimum id with the same keys: n - 1 edges connect n members."""
    groups = members.groupBy(*keys).agg(
        F.min("id").alias("target"), F.count("*").alias("members")
    )
    shared_keys = groups.filter(F.col("members") > 1)
    return null_safe_join(members, shared_keys, keys).select(
        F.col("id").alias("source"), "target"
    )
