"""Compute connected components by iterative local graph contraction.

In each iteration, every task merges the nodes connected by its own edges. Only nodes seen by
multiple tasks can cause further merges, and these define the next, smaller graph. Edges are
partitioned by a randomly chosen endpoint, which co-locates adjacent edges and shrinks even a long
chain by about a third per iteration. The final iteration runs once the edges fit in one chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, xxhash64

from tierline.operators.skew import salted_join
from tierline.scratch import materialize

# Approximate number of edges contracted at a time, which bounds memory use per task.
EDGES_PER_CHUNK = 2_000_000


def group_by_shared_values(
    pairs: DataFrame, member_column: str, value_column: str
) -> DataFrame:
    """Group members that share a value, directly or transitively.

    Return one row per member that shares a value, with the group's smallest member as ``group_id``.
    Members are linked to the smallest member with each of their values rather than pairwise,
    so a common value adds only one edge per member.
    """
    hubs = (
        pairs.groupBy(value_column)
        .agg(F.min(member_column).alias("hub"), F.max(member_column).alias("greatest"))
        .where("hub < greatest")
    )
    edges = salted_join(pairs, materialize(hubs.drop("greatest")), [value_column])
    return connected_components(edges.select(member_column, "hub")).toDF(
        member_column, "group_id"
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node.

    ``edges`` has two ``bigint`` columns, the endpoints of an undirected edge.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b"))
    leader_mappings = []
    while edges.count() > edges_per_chunk:
        roots = materialize(
            _find_local_roots(
                _distribute_edges(edges, len(leader_mappings)), edges_per_chunk
            )
        )
        leaders = roots.groupBy("node").agg(
            F.min("root").alias("leader"), F.max("root").alias("rival")
        )
        leader_mappings.append(leaders.drop("rival"))
        conflicting_roots = salted_join(
            roots, leaders.where("leader < rival"), ["node"]
        )
        edges = materialize(
            conflicting_roots.where("root != leader").selectExpr("root a", "leader b")
        )

    final_roots = _find_local_roots(edges.coalesce(1), edges_per_chunk)
    components = materialize(final_roots.toDF("node", "component"))
    for leaders in reversed(leader_mappings):
        merged = salted_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        component = coalesce("component", "leader").alias("component")
        components = materialize(merged.select("node", component))
    return components


def _distribute_edges(edges: DataFrame, seed: int) -> DataFrame:
    partition_key = least(xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b"))
    # Rebalancing splits a high-degree node's edges across tasks and coalesces small partitions.
    rebalanced = edges.withColumn("chosen_end", partition_key).hint(
        "rebalance", "chosen_end"
    )
    return rebalanced.sortWithinPartitions("chosen_end").select("a", "b")


def _find_local_roots(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Map each ``node`` in each edge chunk to its ``root``, the smallest node reachable in the chunk.

    The helpers are nested so that Spark serializes them by value and executors need not import them.
    """

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        a, b = node_indices.reshape(endpoints.shape)
        parent = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield find_chunk_roots(chunk)
                chunk = []
        if chunk:
            yield find_chunk_roots(chunk)

    return edges.mapInArrow(process_partition, "node bigint, root bigint")
