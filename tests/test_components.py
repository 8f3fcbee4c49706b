"""Tests for connected components, covering single-pass and multi-pass execution."""

from itertools import pairwise
from random import Random

import pytest

from tests.helpers import to_multiset, create_df, settings
from tierline.operators.components import connected_components, group_by_shared_values

EDGES_SCHEMA = "a bigint, b bigint"


def generate_graph():
    """Generate a long shuffled path, a star, sparse random edges, a self-loop and a null endpoint."""
    rng = Random(3)
    path_nodes = rng.sample(range(-300, 300), 600)
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    star_edges = [(1999, leaf) for leaf in range(1000, 1400)]
    return [
        *pairwise(path_nodes),
        *star_edges,
        *star_edges,
        *random_edges,
        (7000, 7000),
        (7001, None),
    ]


def reference_components(edges):
    components = {}
    for a, b in edges:
        if b not in (a, None):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("in_one_task", [True, False])
def test_labels_each_node_with_min_id_in_component(spark, in_one_task):
    edges = generate_graph()
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": str(in_one_task)}
    ):
        chunk_size = len(edges) if in_one_task else 200
        actual = connected_components(
            create_df(spark, EDGES_SCHEMA, edges), chunk_size
        ).collect()
    assert to_multiset(actual) == to_multiset(reference_components(edges).items())


def test_handles_multiple_edge_chunks_per_task(spark):
    edges = generate_graph()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = connected_components(
            create_df(spark, EDGES_SCHEMA, edges), edges_per_chunk=300
        ).collect()
    assert to_multiset(actual) == to_multiset(reference_components(edges).items())


def test_groups_members_transitively_by_shared_values(spark):
    member_values = [
        (5, "x"),
        (3, "x"),
        (3, "y"),
        (9, "y"),
        (1, "z"),
        (1, "z"),
        (2, None),
        (4, None),
    ]
    groups = group_by_shared_values(
        create_df(spark, "id bigint, v string", member_values), "id", "v"
    )
    assert to_multiset(groups.collect()) == to_multiset([(3, 3), (5, 3), (9, 3)])
