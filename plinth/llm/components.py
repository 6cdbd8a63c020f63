"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plinth.functions.sql import project, aggregate_by, explode_rows
from plinth.llm.frames import Store

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edges: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node except the smallest in each component, given two bigint edge columns.

    Tasks contract their local edges to stars, which is sufficient if all edges fit in one task. Otherwise each
    step attaches nodes to their smallest neighbour. The steps are aggregations and joins, so high-degree nodes
    are not a bottleneck, and the number of steps is logarithmic in the length of the longest path.
    """
    edges = store(edges.toDF("node", "parent"))

    def contract_locally(df: DataFrame) -> DataFrame:
        return store(
            df.mapInArrow(
                lambda batches: _contract_partition_edges(batches, edges_per_task),
                _EDGE_SCHEMA,
            )
        )

    while edges.count() > edges_per_task:
        edges = contract_locally(_small_star(_large_star(edges, store), store))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
    return contract_locally(edges.coalesce(1)).toDF("node", "component")


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = explode_rows(
        edges,
        [],
        [{"hub": "node", "other": "parent"}, {"hub": "parent", "other": "node"}],
    )
    min_neighbours = store(
        aggregate_by(symmetric_edges, ["hub"], smallest="least(hub, min(other))")
    )
    joined = symmetric_edges.filter("other > hub").join(min_neighbours, "hub")
    return store(project(joined, node="other", parent="smallest").distinct())


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = store(aggregate_by(edges, ["node"], smallest="min(parent)"))
    joined = edges.join(min_neighbours, "node")
    return project(
        joined, node="if(parent = smallest, node, parent)", parent="smallest"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children of its own."""
    endpoints = explode_rows(
        edges,
        [],
        [{"end": "node", "is_child": "true"}, {"end": "parent", "is_child": "false"}],
    )
    return (
        aggregate_by(endpoints, ["end"], tangled="bool_or(is_child) AND count(*) > 1")
        .filter("tangled")
        .isEmpty()
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        if buffer and num_edges + len(batch) > edges_per_task:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, num_edges = [], 0
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        num_edges += len(batch)
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a (2, n) edge array so that each non-root node points to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})
