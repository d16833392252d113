"""Distributed connected components for graphs that need not fit on a single machine.

The algorithm alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and no step needs all edges of a node
in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tallyworks.llm.workers import ship_library
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.reshape import union_by_name
from tallyworks.sources.workspace import stage

MAX_EDGES_IN_MEMORY = 1_000_000


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component, including the node itself.

    `nodes` has one row per bigint `node` and is read twice. `edges` has the columns `node` and `other`.
    """
    roots = find_component_roots(edges)
    connected_nodes = nodes.select("node", "first_id").join(roots, "node")
    component_ids = stage(
        connected_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    node_components = join_dimension(
        roots, component_ids, ["root"], spread_by="node", how="inner"
    ).drop("root")
    return nodes.join(node_components, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with the smallest node in its component as `root`."""
    ship_library(input_edges.sparkSession)
    edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    while True:
        sorted_edges = edges.hint("rebalance", "node").sortWithinPartitions("node")
        edges = stage(
            sorted_edges.mapInArrow(_contract_to_stars, "node bigint, parent bigint")
        )
        nodes = stage(_find_min_neighbours(edges))
        if nodes.filter("unsettled").isEmpty():
            return nodes.select("node", col("lowest").alias("root"))
        parents = nodes.select(col("node").alias("parent"), "lowest")
        edges = join_dimension(
            edges, parents, ["parent"], spread_by="node", how="inner"
        )
        edges = edges.select("node", col("lowest").alias("parent"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour, including itself, and flag nodes that have not converged.

    The graph has converged to stars once no node has multiple parents, counting each parent as its own parent.
    """
    edges_with_self_loops = union_by_name(
        edges, edges.withColumn("node", col("parent"))
    )
    min_parent = F.min("parent")
    max_parent = F.max("parent")
    return edges_with_self_loops.groupBy("node").agg(
        min_parent.alias("lowest"), (min_parent != max_parent).alias("unsettled")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the smallest node reachable through the buffered edges."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        list(
            build_spanning_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
        ),
        edges.schema,
    )


def build_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_root_indices], nodes[roots[non_root_indices]]
