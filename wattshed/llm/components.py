"""Distributed connected components for graphs that are too large for one machine.

Edges are rewired towards each component's smallest node until every component is a star. This is
the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014): the edge count never grows, and a chain of n nodes converges in
roughly log(n) iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, when

from wattshed.llm.batches import Columns, map_batches
from wattshed.operators.skew import find_hot_keys, salted_join
from wattshed.schemas import BIGINT, struct
from wattshed.sources.storage import materialize

EDGES_PER_TASK = 2**18

_EDGE_SCHEMA = struct(high=BIGINT, low=BIGINT)


def connected_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for each node in a two-column edge list of integer IDs.

    The root is the smallest node in the component. Nodes paired only with themselves or with null
    are omitted. The result is materialized. Before each iteration, tasks contract chunks of
    ``edges_per_task`` edges locally, which saves iterations without affecting the result.
    """
    edges = materialize(_contract_locally(pairs.dropna(), edges_per_task))
    while True:
        coalesced_edges = edges.coalesce(edges.count() // edges_per_task + 1)
        edges = materialize(_contract_locally(coalesced_edges, edges_per_task))
        nodes = materialize(_aggregate_neighbours(edges))
        is_unconverged = (col("n_lower") > 1) | (
            (col("n_lower") > 0) & (col("n_higher") > 0)
        )
        if nodes.filter(is_unconverged).isEmpty():
            return nodes.select("node", col("least").alias("root"))
        edges = materialize(_large_small_star(edges, nodes).distinct())


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Count each node's lower and higher neighbours and find their minimum, including itself."""
    endpoints = array(
        F.struct(col("high").alias("node")), F.struct(col("low").alias("node"))
    )
    is_high = col("node") == col("high")
    return (
        edges.select("*", inline(endpoints))
        .groupBy("node")
        .agg(
            F.min("low").alias("least"),
            count_if(is_high).alias("n_lower"),
            count_if(~is_high).alias("n_higher"),
            count("*").alias("n_rows"),
        )
    )


def _large_small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node's higher (large-star), then lower (small-star) neighbours to its minimum."""
    hot_keys = find_hot_keys(nodes, "node")
    joined_on_low = salted_join(
        edges.toDF("high", "node"), nodes.select("node", "least"), hot_keys
    )
    large_star = materialize(
        joined_on_low.select(col("high").alias("node"), col("least").alias("low"))
    )

    min_neighbours = large_star.groupBy("node").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("node")).otherwise(col("low"))
    return salted_join(large_star, min_neighbours, hot_keys).select(
        new_high.alias("high"), "least"
    )


def _contract_locally(pairs: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of edges into stars, which sparsifies dense clusters in one pass."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _coalesce_batches(batches, chunk_size):
            endpoints = np.concatenate([column.to_numpy() for column in chunk.columns])
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[_find_local_roots(*node_indices.reshape(2, -1), len(nodes))]
            yield nodes[roots != nodes], roots[roots != nodes]

    return map_batches(pairs, contract_partition, _EDGE_SCHEMA)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows, except the last."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
