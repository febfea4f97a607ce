"""Distributed connected components for graphs of any size.

Each iteration first merges components locally within each task, then applies the large-star and small-star
steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). These need only each node's
minimum neighbour, which supports partial aggregation, so no task collects all edges of a high-degree node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.functions.sql import named_columns
from caseflow.llm.tasks import map_partitions
from caseflow.operators.joins import LookupTable
from caseflow.storage.scratch import materialize

# Number of Arrow batches of edges that a task merges at a time.
_BATCHES_PER_MERGE = 100


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's component, for an in-memory graph on nodes 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_MERGE):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch(
            {"high": nodes[roots < nodes], "low": roots[roots < nodes]}
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a lower-ID neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(*named_columns(is_open="any(is_high) AND count(*) > 1"))
        .filter("is_open")
        .count()
        == 0
    )


def _min_neighbour_lookup(edges_df: DataFrame, join_key: str) -> LookupTable:
    return LookupTable(
        edges_df.groupBy("high")
        .agg(*named_columns(least="min(low)"))
        .toDF(join_key, "least"),
        [join_key],
    )


def _contract_stars(edges_df: DataFrame) -> DataFrame:
    large_star_df = (
        _min_neighbour_lookup(edges_df, "low")
        .attach(edges_df)
        .selectExpr("high", "coalesce(least, low) AS low")
    )
    large_star_df = materialize(large_star_df, "links")
    joined_df = _min_neighbour_lookup(large_star_df, "high").attach(large_star_df)
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (the minimum node ID).

    ``edges_df`` must have two non-null bigint columns. Self-loops and duplicate edges are allowed.
    """
    while True:
        edges_df = materialize(
            map_partitions(edges_df, _merge_locally, "high long, low long"), "links"
        )
        if _is_star_forest(edges_df):
            return edges_df.toDF("node", "component")
        edges_df = _contract_stars(edges_df)


def with_component(df: DataFrame, components_df: DataFrame, node_col: str) -> DataFrame:
    """Add a ``component`` column for the node in ``node_col``. Root and isolated nodes get their own ID."""
    joined_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.selectExpr(
        *df.columns, f"coalesce(component, {node_col}) AS component"
    )
