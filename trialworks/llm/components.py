"""Connected components of a graph with long node IDs.

Edges are contracted into stars by alternating two steps (Kiveris et al., 2014). Each task merges
its local edges, which connects the parents of a node, and then pointer jumping links every node to
its grandparent. Long chains halve in each step, and no task has to load a whole component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trialworks.operators.joins import salted_left_join
from trialworks.sources.tables import materialize

EDGE_SCHEMA = "node long, parent long"
MAX_BUFFERED_EDGES = 1 << 20


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has ``node`` and ``parent`` columns. Root nodes get no output row. Self-loops and
    duplicate edges do not affect the result.
    """
    while True:
        partitioned_df = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(partitioned_df.mapInArrow(_merge_batches, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        grandparents_df = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = salted_left_join(edges, grandparents_df, ["parent"], "node").selectExpr(
            "node", "nvl(grandparent, parent) AS parent"
        )


def contract_to_stars(edge_blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract (2, n) edge arrays into stars in bounded memory, preserving connectivity."""
    buffer, n_buffered = [], 0
    for block in edge_blocks:
        buffer.append(block)
        n_buffered += block.shape[1]
        if n_buffered >= MAX_BUFFERED_EDGES:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears exactly once in the edge list."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    violates_star = expr("bool_or(has_parent) AND count(*) > 1")
    return (
        endpoints_df.groupBy("node")
        .agg(violates_star.alias("crowded"))
        .filter("crowded")
        .count()
        == 0
    )
