"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its local edges and labels each with a
representative node. When tasks assign different labels to the same node, those labels are joined by
an edge in the next, smaller graph. Representatives are chosen by a hash that is reseeded each
iteration, so even a long chain shrinks by a constant factor (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from hooplake.operators.joins import join_lookup
from hooplake.sources.storage import StagedDataFrame

EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame, locality: str | None = None) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(a, b)`` to its ``component`` representative.

    Nodes must be non-null strings or integers. ``locality`` names a column whose value neighbouring
    edges tend to share; partitioning by it lets the first iteration do most of the work. Once at
    most ``EDGES_IN_MEMORY`` edges remain, a single task processes the rest.
    """
    parents = []
    graph = StagedDataFrame(edges, "edges")
    while graph.rows.count() > EDGES_IN_MEMORY:
        if locality and not parents:
            grouped = graph.rows.hint("rebalance", locality).sortWithinPartitions(
                locality
            )
        else:
            symmetric_edges = graph.rows.selectExpr("stack(2, a, b, b, a) AS (a, b)")
            grouped = symmetric_edges.hint("rebalance", "a").sortWithinPartitions("a")
        with graph, StagedDataFrame(
            _label_nodes(grouped, seed=len(parents)), "names"
        ) as labels:
            level = StagedDataFrame(
                labels.groupBy("node").agg(F.min("name").alias("component")), "parents"
            )
            links = join_lookup(labels, level.rows, ["node"]).filter(
                col("name") != col("component")
            )
            contracted = StagedDataFrame(
                links.selectExpr("name AS a", "component AS b").distinct(), "edges"
            )
        parents.append(level.rows)
        graph = contracted
    with graph as remaining:
        labels = StagedDataFrame(
            _label_nodes(remaining.coalesce(1), seed=len(parents)), "parents"
        ).rows

    resolved = labels.withColumnRenamed("name", "component")
    for level in reversed(parents):
        roots = resolved.selectExpr("node AS component", "component AS root")
        resolved = join_lookup(level, roots, ["component"]).select(
            "node", coalesce("root", "component").alias("component")
        )
    return resolved


def _label_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its task-local component label in ``name``."""
    node_type = edges.schema["a"].dataType.simpleString()
    priorities = [
        xxhash64(lit(seed), column).alias(f"{column}_priority") for column in "ab"
    ]
    hashed_edges = edges.select("a", "b", *priorities)
    return hashed_edges.mapInArrow(
        _merge_locally, f"node {node_type}, name {node_type}"
    )


def min_component_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. size - 1`` with the smallest node reachable via edges ``(a[i], b[i])``."""
    root = np.arange(size)
    while (unmerged := root[a] != root[b]).any():
        left, right = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= EDGES_IN_MEMORY:
            yield _label_edge_batch(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _label_edge_batch(pa.concat_batches(buffer))


def _label_edge_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[endpoints.indices] = np.concatenate(
        [edges["a_priority"], edges["b_priority"]]
    )
    order = np.argsort(priority)
    nodes = endpoints.dictionary.take(order)
    a, b = np.split(np.argsort(order)[endpoints.indices], 2)
    return pa.record_batch(
        {"node": nodes, "name": nodes.take(min_component_labels(len(nodes), a, b))}
    )
