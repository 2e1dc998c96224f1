"""Exact k-nearest-neighbour search for low-dimensional vectors, without a cross join.

A k-d tree partitions the space into cells with roughly equal point counts. Each query searches its
own cell first to bound the search radius, then searches only the other cells within that radius
(Friedman, Bentley and Finkel, 1977). The sample used to choose the splits affects load balancing
but not the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    posexplode,
    sort_array,
)

from hooplake.operators.joins import join_lookup
from hooplake.operators.ranking import top_k_per_group
from hooplake.sources.storage import materialize

_CELLS_PER_CORE = 8
_FEWEST_CELL_ROWS = 1_000
_MOST_CELL_ROWS = 100_000
_SAMPLE_PER_CELL, _MOST_SAMPLED = 32, 2_000_000
_LEAF_ROWS = 128
_NEIGHBOURS_SCHEMA = (
    "vector ARRAY<DOUBLE>, near ARRAY<STRUCT<distance: DOUBLE, id: STRING>>"
)


def nearest_neighbours(
    points: DataFrame, k: int, cell_rows: int | None = None
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``(id, vector)`` row by Euclidean distance.

    IDs must be unique strings. The result has ``id``, ``place``, ``neighbour`` and ``distance``,
    and excludes self-matches. ``points`` is scanned several times, so it should be cheap to read.
    """
    tree = _build_kd_tree(points, cell_rows)
    search_k = k + 1  # Each point also matches itself.

    def assign_cells(batches):
        for batch in batches:
            cell_ids = tree.home(_to_matrix(batch))
            yield batch.append_column("cell", pa.array(cell_ids, pa.int32()))

    def search_own_cell(candidates):
        queries = candidates.filter(candidates["asks"])
        nearest, radius = _search_cell(
            queries, candidates, search_k, np.full(len(queries), np.inf)
        )
        query_idx, cells = tree.others_within(_to_matrix(queries), radius)
        cells = _to_list_array(
            np.bincount(query_idx, minlength=len(queries)), pa.array(cells, pa.int32())
        )
        return pa.table(
            {
                "vector": queries["vector"],
                "near": nearest,
                "radius": radius,
                "others": cells,
            }
        )

    def search_nearby(queries, candidates):
        nearest, _ = _search_cell(
            queries, candidates, search_k, queries["radius"].to_numpy()
        )
        return pa.table({"vector": queries["vector"], "near": nearest})

    # Query each distinct vector once. No result can contain more than `search_k` of its duplicates.
    indexed_df = materialize(
        top_k_per_group(points, ["vector"], ["id"], search_k)
        .select("id", "vector", (col("place") == 1).alias("asks"))
        .mapInArrow(
            assign_cells, "id STRING, vector ARRAY<DOUBLE>, asks BOOLEAN, cell INT"
        ),
        "cells",
    )
    by_cell = indexed_df.groupBy("cell")
    same_cell = materialize(
        by_cell.applyInArrow(
            search_own_cell, f"{_NEIGHBOURS_SCHEMA}, radius DOUBLE, others ARRAY<INT>"
        ),
        "near",
    )
    probes = same_cell.select("vector", "radius", explode("others").alias("cell"))
    nearby = (
        probes.groupBy("cell")
        .cogroup(by_cell)
        .applyInArrow(search_nearby, _NEIGHBOURS_SCHEMA)
    )
    merged = F.slice(sort_array(flatten(collect_list("near"))), 1, search_k).alias(
        "near"
    )
    results_df = (
        same_cell.select("vector", "near").union(nearby).groupBy("vector").agg(merged)
    )

    neighbours = F.slice(
        F.filter("near", lambda candidate: candidate.id != col("id")), 1, k
    )
    return (
        join_lookup(points, results_df, ["vector"])
        .select("id", posexplode(neighbours).alias("index", "found"))
        .selectExpr(
            "id", "index + 1 AS place", "found.id AS neighbour", "found.distance"
        )
    )


def _build_kd_tree(points: DataFrame, cell_rows: int | None) -> _KDTree:
    """Build a k-d tree from a sample. The sample cap also bounds the tree sent to each task."""
    count = points.count()
    if cell_rows is None:
        cores = points.sparkSession.sparkContext.defaultParallelism
        cell_rows = min(
            max(count // (_CELLS_PER_CORE * cores), _FEWEST_CELL_ROWS), _MOST_CELL_ROWS
        )
    fraction = min(_SAMPLE_PER_CELL / cell_rows, _MOST_SAMPLED / max(count, 1), 1.0)
    sample = points.select("vector").sample(fraction, seed=0).toArrow()
    return _KDTree.fit(_to_matrix(sample), max(cell_rows * fraction, 1))


@dataclass(frozen=True)
class _KDTree:
    """Array-backed k-d tree. Node ``n`` splits ``axis[n]`` at ``cut[n]``; axis -1 marks a leaf."""

    axis: np.ndarray
    cut: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: float) -> _KDTree:
        subsets, nodes = [points], []
        while len(nodes) < len(subsets):
            subset, subsets[len(nodes)] = subsets[len(nodes)], None
            if len(subset) <= leaf_size or (subset == subset[0]).all():
                nodes.append((-1, 0.0, -1))
                continue
            axis = np.where(np.ptp(subset, axis=0) > 0, subset.std(axis=0), -1).argmax()
            values = subset[:, axis]
            split_value = max(np.median(values), values[values > values.min()].min())
            nodes.append((axis, split_value, len(subsets)))
            subsets += [subset[values < split_value], subset[values >= split_value]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        node = np.zeros(len(points), int)
        while len(active := np.flatnonzero(self.axis[node] >= 0)):
            cur = node[active]
            node[active] = self.first_child[cur] + (
                points[active, self.axis[cur]] >= self.cut[cur]
            )
        return node

    def others_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells within each point's radius, excluding its own cell.

        Returns parallel arrays of point indices and cell IDs, sorted by point index.
        """
        idx = np.arange(len(points))
        node = np.zeros(len(points), int)
        gaps = np.zeros_like(points)
        while len(active := np.flatnonzero(self.axis[node] >= 0)):
            cur = node[active]
            offset = points[idx[active], self.axis[cur]] - self.cut[cur]
            node[active] = self.first_child[cur] + (offset >= 0)
            far_gaps = gaps[active]
            far_gaps[np.arange(len(active)), self.axis[cur]] = offset
            in_radius = np.linalg.norm(far_gaps, axis=1) < radius[idx[active]]
            idx = np.concatenate([idx, idx[active][in_radius]])
            node = np.concatenate(
                [node, (self.first_child[cur] + (offset < 0))[in_radius]]
            )
            gaps = np.concatenate([gaps, far_gaps[in_radius]])
        cross_cell = len(points) + np.argsort(idx[len(points) :])
        return idx[cross_cell], node[cross_cell]


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, radius: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return up to ``k`` nearest candidates within each query's radius, and the k-th distance.

    A local k-d tree subdivides the cell so that brute-force search is limited to small leaves.
    """
    query_points = _to_matrix(queries)
    points = _to_matrix(candidates)
    distance = np.full((len(query_points), k), np.inf)
    index = np.zeros((len(query_points), k), int)
    tree = _KDTree.fit(points, _LEAF_ROWS)
    indices_by_leaf = _group_by_label(np.arange(len(points)), tree.home(points))

    def search_leaves(query_idx: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf, leaf_queries in _group_by_label(query_idx, leaf_ids).items():
            point_idx = indices_by_leaf[leaf]
            for rows in np.array_split(leaf_queries, 1 + len(leaf_queries) // 1024):
                sq_dist = sum(
                    (q[:, None] - p) ** 2
                    for q, p in zip(query_points[rows].T, points[point_idx].T)
                )
                merged_dist = np.hstack([distance[rows], np.sqrt(sq_dist)])
                merged_idx = np.hstack(
                    [index[rows], np.tile(point_idx, (len(rows), 1))]
                )
                best = np.argpartition(merged_dist, k - 1, axis=1)[:, :k]
                distance[rows] = np.take_along_axis(merged_dist, best, axis=1)
                index[rows] = np.take_along_axis(merged_idx, best, axis=1)

    if len(points):
        search_leaves(np.arange(len(query_points)), tree.home(query_points))
        search_leaves(
            *tree.others_within(query_points, np.minimum(radius, distance.max(axis=1)))
        )
    in_radius = distance < radius[:, None]
    ids = candidates["id"].combine_chunks().take(index[in_radius])
    nearest = pa.StructArray.from_arrays(
        [pa.array(distance[in_radius]), ids], ["distance", "id"]
    )
    return _to_list_array(in_radius.sum(axis=1), nearest), distance.max(axis=1)


def _group_by_label(values: np.ndarray, labels: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels)
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels, np.split(values[order], starts[1:])))


def _to_list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, sizes.cumsum()].astype(np.int32), values)


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    if len(rows) == 0:
        return np.empty((0, 0))
    vectors = pa.chunked_array(pa.table(rows)["vector"]).combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(rows), -1)
