"""Exact top-k inner-product search, using one ball tree per corpus shard.

The score of any vector in a node is at most ``q . centre + |q| * radius``. Each query visits the
child with the higher bound first and prunes nodes whose bound is below its current k-th score
(Ram and Gray, "Maximum inner-product search using cone trees", 2012). Shards are searched in
batches of increasing size, and each batch uses the k-th scores so far as pruning thresholds.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hooplake.llm.execution import column, enumerate_runs, stage
from hooplake.sources.storage import StagedDataFrame, create_local_relation

LEAF_ROWS = 128
_WAVE_GROWTH = 16
_LONG = np.iinfo(np.int64)


def top_k_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    task_values: int = 1 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Ties are broken by ascending id. If both inputs hold integers, scores are exact integers that
    saturate at 64 bits; otherwise they are doubles. Each task processes one corpus shard and one
    query block, each of about ``task_values`` components, so neither input is broadcast.
    The corpus is hash-partitioned by id, so duplicate vectors do not cause skew.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically largest vector. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = corpus.sparkSession
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, corpus)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    candidate_schema = f"query_id LONG, vec_id LONG, score {dtype}"
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k = create_local_relation(spark, [], f"{candidate_schema}, rank INT")

    def search(query_block: pa.Table, corpus_shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, corpus_shard, k, skip_own_id)

    with (
        _stage_valid_vectors(queries, id_column, vector_column, dtype) as query_df,
        _stage_valid_vectors(corpus, id_column, vector_column, dtype) as corpus_df,
    ):
        n_blocks = _num_partitions(query_df, task_values, least=1)
        n_shards = _num_partitions(
            corpus_df, task_values, least=spark.sparkContext.defaultParallelism
        )
        query_df = query_df.withColumn("block", _hash_partition_id("id", n_blocks))
        corpus_df = corpus_df.withColumn("shard", _hash_partition_id("id", n_shards))
        shard_ids, previous_staged = range(0, 1), None
        while shard_ids:
            kth_best = top_k.filter(F.col("rank") == k).withColumnRenamed(
                "query_id", "id"
            )
            left = query_df.join(kth_best, "id", "left").withColumn(
                "shard", _explode_range(shard_ids)
            )
            right = corpus_df.filter(
                F.col("shard").between(shard_ids[0], shard_ids[-1])
            )
            right = right.withColumn("block", _explode_range(range(n_blocks)))
            cogrouped = left.groupBy("shard", "block").cogroup(
                right.groupBy("shard", "block")
            )
            candidates = cogrouped.applyInArrow(search, candidate_schema).union(
                top_k.drop("rank")
            )
            ranked = candidates.withColumn("rank", row_number().over(rank_window))
            staged = stage(ranked.filter(F.col("rank") <= k), "best")
            if previous_staged:
                previous_staged.release()
            top_k, previous_staged = staged.rows, staged
            shard_ids = range(
                shard_ids.stop, min(shard_ids.stop * _WAVE_GROWTH, n_shards)
            )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _stage_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, dtype: str
) -> StagedDataFrame:
    rows = rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast(f"array<{dtype}>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    valid_df = rows.filter(F.col("id").isNotNull() & is_finite)
    return stage(valid_df.groupBy("id").agg(F.max("vector").alias("vector")), "vectors")


def _num_partitions(rows: DataFrame, task_values: int, least: int) -> int:
    [(n_rows, max_dim)] = rows.agg(count("*"), F.max(size("vector"))).collect()
    return max(math.ceil(n_rows * (max_dim or 1) / task_values), least)


def _hash_partition_id(key_column: str, n_partitions: int) -> Column:
    return pmod(xxhash64(key_column), lit(n_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


class BallTreeNode:
    """A ball tree node covering the given ``rows`` of a matrix. Leaves have no children."""

    def __init__(self, matrix: np.ndarray, rows: np.ndarray):
        points = matrix[rows].astype(np.float64)
        self.rows = rows
        self.centre = points.mean(axis=0)
        self.children = ()
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.reach = np.linalg.norm(self.centre) + distances.max()
        # Pad the radius so that rounding error in the bound cannot prune a tied score.
        self.radius = distances.max() + 1e-9 * self.reach
        if len(rows) > LEAF_ROWS:
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            halves = np.array_split(rows[np.argsort(points @ (pivot_a - pivot_b))], 2)
            self.children = tuple(BallTreeNode(matrix, half) for half in halves)


class BranchAndBound:
    """Batched ball tree search with a separate traversal order and pruning threshold per query.

    ``scores`` and ``found`` hold each query's current top-k scores and ids, best first. They are
    initialised with k copies of the threshold score and id that a candidate must outrank.
    """

    def __init__(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        vectors: np.ndarray,
        ids: np.ndarray,
        thresholds: tuple[np.ndarray, np.ndarray],
        k: int,
    ):
        self._queries = queries
        self._own_ids = excluded_ids
        self._vectors = vectors
        self._ids = ids
        self._directions = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._directions, axis=1)
        self.scores, self.found = (
            np.repeat(values[:, None], k, axis=1) for values in thresholds
        )
        self.scored = 0

    def visit(self, node: BallTreeNode, active: np.ndarray) -> None:
        active = active[self._bound(node, active) >= self.scores[active, -1]]
        if not len(active):
            return
        if not node.children:
            self._score_leaf(node, active)
            return
        left, right = node.children
        left_first = self._bound(left, active) >= self._bound(right, active)
        self.visit(left, active[left_first])
        self.visit(right, active)
        self.visit(left, active[~left_first])

    def _bound(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        bound = (
            self._directions[active] @ node.centre + self._norms[active] * node.radius
        )
        return np.maximum(bound, _LONG.min)

    def _products(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        vectors = self._vectors[node.rows].T
        if vectors.dtype.kind == "f" or self._norms[active].max() * node.reach < 2**52:
            return (self._directions[active] @ vectors.astype(np.float64)).astype(
                vectors.dtype
            )
        exact_products = self._queries[active].astype(object) @ vectors.astype(object)
        return np.clip(exact_products, _LONG.min, _LONG.max).astype(np.int64)

    def _score_leaf(self, node: BallTreeNode, active: np.ndarray) -> None:
        scores = self._products(node, active)
        ids = self._ids[node.rows]
        self.scored += scores.size
        kth_score = self.scores[active, -1:]
        kth_id = self.found[active, -1:]
        is_candidate = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        if self._own_ids is not None:
            is_candidate &= ids != self._own_ids[active, None]
        row_idx, col_idx = np.nonzero(is_candidate)
        updated = np.unique(active[row_idx])
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(updated, k), active[row_idx]])
        scores = np.concatenate(
            [self.scores[updated].ravel(), scores[row_idx, col_idx]]
        )
        ids = np.concatenate([self.found[updated].ravel(), ids[col_idx]])
        ascending_order = np.lexsort((~ids, scores, query_idx))
        group_ends = np.searchsorted(query_idx[ascending_order], updated, "right")
        top_k_idx = ascending_order[group_ends[:, None] - 1 - np.arange(k)]
        self.scores[updated], self.found[updated] = scores[top_k_idx], ids[top_k_idx]


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    vectors = pa.concat_arrays([col.combine_chunks() for col in columns])
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[enumerate_runs(lengths)] = values
    return np.split(matrix, np.cumsum([len(col) for col in columns[:-1]]))


def _search_shard(
    query_block: pa.Table, corpus_shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return up to k candidates per query from one shard that outrank its current k-th result."""
    queries, vectors = _to_matrices(query_block["vector"], corpus_shard["vector"])
    query_ids = query_block["id"].to_numpy()
    min_score = -math.inf if vectors.dtype.kind == "f" else _LONG.min
    kth_score = query_block["score"].fill_null(min_score).to_numpy()
    kth_id = query_block["vec_id"].fill_null(_LONG.max).to_numpy()
    excluded_ids = query_ids if skip_own_id else None
    ids = corpus_shard["id"].to_numpy()
    search = BranchAndBound(queries, excluded_ids, vectors, ids, (kth_score, kth_id), k)
    if len(vectors) and len(queries):
        search.visit(
            BallTreeNode(vectors, np.arange(len(vectors))), np.arange(len(queries))
        )
    is_new = (search.found != kth_id[:, None]) | (search.scores != kth_score[:, None])
    hit_query_ids = query_ids[np.nonzero(is_new)[0]]
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": search.found[is_new],
            "score": search.scores[is_new],
        }
    )
