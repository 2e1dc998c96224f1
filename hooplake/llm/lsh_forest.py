"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each set's MinHash values are split into ``TREES`` paths of ``DEPTH`` one-byte labels. A tree sorts
all sets by one of these paths, so sets with a common prefix are adjacent. Each set is compared only
within its deepest prefix region that still has enough members: a short prefix in a sparse part of
the tree, and a long one among thousands of duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from hooplake.llm.execution import binary_array, flatten_bytes, mix64
from hooplake.operators.components import min_component_labels

TREES, DEPTH = 32, 8
REGION_SETS = 32
# Acceptable false negative rate of the trees or the sketch for a pair exactly at the threshold.
MISS_PROBABILITY = 1e-5

_NUM_HASHES = TREES * DEPTH
_MULTIPLIERS = (
    mix64(np.arange(1, _NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_HASH_BATCH_SIZE = 512
_RANGE_ROWS = 250_000


def compute_signatures(sets: Sequence[np.ndarray]) -> tuple[pa.Array, pa.Array]:
    """Return each set's paths and sketch: one extra bit per MinHash (Li and König 2010)."""
    minhashes = np.full((len(sets), _NUM_HASHES), np.iinfo(np.uint32).max, np.uint32)
    for signature, shingles in zip(minhashes, sets):
        odd_hashes = shingles.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _HASH_BATCH_SIZE):
            permuted = odd_hashes[start : start + _HASH_BATCH_SIZE, None] * _MULTIPLIERS
            np.minimum(signature, permuted.min(axis=0), out=signature)
    mixed = mix64(minhashes.astype(np.uint64))
    offsets = np.arange(len(sets) + 1)
    paths = pa.ListArray.from_arrays(
        offsets * TREES, mixed.astype(np.uint8).view(np.int64).ravel()
    )
    return paths, binary_array(np.packbits(mixed & 256 > 0), offsets * _NUM_HASHES // 8)


def min_prefix_depth(similarity: float) -> int:
    """Return the largest prefix depth that sets this similar almost always share in some tree."""
    depths = range(1, DEPTH + 1)
    return max(
        (
            depth
            for depth in depths
            if (1 - similarity**depth) ** TREES <= MISS_PROBABILITY
        ),
        default=1,
    )


def max_hamming_distance(similarity: float) -> int:
    """Return a high-probability upper bound on the sketch Hamming distance at this similarity."""
    p_diff = (1 - similarity) / 2
    tail_probability = 1.0
    for bits in range(_NUM_HASHES):
        tail_probability -= (
            math.comb(_NUM_HASHES, bits)
            * p_diff**bits
            * (1 - p_diff) ** (_NUM_HASHES - bits)
        )
        if tail_probability <= MISS_PROBABILITY:
            return bits
    return _NUM_HASHES


def candidate_edges(signatures_df: DataFrame, similarity: float) -> DataFrame:
    """Return edges ``(a, b)`` connecting all candidates, given ``id``, ``paths`` and ``sketch``.

    Each tree emits at most one edge per set. The trees are range-partitioned with the id as the
    last sort key, so even a region containing most of the corpus is spread across tasks. Neighbours
    separated by a partition boundary are paired in the other trees.
    """
    min_depth = min_prefix_depth(similarity)
    max_distance = max_hamming_distance(similarity)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield _connect_candidates(
                pa.concat_batches(buffered), min_depth, max_distance
            )

    sort_keys = ("tree", "path", "id")
    return (
        signatures_df.select("id", "sketch", posexplode("paths").alias("tree", "path"))
        .repartitionByRange(
            signatures_df.count() * TREES // _RANGE_ROWS + 1, *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(find_partition_edges, "a LONG, b LONG")
        .distinct()
    )


def _connect_candidates(
    leaves: pa.RecordBatch, min_depth: int, max_distance: int
) -> pa.RecordBatch:
    """Link each row of a sorted partition to the first row of its candidate component."""
    sketches = (
        flatten_bytes(leaves["sketch"])[0].view(np.uint64).reshape(len(leaves), -1)
    )
    rows = roots = np.arange(len(leaves))
    for a, b in find_neighbour_pairs(
        leaves["tree"].to_numpy(), leaves["path"].to_numpy(), min_depth
    ):
        is_similar = (
            np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1) <= max_distance
        )
        roots = min_component_labels(
            len(rows), roots[a[is_similar]], roots[b[is_similar]]
        )[roots]
    non_roots = np.flatnonzero(roots != rows)
    endpoints = np.sort(leaves["id"].to_numpy()[[non_roots, roots[non_roots]]], axis=0)
    return pa.record_batch({"a": endpoints[0], "b": endpoints[1]})


def find_neighbour_pairs(
    trees: np.ndarray, paths: np.ndarray, shallowest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of nearby sorted rows where one row lies in the other's region.

    A row's region is its longest prefix shared by more than ``REGION_SETS`` rows, falling back to
    the prefix of length ``shallowest``.
    """

    def share_prefix(step: int, depth: np.ndarray | int) -> np.ndarray:
        diff_bits = paths[step:] ^ paths[:-step]
        return (trees[step:] == trees[:-step]) & (diff_bits >> 8 * (DEPTH - depth) == 0)

    depths = np.full(len(paths), shallowest)
    for depth in range(shallowest + 1, DEPTH + 1):
        region_ids = np.concatenate([[0], np.cumsum(~share_prefix(1, depth))])
        depths[np.bincount(region_ids)[region_ids] > REGION_SETS] = depth
    for step in range(1, REGION_SETS + 1):
        left = np.flatnonzero(
            share_prefix(step, np.minimum(depths[step:], depths[:-step]))
        )
        yield left, left + step
