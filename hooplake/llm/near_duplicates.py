"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Deduplicate documents with identical shingle sets, so any number of copies costs one row.
2. Generate candidates with an LSH forest. Each connected component is a *neighbourhood*.
3. Split neighbourhoods into tiles of bounded size and verify edges on the full shingle sets.
4. In a neighbourhood with several tiles, compare the documents outside its largest group with all
   its members, again in tiles. This finds a document even if it matches only one of a million near
   duplicates that the forest cannot distinguish.

Only edges that merge two groups are emitted, never pairs within a group. There are no false
positives. The false negative rate is about 2 in 100,000 at the threshold, and far lower above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hooplake.llm.execution import column, slice_batches, stage, text_bytes
from hooplake.llm.lsh_forest import candidate_edges, compute_signatures
from hooplake.llm.shingles import shingle_sets, find_spanning_edges
from hooplake.operators.components import connected_components
from hooplake.operators.joins import join_lookup

_SIGNED = "id LONG, text_hash LONG, size LONG, digest BINARY, paths ARRAY<LONG>, sketch BINARY"
# A tile with fewer documents than this would rarely contain a matching pair.
_LEAST_TILE_DOCS = 8
# In step 4 a slice is at most _SLICE_TILES tiles. A small side still gets up to _SLICES slices.
_SLICES, _SLICE_TILES = 8, 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``words``-word shingle sets have a Jaccard similarity of at least
    ``percent``. ``tile_shingles`` is the target tile size and does not affect results.
    """

    words: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 13

    def __post_init__(self) -> None:
        if self.words < 1 or self.tile_shingles < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range")


def near_duplicate_groups(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that
    document. A text shorter than a shingle counts as one shingle. Null, empty and blank texts have
    no shingles and never match. Long texts are not truncated. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the greatest ``text_hash``. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    texts_df = docs_df.select(
        *_document_key_columns(id_column, text_column),
        text_bytes(text_column).alias("text"),
    )
    texts_df = texts_df.filter(col("id").isNotNull())
    with stage(
        _compute_text_signatures(texts_df, similarity.words), "signatures"
    ) as signatures_df:
        version = F.max(struct("text_hash", "size", "digest")).alias("version")
        unique_docs_df = stage(
            signatures_df.groupBy("id").agg(version).select("id", "version.*"), "docs"
        ).rows
        representative = F.min(struct("id", "text_hash", "size")).alias("first")
        sets_df = (
            unique_docs_df.filter(col("size") > 0).groupBy("digest").agg(representative)
        )
        sets_df = stage(sets_df.select("digest", "first.*"), "sets").rows
        with stage(
            signatures_df.join(sets_df, ["id", "text_hash"], "left_semi"), "forest"
        ) as forest_df:
            neighbourhoods_df = connected_components(
                candidate_edges(forest_df, similarity.percent / 100)
            )

    members_df = sets_df.drop("digest").join(
        neighbourhoods_df.toDF("id", "neighbourhood"), "id"
    )
    groups_df = _confirmed_groups(members_df, texts_df, similarity)
    min_ids_df = groups_df.groupBy("component").agg(F.min("node").alias("least"))
    labelled_df = join_lookup(groups_df, min_ids_df, ["component"]).withColumnRenamed(
        "node", "id"
    )
    set_labels_df = sets_df.join(labelled_df, "id", "left").selectExpr(
        "digest", "coalesce(least, id) AS least"
    )
    component_id = coalesce("least", "id")
    return join_lookup(unique_docs_df, set_labels_df, ["digest"]).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one input row, with all its columns, per group from ``near_duplicate_groups``."""
    groups_df = near_duplicate_groups(docs_df, similarity, id_column, text_column)
    keys_df = groups_df.filter("kept").selectExpr("doc_id AS id", "text_hash")
    row = struct(*map(column, docs_df.columns)).alias("row")
    rows_df = docs_df.select(*_document_key_columns(id_column, text_column), row)
    return (
        rows_df.join(keys_df, keys_df.columns, "left_semi")
        .dropDuplicates(keys_df.columns)
        .select("row.*")
    )


def _document_key_columns(id_column: str, text_column: str) -> list[Column]:
    text_hash = xxhash64(text_bytes(text_column)).alias("text_hash")
    return [column(id_column).cast("long").alias("id"), text_hash]


def _compute_text_signatures(texts: DataFrame, words: int) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], words)
            paths, sketches = compute_signatures(sets)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "text_hash": batch["text_hash"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "paths": paths,
                    "sketch": sketches,
                }
            )

    return texts.mapInArrow(compute_batch_signatures, _SIGNED)


def _confirmed_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every member (``node``) that has a verified edge."""
    tiles_by_size = ceil(F.sum("size") / similarity.tile_shingles)
    n_tiles = least(tiles_by_size, ceil(F.count("*") / _LEAST_TILE_DOCS)).alias("tiles")
    members = join_lookup(
        members, members.groupBy("neighbourhood").agg(n_tiles), ["neighbourhood"]
    )
    members = members.join(texts, ["id", "text_hash"]).dropDuplicates(
        ["id", "text_hash"]
    )

    with stage(members.withColumn("label", col("id")), "members") as members:
        # Two independent tilings overlap, so their edges connect a large group across tiles.
        tilings_df = members.withColumn("row", _explode_range(least("tiles", lit(2))))
        tiled_df = tilings_df.withColumns(
            {"column": pmod(xxhash64("id", "row"), "tiles"), "probe": lit(True)}
        )
        groups_df = connected_components(_find_tile_edges(tiled_df, similarity))
        multi_tile_df = members.filter(col("tiles") > 1).drop("label")
        if multi_tile_df.isEmpty():
            return groups_df
        labelled_df = multi_tile_df.join(groups_df.toDF("id", "label"), "id", "left")
        labelled_df = labelled_df.withColumn("label", coalesce("label", "id"))
        with stage(_flag_outside_largest_group(labelled_df), "split") as multi_tile_df:
            tiled_df = _tile_pairs(
                _prune_members(multi_tile_df, similarity), similarity
            )
            return connected_components(
                groups_df.toDF("a", "b").union(_find_tile_edges(tiled_df, similarity))
            )


def _flag_outside_largest_group(members: DataFrame) -> DataFrame:
    """Flag members that are not in their neighbourhood's largest group as ``outside``."""
    group_sizes_df = members.groupBy("neighbourhood", "label").agg(
        F.sum("size").alias("size")
    )
    largest_df = group_sizes_df.groupBy("neighbourhood").agg(
        max_by("label", struct("size", "label")).alias("largest"),
        (F.sum("size") - F.max("size")).alias("outside_size"),
    )
    joined_df = join_lookup(members, largest_df, ["neighbourhood"])
    return joined_df.withColumn("outside", col("label") != col("largest"))


def _prune_members(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop members that cannot match another group, in neighbourhoods with many ``outside`` rows.

    Sets of sizes x and y must share ``t / (1 + t) * (x + y)`` shingles to match at similarity t,
    and only shingles that occur in at least two groups can be shared. This rules out, for example,
    pages that only share a template. If the ``outside`` members fit in one slice, comparing them
    directly is cheaper than pruning.
    """
    needs_pruning = col("outside_size") > _SLICE_TILES * similarity.tile_shingles
    to_prune_df = members.filter(needs_pruning)
    percent = similarity.percent
    words = similarity.words
    if to_prune_df.isEmpty():
        return members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], words)
            row_indices = np.repeat(
                np.arange(len(sets)), [len(shingles) for shingles in sets]
            )
            rows = batch.drop_columns("text").take(row_indices)
            yield rows.append_column("shingle", np.concatenate(sets).view(np.int64))

    shingles_df = to_prune_df.select("neighbourhood", "id", "label", "text").mapInArrow(
        explode_shingles, "neighbourhood LONG, id LONG, label LONG, shingle LONG"
    )
    join_keys = ["neighbourhood", "shingle"]
    shingle_flags_df = shingles_df.groupBy(*join_keys).agg(
        (F.min("label") < F.max("label")).alias("bridge")
    )
    shared_counts_df = (
        join_lookup(shingles_df, shingle_flags_df.filter("bridge"), join_keys, "inner")
        .groupBy("id")
        .count()
    )
    candidates_df = to_prune_df.join(shared_counts_df, "id").filter(
        100 * col("count") >= percent * col("size")
    )
    min_sizes_df = candidates_df.groupBy("neighbourhood").agg(
        F.min("size").alias("smallest")
    )
    can_match = (100 + percent) * col("count") >= percent * (
        col("size") + col("smallest")
    )
    candidates_df = join_lookup(candidates_df, min_sizes_df, ["neighbourhood"]).filter(
        can_match
    )
    return members.filter(~needs_pruning).union(candidates_df.select(*members.columns))


def _tile_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles pairing each slice of ``outside`` members with itself and every later slice."""

    def count_slices(condition: Column, target: Column) -> Column:
        n_tiles = ceil(
            F.sum(when(condition, col("size")).otherwise(0)) / similarity.tile_shingles
        )
        return greatest(
            least(n_tiles, target, lit(_SLICES)), ceil(n_tiles / _SLICE_TILES)
        )

    # The largest group is replicated once per outer slice, so minimise those when it is large.
    is_outside = col("outside")
    n_outer = col("outer")
    n_inner = col("inner")
    inner_slices = count_slices(~is_outside, lit(_SLICES))
    outer_slices = count_slices(
        is_outside, floor(try_divide(lit(_SLICES**2), inner_slices))
    )
    slice_counts_df = members.groupBy("neighbourhood").agg(
        outer_slices.alias("outer"), inner_slices.alias("inner")
    )
    id_hash = xxhash64("id")
    slice_id = when(is_outside, pmod(id_hash, n_outer)).otherwise(
        n_outer + pmod(id_hash, n_inner)
    )
    sliced_df = (
        join_lookup(members, slice_counts_df, ["neighbourhood"])
        .filter(n_outer > 0)
        .withColumn("own", slice_id)
    )
    paired_df = sliced_df.withColumn(
        "other", _explode_range(when(is_outside, n_outer + n_inner).otherwise(n_outer))
    )
    return paired_df.withColumns(
        {
            "row": least("own", "other"),
            "column": greatest("own", "other"),
            "probe": col("own") <= col("other"),
        }
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _find_tile_edges(tiled_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return verified edges between labels in each tile, identified by ``row`` and ``column``."""
    tile_keys = ["neighbourhood", "row", "column"]
    words = similarity.words
    percent = similarity.percent

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            tile_ids = zip(*(batch[name].to_pylist() for name in tile_keys))
            sets = shingle_sets(batch["text"], words)
            yield from zip(
                tile_ids, batch["label"].to_pylist(), batch["probe"].to_pylist(), sets
            )

    def verify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(iter_members(batches), itemgetter(0)):
            _, labels, probes, sets = zip(*tile)
            if edges := [
                *find_spanning_edges(
                    sets, np.array(labels), np.flatnonzero(probes), percent
                )
            ]:
                yield pa.record_batch(list(zip(*edges)), names=["a", "b"])

    partitioned_df = tiled_df.select(*tile_keys, "label", "probe", "text").repartition(
        *tile_keys
    )
    return partitioned_df.sortWithinPartitions(*tile_keys).mapInArrow(
        verify_edges, "a LONG, b LONG"
    )
