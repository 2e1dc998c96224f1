"""Partition ordered rows into shards, minimising the size of the largest shard.

Groups are never split, and each shard is a contiguous range of groups. A binary search finds the
minimum capacity at which greedy packing fits within the requested number of shards, and that
packing defines the shard boundaries. A group that exceeds the capacity gets its own shard. No
boundary could shrink that shard, and the others stay balanced instead of growing to match it.

The search runs on block totals, and fetches individual group sizes only for blocks that contain a
boundary. For ``n`` rows and ``k`` shards it therefore collects about ``sqrt(n * k)`` values to the
driver, yet gives the same result as a search over all groups.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
)

from hooplake.llm.execution import column, stage, text_bytes
from hooplake.sources.storage import create_local_relation

# These low bits of ``place`` hold a row's rank in its partition; the rest hold the partition id.
_RANK_BITS = 33


def assign_shards(
    df: DataFrame, num_shards: int, group_key: Column, size: Column, sort_key: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Rows are sorted by ``group_key`` (nulls first, as one group), then by ``sort_key``; ties get
    adjacent slots. A null or negative ``size`` counts as 0. An oversized group gets its own shard
    but is still processed by multiple tasks. Trailing shards stay empty if they are not needed at
    the minimum capacity, for example when there are few groups. All columns pass through, except
    that existing ``shard`` and ``slot`` columns are replaced. Empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        group_key.alias("group"),
        sort_key.alias("order"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        struct(*map(column, df.columns)).alias("row"),
    )
    sorted_df = keyed_df.repartitionByRange("group", "order").sortWithinPartitions(
        "group", "order"
    )
    indexed_df = stage(
        sorted_df.withColumn("place", monotonically_increasing_id()), "ordered"
    ).rows
    indexed_df = indexed_df.withColumn("range", shiftright("place", _RANK_BITS))
    partition_counts = dict(sorted(indexed_df.groupBy("range").count().collect()))

    rows_per_block = math.isqrt(sum(partition_counts.values()) // num_shards) + 1
    groups = indexed_df.groupBy("group").agg(
        F.sum("size").alias("size"), F.min("place").alias("place")
    )
    groups = groups.selectExpr("place", "size", f"place DIV {rows_per_block} AS block")
    with stage(groups, "groups") as staged_groups:
        boundaries = _find_shard_boundaries(staged_groups, num_shards)

    # Small enough to broadcast: at most one row per partition plus one per shard.
    spans = create_local_relation(
        df.sparkSession,
        _shard_spans(partition_counts, boundaries),
        "span_range LONG, low LONG, high LONG, shard INT, first_slot LONG",
    )
    join_condition = expr("range = span_range AND place >= low AND place < high")
    slot = col("first_slot") + col("place") - col("low")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        indexed_df.join(broadcast(spans), join_condition)
        .select(row.alias("row"))
        .select("row.*")
    )


def minimax_cuts(
    block_sizes: Sequence[int],
    num_shards: int,
    fetch_group_sizes: Callable[[list[int]], Mapping[int, Sequence[int]]],
) -> list[tuple[int, int]]:
    """Return the start of each shard after the first as (block index, group index in the block).

    ``fetch_group_sizes`` returns the group sizes of the given blocks. An unfetched block is assumed
    to be splittable anywhere. If it contains a group larger than the capacity, a boundary falls in
    it and it is fetched; otherwise the assumption can only lower the minimum capacity. Once all
    boundaries at that capacity lie in fetched blocks, it is therefore the true minimum.
    """
    block_offsets = [0, *accumulate(block_sizes)]
    total = block_offsets[-1]
    group_offsets: dict[int, list[int]] = {}

    def locate_group(position: int) -> tuple[tuple[int, int], Sequence[int]]:
        """Return the (block, group) indices at ``position`` and that group's start and end."""
        block = bisect_right(block_offsets, position) - 1
        offsets = group_offsets.get(block, [position, position + 1])
        group = bisect_right(offsets, position) - 1
        return (block, group), offsets[group : group + 2]

    def pack_greedily(capacity: int) -> list[tuple[int, int]] | None:
        boundaries, start = [], 0
        while start + capacity < total:
            _, (group_start, group_end) = locate_group(start + capacity)
            start = group_start if group_start > start else group_end
            if start < total:
                boundaries.append(locate_group(start)[0])
            if len(boundaries) == num_shards:
                return None
        return boundaries

    while True:
        capacity = bisect_left(
            range(total), True, key=lambda size: pack_greedily(size) is not None
        )
        boundaries = pack_greedily(capacity)
        unfetched = {block for block, _ in boundaries} - set(group_offsets)
        if not unfetched:
            return boundaries
        # Prefetch adjacent blocks, since the next iteration's boundaries will be close to these.
        to_fetch = {block + step for block in unfetched for step in (-1, 0, 1)} - set(
            group_offsets
        )
        for block, sizes in fetch_group_sizes(
            sorted(to_fetch - {-1, len(block_sizes)})
        ).items():
            group_offsets[block] = list(accumulate(sizes, initial=block_offsets[block]))


def _find_shard_boundaries(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the ``place`` of the first row of each shard after the first."""
    block_totals = (
        groups.groupBy("block")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("block")
    )
    block_ids = block_totals["block"].to_pylist()
    group_positions = {}

    def fetch_group_sizes(blocks: list[int]) -> dict[int, list[int]]:
        index_by_id = {block_ids[block]: block for block in blocks}
        members = sort_array(collect_list(struct("place", "size"))).alias("members")
        block_rows = (
            groups.filter(col("block").isin(*index_by_id)).groupBy("block").agg(members)
        )
        block_rows = block_rows.select(
            "block", "members.place", "members.size"
        ).collect()
        group_positions.update(
            {index_by_id[row.block]: row.place for row in block_rows}
        )
        return {index_by_id[row.block]: row.size for row in block_rows}

    boundaries = minimax_cuts(
        block_totals["size"].to_pylist(), num_shards, fetch_group_sizes
    )
    return [group_positions[block][group] for block, group in boundaries]


def _shard_spans(
    partition_counts: Mapping[int, int], boundaries: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield each ``place`` interval that lies in one partition and shard, with its first slot."""
    next_slot = [0] * (len(boundaries) + 1)
    for partition_id, count in partition_counts.items():
        start = partition_id << _RANK_BITS
        splits = boundaries[
            bisect_right(boundaries, start) : bisect_left(boundaries, start + count)
        ]
        for low, high in pairwise([start, *splits, start + count]):
            shard = bisect_right(boundaries, low)
            yield partition_id, low, high, shard, next_slot[shard]
            next_slot[shard] += high - low


def text_size(text_column: str = "text") -> Column:
    """Return the text's length in UTF-8 bytes (0 if null), plus one for its separator."""
    return length(text_bytes(text_column)).cast("long") + 1


def text_group_key(text_column: str = "text") -> Column:
    """Return the text's SHA-256 digest as a compact grouping key, or null for a null text."""
    return unhex(sha2(column(text_column), 256))


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write documents to new byte-balanced ``shard=N`` partitions, co-locating identical texts."""
    group_key = text_group_key(text_column)
    size = text_size(text_column)
    sharded_df = assign_shards(docs, num_shards, group_key, size, column(id_column))
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
