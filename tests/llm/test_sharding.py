import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hooplake.llm import queries
from hooplake.llm.sharding import assign_shards, minimax_cuts, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def min_shard_capacity(sizes, num_shards):
    """Return the minimax shard size over all contiguous partitions, using dynamic programming."""
    prefix_sums = best = np.array([0, *accumulate(sizes)])
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
            for n, total in enumerate(prefix_sums)
        ]
    return best[-1]


def cut(sizes, num_shards, block_size):
    blocks = [
        sizes[start : start + block_size] for start in range(0, len(sizes), block_size)
    ]
    fetched_block_ids = []

    def fetch_blocks(block_ids):
        fetched_block_ids.extend(block_ids)
        return {block_id: blocks[block_id] for block_id in block_ids}

    cuts = minimax_cuts(list(map(sum, blocks)), num_shards, fetch_blocks)
    boundaries = [
        0,
        *(block_size * block_id + offset for block_id, offset in cuts),
        len(sizes),
    ]
    return [
        sum(sizes[start:end]) for start, end in pairwise(boundaries)
    ], fetched_block_ids


@pytest.mark.parametrize("seed", range(60))
def test_minimax_cuts_minimizes_largest_shard(seed):
    rng = random.Random(seed)
    sizes = [
        int(rng.paretovariate(0.8)) - (seed % 2) for _ in range(rng.randint(0, 150))
    ]
    num_shards = rng.choice([1, 2, 5, 16])
    shard_sizes, _ = cut(sizes, num_shards, rng.choice([1, 4, 30]))
    assert len(shard_sizes) <= num_shards and max(shard_sizes) == min_shard_capacity(
        sizes, num_shards
    )


def test_minimax_cuts_fetches_small_fraction_of_groups():
    sizes = np.random.default_rng(0).lognormal(7, 1.2, 1_000_000).astype(int).tolist()
    shard_sizes, fetched_block_ids = cut(sizes, 16, 250)
    assert shard_sizes == cut(sizes, 16, len(sizes))[0]
    assert len(fetched_block_ids) * 250 < 0.02 * len(sizes)


@pytest.mark.parametrize("place", [0, 7_001, 20_000])
def test_oversized_group_is_isolated_and_other_shards_are_balanced(place):
    sizes = np.random.default_rng(place).integers(1, 900, 20_000).tolist()
    small_groups_total = sum(sizes)
    sizes.insert(place, small_groups_total // 2)
    shard_sizes, _ = cut(sizes, 16, 35)
    assert shard_sizes == cut(sizes, 16, len(sizes))[0]
    assert len(shard_sizes) == 16 and max(shard_sizes) == small_groups_total // 2
    # The oversized group splits the rest into two ranges, wasting less than one of the other 15 shards.
    assert sorted(shard_sizes)[-2] < 1.01 * small_groups_total / 14


def assert_gapless_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("hot_size", [1, 500])
def test_assign_shards_keeps_groups_intact_and_ordered_under_skew(spark, hot_size):
    rng = random.Random(hot_size)
    rows = [(n, rng.randrange(300), rng.randint(1, 90)) for n in range(800)]
    rows += [(800 + n, 150, hot_size) for n in range(400)]
    rows += [(None, None, 5), (None, None, 5), (5, 7, None), (6, 7, -3)]
    df = with_conflicting_columns(
        table(spark, rows, "n LONG, site LONG, weight LONG"), "shard", "slot"
    )
    assigned_df = assign_shards(df, 7, col("site"), col("weight"), col("n"))
    assert assigned_df.columns == df.columns
    actual = assigned_df.orderBy("shard", "slot").collect()
    assert_rows([row[:3] for row in actual], rows)
    assert_gapless_slots(actual)
    sort_keys = [(-1 if row.site is None else row.site, row.n or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert len({(row.site, row.shard) for row in actual}) == len(
        {row.site for row in actual}
    )
    group_sizes, shard_sizes = Counter(), Counter()
    for row in actual:
        group_sizes[row.site] += max(row.weight or 0, 0)
        shard_sizes[row.shard] += max(row.weight or 0, 0)
    assert max(shard_sizes.values()) == min_shard_capacity(group_sizes.values(), 7)
    assert sorted(shard_sizes) == list(range(7))


def test_write_shards_preserves_edge_case_rows_and_colocates_duplicates(
    spark, tmp_path
):
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(1, 30_000)] * 2))
    write_shards(table(spark, rows), str(tmp_path / "shards"), 40)
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(shards_df.select("doc_id", "text"), rows)
    assert shards_df.select("text", "shard").distinct().count() == len(rows) // 2


def test_assign_shards_handles_empty_input(spark):
    assert (
        assign_shards(table(spark, []), 4, col("text"), lit(1), col("doc_id")).count()
        == 0
    )


def test_document_shards_query_returns_sixteen_balanced_shards(spark, data_dir):
    actual = queries.document_shards(spark, data_dir).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in read_rows(data_dir)}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in actual], expected)
    assert_gapless_slots(actual)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(16)
    ]
    assert (
        0.6 * np.mean(shard_sizes)
        < min(shard_sizes)
        <= max(shard_sizes)
        < 1.05 * np.mean(shard_sizes)
    )
