import random

import numpy as np
import pyarrow as pa
import pytest

from hooplake.llm import lsh_forest, near_duplicates, queries
from hooplake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from hooplake.llm.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    random_text,
    shingles,
    find_near_duplicate_groups,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def groups(spark, rows, config):
    return near_duplicate_groups(table(spark, rows), config).drop("text_hash")


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_and_overlaps_match_reference(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b a B a b",
        "a b",
        "É a b",
        "é a\x0bb c d e f",
    ]
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["x y", *texts])[1:], width)
    ]
    reference_sets = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_lsh_candidates_include_every_pair_at_threshold():
    rng = np.random.default_rng(0)
    pools = [
        rng.integers(2**63, size=5 * size, dtype=np.uint64)
        for size in [2, 20, 200] * 700
    ]
    sets = [
        subset
        for pool in pools
        for subset in (pool[len(pool) // 10 :], pool[: -len(pool) // 10])
    ]
    paths, sketches = lsh_forest.compute_signatures(sets)
    paths = np.array(paths.to_pylist()) >> 8 * (
        lsh_forest.DEPTH - lsh_forest.min_prefix_depth(0.8)
    )
    assert (paths[::2] == paths[1::2]).any(axis=1).all()
    assert (paths[::2] == paths[1::2]).mean() == pytest.approx(0.8**5, abs=0.01)
    bits = [int.from_bytes(sketch) for sketch in sketches.to_pylist()]
    distances = [(a ^ b).bit_count() for a, b in zip(bits, bits[1:])]
    assert (
        max(distances[::2])
        <= lsh_forest.max_hamming_distance(0.8)
        < min(distances[1::2])
    )


def test_dense_buckets_are_searched_at_greater_prefix_depth():
    def get_candidate_pairs(paths):
        batches = lsh_forest.find_neighbour_pairs(
            np.zeros(len(paths)), np.array(paths), shallowest=5
        )
        return {
            (paths[a], paths[b]) for left, right in batches for a, b in zip(left, right)
        }

    near, far = 1 << 16, 1 << 24
    assert get_candidate_pairs([0, near, far]) == {(0, near)}
    assert get_candidate_pairs([0] * 50 + [near] * 50) == {(0, 0), (near, near)}
    assert get_candidate_pairs([0] * 50 + [near]) == {(0, 0), (0, near)}


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(400)]
    long_doc_words = random_words(1, 60_000)
    texts = [" ".join(words[start : start + 91]) for start in (0, 10, 20, 31, 200)]
    texts += [
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 900, random.Random(1)),
    ]
    texts += [" ".join(long_doc_words[:30_000]) + " " + random_text(2, 30_000)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A"], -3))
    expected = find_near_duplicate_groups(rows, 2, 80)
    assert [row[2] for row in expected[:8]] == [-3, -3, -3, 0, 1, 2, 2, 4]
    assert_rows(groups(spark, rows, SimilarityConfig(2, 80)), expected)


@pytest.mark.parametrize("tile_shingles", [SimilarityConfig().tile_shingles, 60])
def test_large_sparsely_connected_groups_match_reference(spark, tile_shingles):
    rng = random.Random(tile_shingles)
    base = random_words(1, 100)
    template = random_text(2, 80)
    variant = apply_random_edits(base, 9, rng).split()
    texts = [" ".join(base)] * 400 + [
        apply_random_edits(base, rng.randint(1, 8), rng) for _ in range(700)
    ]
    texts += [apply_random_edits(variant, 1, rng) for _ in range(60)]
    texts += [
        f"{template} {random_text(10 + n, rng.randint(8, 25))}" for n in range(150)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = groups(spark, rows, SimilarityConfig(2, 80, tile_shingles))
    assert_rows(result, find_near_duplicate_groups(rows, 2, 80))


def test_skips_pairwise_comparison_for_pages_sharing_only_a_template(
    spark, monkeypatch
):
    compared_counts = []
    original_tile_pairs = near_duplicates._tile_pairs

    def spy_tile_pairs(members, similarity):
        compared_counts.append(members.count())
        return original_tile_pairs(members, similarity)

    monkeypatch.setattr(near_duplicates, "_tile_pairs", spy_tile_pairs)
    rows = [
        (n, f"{random_text(0, 84)} own{n} {random_text(n + 1, 14)}") for n in range(300)
    ]
    assert (
        groups(spark, rows, SimilarityConfig(tile_shingles=60)).filter("kept").count()
        == 300
    )
    assert compared_counts == [0]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 200)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, text.upper()),
        (None, "no id"),
    ]
    rows += [(1, None), (2, None), (4, ""), (5, "one version"), (5, "another version")]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2, 3, 4, 5]


def test_empty_input_returns_no_groups(spark):
    assert groups(spark, [], SimilarityConfig()).collect() == []


def test_query_matches_all_pairs_comparison(spark, data_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(data_dir)]
    assert_rows(
        queries.near_duplicate_documents(spark, data_dir),
        find_near_duplicate_groups(docs, 2, 80),
    )
