import math

import numpy as np
import pytest

from hooplake.llm import queries
from hooplake.llm.vector_search import BallTreeNode, BranchAndBound, top_k_inner_product
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows

INTEGER_VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<LONG>"
DOUBLE_VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def brute_force_top_k(query_rows, corpus_rows, k, skip_own_id):
    for query_id, query in query_rows:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if not (skip_own_id and vec_id == query_id)
        )
        for rank, (negated_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("task_values", [1 << 20, 150])
def test_top_k_is_exact_with_ties_and_skew(spark, task_values):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (3_000, 3))
    vectors[rng.random(len(vectors)) < 1 / 3] = [3, 3, -3]
    vectors[0] = 0
    rows = list(zip(range(-1_000, 2_000), vectors.tolist()))
    query_rows = rows[::40]
    input_dfs = table(spark, query_rows, INTEGER_VECTOR_SCHEMA), table(
        spark, rows, INTEGER_VECTOR_SCHEMA
    )
    result_df = top_k_inner_product(
        *input_dfs, k=5, skip_own_id=True, task_values=task_values
    )
    assert_rows(result_df, brute_force_top_k(query_rows, rows, 5, True))


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [(1, [1.5, -2.0]), (2, [-1.0]), (3, []), (4, [0.5, 0.25, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    df = table(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[0], (4, [0.0])],
        DOUBLE_VECTOR_SCHEMA,
    )
    df = with_conflicting_columns(df, "score", "vector", "shard", "query_id")
    assert_rows(
        top_k_inner_product(df, df, k=9),
        brute_force_top_k(valid_rows, valid_rows, 9, False),
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate(spark):
    rows = [
        (1, [2**30 + 1, 0]),
        (2, [2**30 + 1, 1]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    result_df = top_k_inner_product(
        table(spark, rows[1:2], INTEGER_VECTOR_SCHEMA),
        table(spark, rows, INTEGER_VECTOR_SCHEMA),
        4,
    )
    square = (2**30 + 1) ** 2
    expected = [(1, 3, 2**63 - 1), (2, 2, square + 1), (3, 1, square), (4, 4, -(2**63))]
    assert_rows(result_df.drop("query_id"), expected)


def test_returns_no_rows_when_either_input_is_empty(spark):
    nonempty_df = table(spark, [(1, [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = table(spark, [], INTEGER_VECTOR_SCHEMA)
    assert top_k_inner_product(nonempty_df, empty_df, 3).count() == 0
    assert top_k_inner_product(empty_df, nonempty_df, 3).count() == 0


def test_bounds_prune_clustered_vectors_and_score_threshold_prunes_more():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 8))
    vectors = centroids[rng.integers(40, size=20_000)] + rng.normal(
        0, 0.05, (20_000, 8)
    )
    ids = np.arange(len(vectors))
    query_vectors = rng.normal(size=(50, 8))
    tree = BallTreeNode(vectors, ids)

    def run_search(score_threshold):
        search = BranchAndBound(
            query_vectors,
            None,
            vectors,
            ids,
            (np.full(50, score_threshold), np.full(50, -1)),
            5,
        )
        search.visit(tree, np.arange(50))
        return search

    baseline = run_search(-math.inf)
    assert np.array_equal(baseline.found, np.argsort(-query_vectors @ vectors.T)[:, :5])
    assert (
        run_search(1_000.0).scored
        == 0
        < baseline.scored
        < 0.3 * len(query_vectors) * len(vectors)
    )


def test_nearest_embeddings_query_matches_reference_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries.NEAREST_EMBEDDINGS_SQL)
