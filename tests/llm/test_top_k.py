"""Tests that the threshold algorithm returns the same top-k results as brute-force search."""

import random

import numpy as np
import pytest

from glossmill.llm.top_k import SortedLists, quantize, top_inner_products
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, table

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(query, rows, k, query_id):
    scored = [
        (vec_id, sum(a * b for a, b in zip(query, v)))
        for vec_id, v in rows
        if vec_id != query_id
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


def build_sorted_lists(rows):
    return SortedLists(
        [(vec_id, np.array(vector, np.int64)) for vec_id, vector in rows]
    )


@pytest.mark.parametrize(
    "n_dimensions, spread", [(0, 1), (1, 3), (2, 1), (3, 50), (16, 1000), (3, 2**30)]
)
def test_search_is_exact_with_ties_and_mixed_signs(n_dimensions, spread):
    rng = random.Random(n_dimensions)
    vec_ids = rng.sample(range(1000), 300)
    rows = [
        (vec_id, rng.choices(range(-spread, spread + 1), k=n_dimensions))
        for vec_id in vec_ids
    ]
    index = build_sorted_lists(rows)
    queries = rows[:60]
    expected = [
        brute_force_top_k(query, rows, 5, query_id) for query_id, query in queries
    ]
    assert [index.search([query], 5)[0] for query in queries] == expected
    assert index.search(queries, 5) == expected


def test_search_terminates_early_using_upper_bound():
    index = build_sorted_lists(
        list(enumerate(np.random.default_rng(0).integers(-999, 999, (20_000, 2))))
    )
    index.search([(None, [3, -2])], 10)
    assert index.n_scored < 20_000 / 5


def test_batched_queries_terminate_independently():
    index = build_sorted_lists(
        list(enumerate(np.random.default_rng(0).integers(-999, 999, (20_000, 2))))
    )
    index.search([(None, [3, -2]), (None, [0, 0])], 10)
    assert 20_000 < index.n_scored < 20_000 + 20_000 / 5


def test_scores_beyond_float_precision_are_exact():
    index = build_sorted_lists([(1, [2**53, 0]), (2, [2**53, 1])])
    assert index.search([(None, [1, 1])], 2) == [[(2, 2**53 + 1), (1, 2**53)]]


def test_scores_saturate_on_int64_overflow():
    index = build_sorted_lists(
        [(1, [2**62, 0]), (2, [-(2**62), 0]), (3, [2**62, -(2**62) + 1])]
    )
    assert index.search([(None, [8, 8])], 3) == [
        [(1, 2**63 - 1), (3, 8), (2, 1 - 2**63)]
    ]


def test_sharded_search_matches_brute_force_with_edge_case_rows(spark):
    rng = random.Random(3)
    valid_vectors = {
        n: [1, 1, 1] if n % 3 == 0 else rng.choices(range(-4, 5), k=3)
        for n in range(90)
    }
    valid_vectors |= {90: [], 91: [9], 92: [0, 0, 0], 93: [1, 2, 3, 4]}
    invalid_rows = [
        (None, [9, 9, 9]),
        (94, None),
        (95, [9, None, 9]),
        (3, [1, 1, 1]),
        (6, [0, 9, 9]),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *invalid_rows])
    )
    expected = [
        (query_id, rank, *hit)
        for query_id, query in valid_vectors.items()
        for rank, hit in enumerate(
            brute_force_top_k(query, valid_vectors.items(), 4, query_id), 1
        )
    ]
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, k=4, shard_components=50), expected
    )


def test_fewer_than_k_candidates(spark):
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [2])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert_rows_equal(
        top_inner_products(single_row_df, single_row_df, exclude_own_id=False),
        [(1, 1, 1, 4)],
    )
    for queries_df, candidates_df in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        assert_rows_equal(top_inner_products(queries_df, candidates_df), [])


def test_only_finite_vectors_are_quantized(spark):
    rows = enumerate(
        [[0.5, -0.0001], None, [1.0, None], [float("nan")], [-float("inf")], []]
    )
    vectors_df = table(spark, "n INT, x ARRAY<FLOAT>", rows).select(
        "n", quantize("x", 1024)
    )
    assert_rows_equal(vectors_df.dropna(), [(0, [512, -1]), (5, [])])
