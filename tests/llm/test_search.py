import math
from operator import mul

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from growthledger.llm.queries import top_inner_products
from growthledger.llm.search import SortedLists, quantize, top_k_by_inner_product
from growthledger.operators.small import create_small_df
from growthledger.statements import statement_for
from tests.llm.support import run_corpus_sql, with_clashing_columns
from tests.support import assert_same_table, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_VECTORS = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=40
)


def brute_force_knn(queries, candidates, k):
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


@given(SMALL_VECTORS, st.integers(1, 5))
def test_early_termination_matches_brute_force_including_ties(vectors, k):
    rows = list(enumerate(vectors))
    matrix = np.array(vectors, float)
    actual = SortedLists(np.arange(len(rows)), matrix).search(
        matrix[:2], np.arange(len(rows))[:2], k
    )
    assert sorted(actual) == sorted(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(rows[:2], rows, k)
    )


def test_sparse_query_prunes_most_candidates():
    index = SortedLists(
        np.arange(10_000), np.random.default_rng(1).normal(0, 100, (10_000, 8)).round()
    )
    assert (
        len(list(index.search(np.array([[9.0, -2, 0, 0, 0, 0, 0, 0]]), None, 5))) == 5
    )
    assert index.scores_computed < 300


def test_sharded_search_matches_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-9, 9, (300, 4)).tolist()))
    rows += [(vec_id, [8, 8, 8, 8]) for vec_id in range(300, 450)]
    vectors_df = create_small_df(spark, rows, VECTOR_SCHEMA)
    result_df = top_k_by_inner_product(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, values_per_task=200
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows[::3], rows, 5)


def test_duplicate_vectors_rank_by_id_for_queries_inside_and_outside_the_group(spark):
    rows = [(vec_id, [5, 5]) for vec_id in range(2_000)] + [
        (2_000, [1, 0]),
        (2_001, [-1, -1]),
    ]
    queries = rows[:7] + rows[-3:]
    result_df = top_k_by_inner_product(
        create_small_df(spark, queries, VECTOR_SCHEMA),
        create_small_df(spark, rows + rows[:3], VECTOR_SCHEMA),
        5,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(queries, rows, 5)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [(1, [2, -1]), (2, [3]), (3, []), (4, [0, 0, 0])]
    valid_rows += [(5, [2**31 - 1, 1]), (6, [2**31 - 1, 2]), (7, [1] * 9_000)]
    invalid_rows = [(None, [9, 9]), (8, None), (9, [1, None]), (10, [2**40])]
    vectors_df = with_clashing_columns(
        create_small_df(
            spark, valid_rows + invalid_rows + valid_rows[:2], VECTOR_SCHEMA
        )
    )
    assert collect_sorted_rows(
        top_k_by_inner_product(vectors_df, vectors_df, 10)
    ) == brute_force_knn(valid_rows, valid_rows, 10)


def test_allows_same_id_matches_when_skip_own_is_false(spark):
    vectors_df = create_small_df(spark, [(1, [2]), (2, [1])], VECTOR_SCHEMA)
    assert collect_sorted_rows(
        top_k_by_inner_product(vectors_df, vectors_df, 1, skip_own=False)
    ) == [(1, 1, 1, 4), (2, 1, 1, 2)]


@pytest.mark.parametrize(("queries", "candidates"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_eligible_pairs(spark, queries, candidates):
    input_dfs = [
        create_small_df(spark, [(1, [1])] * row_count, VECTOR_SCHEMA)
        for row_count in (queries, candidates)
    ]
    assert top_k_by_inner_product(*input_dfs, 5).count() == 0


def test_quantize_rounds_down_and_maps_invalid_values_to_null(spark):
    vector_df = create_small_df(
        spark,
        [([0.5, -0.001, None, math.nan, -math.inf, 3e38],)],
        "vector array<float>",
    )
    assert vector_df.select(quantize(col("vector"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_top_inner_products_matches_reference_sql(spark, large_dir):
    expected = run_corpus_sql(large_dir, statement_for(top_inner_products))
    assert_same_table(top_inner_products(spark, large_dir), expected)
