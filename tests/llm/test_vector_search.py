import math
from itertools import starmap
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm.kernels import branch_and_bound
from landloom.llm.vector_search import quantize_vector, top_k_by_inner_product
from landloom.sources.namespace import create_literal_df
from tests.llm.corpus import with_clashing_columns
from tests.support import INF, NAN, evaluate_column_function, collect_sorted_tuples


def top_k_brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(starmap(mul, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def make_vector_table(rows):
    ids, vectors = zip(*rows)
    return pa.table({"id": ids, "hash": ids, "vector": vectors})


@pytest.mark.parametrize("scale", [2, 300, 10**8])
def test_pruning_preserves_top_k_with_ties_and_scores_beyond_double_precision(scale):
    rng = np.random.default_rng(scale)
    rows = list(
        zip(
            rng.permutation(3000).tolist(),
            rng.integers(-scale, scale, (3000, 10)).tolist(),
        )
    )
    actual = branch_and_bound.find_top_k(
        make_vector_table(rows[:70]), make_vector_table(rows), 5, exclude_self=True
    ).to_pydict()
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in top_k_brute_force(rows[:70], rows, 5)
    ]
    assert sorted(zip(actual["query_id"], actual["id"], actual["score"])) == sorted(
        expected
    )


def test_prunes_pairs_below_score_threshold():
    vectors = np.random.default_rng(0).normal(size=(500, 32))
    queries, candidates = branch_and_bound._build_vertical_layouts(
        *(
            make_vector_table(enumerate(matrix.tolist()))
            for matrix in (vectors[:4], vectors)
        )
    )
    query_indices, candidate_indices, _ = branch_and_bound.prune_and_score(
        queries, candidates, (vectors[:4] ** 2).sum(axis=1)
    )
    assert query_indices.tolist() == candidate_indices.tolist() == [0, 1, 2, 3]


def test_blockwise_search_matches_brute_force_on_edge_cases(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(1).integers(-9, 9, (200, 6)).tolist())
    )
    valid_rows += [(300 + n, [8] * 6) for n in range(40)] + [(400, [9] * 6)] * 3
    valid_rows += [(401, []), (402, [-9, 4]), (403, [0] * 6)]
    invalid_rows = [(None, [9] * 6), (500, None), (501, [9, None, 9])]
    vectors_df = create_literal_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<long>"
    )
    vectors_df = with_clashing_columns(vectors_df, "id", "score")
    queries = {
        vec_id: vector
        for vec_id, vector in valid_rows
        if vec_id % 10 == 0 or vec_id > 400
    }
    result_df = top_k_by_inner_product(
        vectors_df.filter("(vec_id % 10 = 0 OR vec_id > 400) IS NOT FALSE"),
        vectors_df,
        5,
        block_values=90,
    )
    assert collect_sorted_tuples(result_df) == top_k_brute_force(
        queries.items(), valid_rows, 5
    )


def test_handles_floats_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = [(1, [1.0, 0.5]), (2, [0.5, 0.25]), (3, [NAN, 1.0]), (4, [-INF, 1.0])]
    vectors_df = create_literal_df(
        spark, vectors, "vec_id long, embedding array<double>"
    )
    result_df = top_k_by_inner_product(
        vectors_df.filter("vec_id != 2"), vectors_df, 5, exclude_self=False
    )
    assert collect_sorted_tuples(result_df) == [(1, 1, 1, 1.25), (1, 2, 2, 0.625)]
    assert (
        collect_sorted_tuples(
            top_k_by_inner_product(vectors_df.limit(0), vectors_df, 5)
        )
        == []
    )
    assert (
        collect_sorted_tuples(
            top_k_by_inner_product(vectors_df, vectors_df.limit(0), 5)
        )
        == []
    )


def test_quantize_vector_rounds_down_and_nulls_unrepresentable_values(spark):
    vectors = [[0.5, -0.001, math.pi], [NAN, INF, 1e30, None], None]
    actual = evaluate_column_function(
        spark, lambda vector: quantize_vector(vector, 256), "array<double>", vectors
    )
    assert actual == [[128, -1, 804], [None] * 4, None]
