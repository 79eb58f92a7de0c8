"""Tests for pivot-based top-k search against a brute-force reference."""

import numpy as np
import pytest

from offerloom.llm import pivot_search
from offerloom.llm.pivot_search import quantize, top_k_by_inner_product
from tests.builders import INFINITY, NAN, make_df
from tests.compare import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    queries: list[tuple], corpus: list[tuple], k: int, exclude_self: bool = True
) -> list:
    results = []
    for query_id, query in queries:
        candidates = (
            row for row in corpus if not (exclude_self and row[0] == query_id)
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def clustered(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (20, 16))
    return centroids[rng.integers(20, size=n_rows)] + rng.integers(-3, 4, (n_rows, 16))


@pytest.mark.parametrize(
    "vectors",
    [
        clustered(1200),
        clustered(1200) * 10**6,
        np.random.default_rng(2).integers(-2, 3, (1200, 3)),
        np.ones((1200, 4), int),
    ],
    ids=["clustered", "huge", "many ties", "one vector"],
)
def test_results_are_exact_across_blocks(spark, vectors):
    corpus = list(enumerate(vectors.tolist()))
    queries = corpus[::2]
    input_dfs = (make_df(spark, rows, SCHEMA) for rows in (queries, corpus))
    result = top_k_by_inner_product(*input_dfs, k=3, block_rows=500).filter(
        "query_id % 14 = 0"
    )
    assert_same_rows(result, brute_force_knn(queries[::7], corpus, k=3))


def test_upper_bounds_hold_and_prune_most_clustered_candidates():
    corpus = clustered(5000)
    pivot_distances = pivot_search.compute_pivot_distances(
        corpus, pivot_search.choose_pivots(corpus[:500], 32)
    )
    bounds = pivot_search.compute_score_bounds(pivot_distances[:20], pivot_distances)
    exact_scores = corpus[:20] @ corpus.T
    scores, fifth_best = pivot_search.score_in_bound_order(
        corpus[:20], corpus, bounds, k=5
    )
    assert (bounds >= exact_scores).all() and (
        fifth_best == np.sort(exact_scores)[:, -5]
    ).all()
    assert (scores == exact_scores).mean() < 0.15


@pytest.mark.parametrize("exclude_own", [True, False])
def test_handles_edge_case_vectors(spark, exclude_own):
    valid_rows = [(1, [0.5, -0.001]), (2, [1.0]), (3, []), (4, [-1.0, 2.0, 3.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [NAN]),
        (8, [INFINITY]),
        (9, [1e30]),
        (10, [1e9]),
    ]
    df = make_df(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[0], (2, [9.0]), (None, [1.0])],
        "vec_id long, x array<float>",
    )
    vectors = with_conflicting_columns(df.withColumn("vector", quantize("x")))
    quantized = [(1, [128, -1]), (2, [256]), (3, []), (4, [-256, 512, 768])]
    result = top_k_by_inner_product(
        vectors, vectors, exclude_own_id=exclude_own, block_rows=1
    )
    assert_same_rows(result, brute_force_knn(quantized, quantized, 5, exclude_own))


def test_empty_queries_or_corpus_give_empty_result(spark):
    non_empty_df = make_df(spark, [(1, [1]), (2, [2])], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    assert top_k_by_inner_product(non_empty_df, empty_df).isEmpty()
    assert top_k_by_inner_product(empty_df, non_empty_df).isEmpty()
