"""Test that the threshold algorithm returns the exact top k and stops early when the bound allows."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelflake.llm.threshold_search import quantize, threshold_algorithm, top_k_search
from tests.llm.corpora import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = {i: sum(a * b for a, b in zip(query, v)) for i, v in vectors.items()}
        top_k = sorted((-score, i) for i, score in scores.items() if i != query_id)[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (2, 2), (3, 50), (16, 1), (4, 10**9)]
)
def test_single_shard_matches_brute_force_with_ties_and_large_values(
    dimensions, spread
):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (300, dimensions))
    top_k = threshold_algorithm(vectors[:30], vectors, 4, own=np.arange(30))
    actual = [
        (q, r + 1, top_k.rows[q, r], top_k.scores[q, r])
        for q in range(30)
        for r in range(4)
    ]
    vector_list = vectors.tolist()
    assert actual == brute_force_search(
        dict(enumerate(vector_list[:30])), dict(enumerate(vector_list)), 4
    )


def test_prunes_most_vectors_in_low_dimensions():
    vectors = (np.random.default_rng(0).normal(size=(20_000, 3)) * 1000).astype(
        np.int64
    )
    top_k = threshold_algorithm(vectors[:20], vectors, 5, own=np.arange(20))
    assert top_k.products < 0.25 * 20 * len(vectors)


def test_returns_global_top_k_across_blocks_and_shards(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (200, 4)).tolist())
    )
    vectors |= {200: [], 210: [9], 220: [0, 0, 0, 0, 0, 7]}
    invalid_rows = [
        (None, [9, 9, 9, 9]),
        (230, None),
        (240, [9, None]),
        (250, [2**62, 2**62]),
    ]
    rows = [*vectors.items(), (0, vectors[0]), (210, [1]), *invalid_rows]
    rows = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = top_k_search(
        rows.filter("vec_id % 10 = 0"), rows, block_rows=8, shard_rows=60
    )
    queries = {i: vector for i, vector in vectors.items() if i % 10 == 0}
    assert sorted(result_df.collect()) == brute_force_search(queries, vectors, 5)


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = spark.createDataFrame([(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    result_df = top_k_search(vectors_df, vectors_df, block_rows=1, shard_rows=1)
    assert sorted(result_df.collect()) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert top_k_search(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_k_search(vectors_df.limit(0), vectors_df).isEmpty()


def test_quantize_floors_and_returns_null_for_non_finite_or_overflow(spark):
    values = lit([0.5, -0.001, float("nan"), float("-inf"), 1e30]).cast("array<float>")
    assert spark.range(1).select(quantize(values)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
