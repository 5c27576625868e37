"""Test top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import with_extra_columns
from wattledger.llm.ball_tree import BallTree
from wattledger.llm.top_k import top_inner_products

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def make_vectors_df(spark, rows):
    return with_extra_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        "score",
        "shard",
        "rank",
    )


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, float(-score))
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize("k", [5, 1000])
def test_top_k_matches_brute_force_with_multiple_shards_and_ties(k, spark):
    points = np.random.default_rng(1).integers(-3, 4, (200, 4)).astype(float).tolist()
    vectors = [
        *enumerate([*points, *[[3.0] * 4] * 100, [], [2.0], [0.0] * 4]),
        (7, points[7]),
    ]
    queries = [*vectors[:300:13], *vectors[300:303], (-1, [1.0, 0.0, 0.0, 0.0, 5.0])]
    result_df = top_inner_products(
        make_vectors_df(spark, [*queries, queries[0], *INVALID_VECTORS]),
        make_vectors_df(spark, vectors + INVALID_VECTORS),
        k,
        shard_components=120,
        block_queries=10,
        leaf_size=8,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, vectors, k))


def test_empty_queries_or_vectors_return_no_matches(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )


def test_ball_tree_prunes_by_bounds_and_shared_score_threshold():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(32, 16))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = np.repeat(centres, 128, axis=0) + rng.normal(scale=0.01, size=(4096, 16))
    ids = np.arange(4096)
    sentinel_ids = np.full(32, -1)

    tree = BallTree(ids, vectors, leaf_size=32)
    top_k = tree.search(sentinel_ids, centres, np.full(32, -np.inf), k=5)
    assert (top_k.ids == np.argsort(-centres @ vectors.T, axis=1)[:, :5]).all()
    assert tree.scored_pairs < 0.3 * 32 * 4096

    thresholded_tree = BallTree(ids, vectors, leaf_size=32)
    assert np.isinf(
        thresholded_tree.search(sentinel_ids, centres, np.full(32, 1.5), k=5).scores
    ).all()
    assert thresholded_tree.scored_pairs < tree.scored_pairs / 2
