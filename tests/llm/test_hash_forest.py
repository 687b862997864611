"""Test the LSH forest against exact nearest neighbour search."""

import math

import numpy as np
import pytest

from hireledger.llm.hash_forest import LSHForest, ForestSearch, nearest_neighbours
from tests.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors(kind, num_vectors, dim=24):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((num_vectors, dim))
    if kind == "clustered":
        return (
            rng.standard_normal((100, dim))[np.arange(num_vectors) % 100] + 0.1 * noise
        )
    return noise * rng.lognormal(size=(num_vectors, 1)) if kind == "uneven" else noise


@pytest.mark.parametrize(
    ("kind", "shard_rows"), [("plain", 5000), ("clustered", 700), ("uneven", 200)]
)
def test_recall_and_exact_scores(spark, kind, shard_rows):
    matrix = make_vectors(kind, 2000)
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    neighbours = sorted(
        nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, shard_rows=shard_rows
        ).collect()
    )
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -math.inf)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 2000, 20) for rank in range(1, 11)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row.query_id, -row.score))
    assert [row.score for row in neighbours] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in neighbours], 1e-12
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-scores[row.query_id])[:10] for row in neighbours]
        )
        >= 0.9
    )


def test_query_with_close_neighbours_scores_few_candidates():
    matrix = make_vectors("clustered", 5000)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = LSHForest(np.arange(5000), matrix, trees=32, seed=0)
    search = ForestSearch(forest, np.arange(1), matrix[:1], np.array([-math.inf]), k=10)
    assert (
        search.run(recall=0.95)["id"].to_pylist()
        == np.argsort(-matrix @ matrix[0])[1:11].tolist()
    )
    assert search.scored.sum() < 250


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (5, [0.5]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS id", "2 AS score", "3 AS shard")
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), vectors_df, 20
    )
    assert_same_rows(
        result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 5, 0.5), (0, 4, 4, -1.0)]
    )


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = spark.range(600).selectExpr(
        "id AS vec_id", "array(0.3D, 0.7D, 0.1D) AS embedding"
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, 3, shard_rows=100
    )
    assert_same_rows(result_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df, 5).collect() == []
