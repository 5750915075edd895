"""Tests for approximate nearest neighbour search, checked against brute force on random vectors."""

from functools import reduce
from math import inf, nan
from operator import add, mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from placewright.llm.cross_polytope import HashTable, hadamard_transform
from placewright.llm.neighbours import SearchConfig, find_nearest_neighbours


def search(spark, rows, query_stride, **options):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["vector", "bucket", "score", "rank", "is_query"], F.lit("extra"))
    )
    return sorted(
        map(
            tuple,
            find_nearest_neighbours(
                vectors_df, F.col("vec_id") % query_stride == 0, SearchConfig(**options)
            ).collect(),
        )
    )


def inner_product(a, b):
    return reduce(add, map(mul, a, b))


def brute_force_neighbours(vectors, query_stride, k):
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            vec_id: inner_product(vectors[query_id], vectors[vec_id])
            for vec_id in vectors
            if vec_id != query_id
        }
        for rank, neighbour_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, neighbour_id, scores[neighbour_id]


def test_fast_transform_matches_hadamard_matrix():
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 3) / np.sqrt(8)
    )


def test_probe_sequence_starts_at_own_bucket_and_covers_all_buckets():
    table = HashTable(dimension=6, bits=10, number=0)
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    all_probes = table.probes(vectors, 1 << 10)
    assert (all_probes[:, 0] == table.buckets(vectors * 1e200)).all()
    assert (np.sort(all_probes) == np.arange(1 << 10)).all()
    assert (table.probes(vectors, 20) == all_probes[:, :20]).all()


def test_recall_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2400, 24)) * rng.uniform(0.5, 2, (2400, 1))
    points[::3] = (
        points[0] + rng.normal(0, 0.01, (800, 24)) * (np.arange(800) % 2)[:, None]
    )
    vectors = dict(enumerate(points.tolist()))
    actual = search(
        spark,
        vectors.items(),
        20,
        neighbours=10,
        sampled_queries=60,
        bucket_rows=16,
        block_rows=30,
    )
    expected = list(brute_force_neighbours(vectors, 20, 10))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        score == inner_product(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, score in actual
    )


def test_finds_neighbours_of_outlier_queries_when_sampled_queries_are_clustered(
    spark, configure
):
    configure({"spark.placewright.smallBytes": 0})
    rng = np.random.default_rng(2)
    points = 1 + rng.normal(0, 0.2, (300, 4))
    points[[10, 20]] = [[-1, -2, -1, -3], [1, -1, 2, -2]]
    vectors = dict(enumerate(points.tolist()))
    actual = search(spark, vectors.items(), 10, neighbours=5, sampled_queries=3)
    expected = [*brute_force_neighbours(vectors, 10, 5)]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row for row in actual if row[0] in (10, 20)] == [
        row for row in expected if row[0] in (10, 20)
    ]


def test_small_input_returns_all_candidates_breaks_ties_by_id_and_skips_invalid_rows(
    spark,
):
    vectors = {
        0: [1.0, 2.0, 0.0],
        1: [-1.0, -2.0, 0.0],
        2: [1.0],
        3: [1.0, 2.0, 0.0],
        5: [1.0, 2.0, 0.0],
    }
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [9.0]),
        (0, vectors[0]),
        (2, [7.0]),
    ]
    assert search(spark, rows, 2, recall=0.1) == list(
        brute_force_neighbours(vectors, 2, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert search(spark, rows, 1) == []
