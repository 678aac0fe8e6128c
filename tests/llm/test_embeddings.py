import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourmart.llm import binary_codes, queries
from hourmart.llm.embedding_duplicates import (
    CosineSimilarityConfig,
    group_similar_embeddings,
)
from hourmart.llm.neighbours import TreeSearchConfig, find_nearest_neighbours
from hourmart.llm.tasks import matrix_to_list_array
from hourmart.llm.vantage_tree import VantagePointTree
from hourmart.llm.vectors import Vectors
from tests.helpers import assert_same_rows
from tests.llm.corpus import cosine_matrix, read_sample_rows, smallest_in_reach

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"

EDGE_CASE_ROWS = [
    (1, [1.0, 0.0], 0),
    (1, [1.0, 0.0], 0),
    (2, [1e300, 1e298], 0),
    (3, [1e-300, 0.0], 0),
    (4, [1.0, 0.0], 1),
    (5, [1.0, 0.0], None),
    (6, [1.0, 0.0], None),
    (7, None, 0),
    (8, [0.0, 0.0], 0),
    (9, [1.0, None], 0),
    (10, [1.0, math.nan], 0),
    (11, [math.inf, 0.0], 0),
    (12, [], 0),
    (13, [1.0, 0.0, 0.0], 0),
    (None, [1.0, 0.0], 0),
]


@pytest.fixture
def odd_embeddings(spark):
    conflicting_columns = {
        name: F.lit("clash") for name in ("row", "dims", "score", "shard")
    }
    return spark.createDataFrame(EDGE_CASE_ROWS, EMBEDDING_SCHEMA).withColumns(
        conflicting_columns
    )


def make_clustered_vectors(count: int, dims: int, noise: float) -> np.ndarray:
    """Generate vectors around random centroids. The last quarter duplicates the first vector."""
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((count // 8, dims))
    vectors = rng.choice(centroids, count) + noise * rng.standard_normal((count, dims))
    vectors[-count // 4 :] = vectors[0]
    return vectors


def brute_force_top_k(
    ids: list[int], vectors, query_ids: list[int], k: int
) -> list[tuple]:
    cosines = dict(zip(ids, cosine_matrix(vectors).tolist()))
    expected = []
    for query_id in query_ids:
        scored = zip(ids, cosines[query_id])
        ranked = sorted(
            (-score, vec_id) for vec_id, score in scored if vec_id != query_id
        )
        expected += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return expected


@pytest.mark.parametrize(
    "block_vectors", [2048, 40, 2], ids=["one tile", "tiles", "cells"]
)
def test_similarity_groups_match_brute_force(spark, block_vectors):
    vectors = make_clustered_vectors(400, 32, 0.28)
    labels = (np.arange(400) % 5 == 0).astype(int)
    adjacency = (cosine_matrix(vectors) >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = smallest_in_reach(range(400), np.argwhere(adjacency).tolist())
    rows = list(zip(range(400), vectors.tolist(), labels.tolist()))
    config = CosineSimilarityConfig(block_vectors=block_vectors)
    assert_same_rows(
        group_similar_embeddings(spark.createDataFrame(rows, EMBEDDING_SCHEMA), config),
        [
            (vec_id, adjacency[vec_id].sum(), component_ids[vec_id])
            for vec_id in range(400)
        ],
    )


def test_invalid_vectors_form_singleton_groups(odd_embeddings):
    singletons = [(vec_id, 0, vec_id) for vec_id in range(4, 14)]
    duplicates = [(1, 2, 1), (2, 2, 1), (3, 2, 1)]
    assert_same_rows(group_similar_embeddings(odd_embeddings), duplicates + singletons)


def test_estimates_are_unbiased_and_bounds_prune_most_pairs():
    unit_vectors = Vectors(
        matrix_to_list_array(np.random.default_rng(1).standard_normal((500, 64)))
    ).units
    pair = np.pad([[1, 0], [0.93, math.sqrt(1 - 0.93**2)]], [(0, 0), (0, 62)])
    estimates = []
    for seed in range(300):
        rotated = binary_codes.rotate(pair, seed)
        codes, factors = binary_codes.encode(rotated)
        estimates.append(binary_codes.estimate_cosines(codes, factors, rotated)[0, 1])
        assert (
            estimates[-1]
            >= binary_codes.compute_estimate_lower_bounds(factors, 64, 0.93, 1e-7)[0]
        )
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.01)

    rotated = binary_codes.rotate(unit_vectors, 0)
    codes, factors = binary_codes.encode(rotated)
    lower_bounds = binary_codes.compute_estimate_lower_bounds(factors, 64, 0.93, 1e-7)
    candidate_mask = (
        binary_codes.estimate_cosines(codes, factors, rotated) >= lower_bounds[:, None]
    )
    assert np.triu(candidate_mask, 1).mean() < 0.001


def test_sample_recall(spark, sample_source):
    ids, vectors = zip(
        *read_sample_rows(sample_source, "embeddings", "vec_id", "embedding")
    )
    expected = brute_force_top_k(
        ids, vectors, [vec_id for vec_id in ids if vec_id % 50 == 0], 5
    )
    neighbours = queries.embedding_neighbours(spark, sample_source).collect()
    hits = {(row.query_id, row.vec_id) for row in neighbours} & {
        (row[0], row[2]) for row in expected
    }
    assert len(neighbours) == len(expected) and len(hits) >= 0.95 * len(expected)


def test_search_without_relaxation_is_exact_across_shards_and_ties(spark):
    vectors = make_clustered_vectors(600, 4, 0.1)
    embeddings = spark.createDataFrame(
        enumerate(vectors.tolist()), ["vec_id", "embedding"]
    )
    config = TreeSearchConfig(
        relaxation=1, shard_vectors=200, block_queries=30, leaf_size=3
    )
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 7 = 0"), 5, config
    )
    assert_same_rows(
        neighbours, brute_force_top_k(range(600), vectors, range(0, 600, 7), 5)
    )


def test_relaxation_trades_recall_for_fewer_comparisons():
    rng = np.random.default_rng(2)
    index_vectors, query_vectors = (
        Vectors(matrix_to_list_array(rng.standard_normal((n, 8)))) for n in (4000, 100)
    )
    tree = VantagePointTree(np.arange(4000), index_vectors, 16)
    exact, relaxed, very_relaxed = (
        tree.search(query_vectors, 5, factor) for factor in (1, 2, 20)
    )
    assert (
        4000 * 100 > exact.comparisons > relaxed.comparisons > very_relaxed.comparisons
    )
    assert (
        exact.ids == np.argsort(-query_vectors.units @ index_vectors.units.T)[:, :5]
    ).all()
    assert (relaxed.scores >= exact.scores[:, -1:]).mean() >= 0.9
    assert (very_relaxed.scores >= exact.scores[:, -1:]).mean() < 0.9


def test_search_excludes_invalid_vectors(odd_embeddings):
    neighbours = find_nearest_neighbours(odd_embeddings, odd_embeddings, 10).collect()
    assert {row.query_id for row in neighbours} == {1, 2, 3, 4, 5, 6}
    ranking = sorted((row.rank, row.vec_id) for row in neighbours if row.query_id == 4)
    assert ranking == [(1, 1), (2, 3), (3, 5), (4, 6), (5, 2)]
