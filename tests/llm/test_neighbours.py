"""Tests for cross-polytope hashing and nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import INF, NAN, assert_rows_equal, read_pandas
from trialworks.llm import queries
from trialworks.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from trialworks.llm.neighbours import (
    NeighbourIndex,
    SearchSettings,
    find_nearest_neighbours,
)
from trialworks.llm.tables import EMBEDDINGS
from trialworks.sources.tables import create_local_dataframe


def make_embeddings(spark, rows):
    return create_local_dataframe(spark, rows, EMBEDDINGS.columns)


def brute_force_top_k(matrix, query_ids, k=20):
    matrix = matrix.astype(np.float64)
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        ranked_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        yield from (
            (query_id, rank, i, scores[i])
            for rank, i in enumerate(ranked_ids[:k], start=1)
        )


def recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    assert len(actual) == len(expected_pairs)
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == matrix


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    unit_vectors = np.random.default_rng(0).normal(size=(50, 7))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hasher = CrossPolytopeHash(7, radius=1, n_tables=2, min_buckets=90, seed=0)
    probes = hasher.probes(unit_vectors, 1000)
    assert hasher.n_buckets == 96 and np.array_equal(
        probes[:, :, 0], hasher.buckets(unit_vectors)
    )
    assert all(sorted(row.ravel()) == list(range(2 * 96)) for row in probes)


def test_query_recall_is_at_least_90_percent(spark, tables):
    matrix = np.stack(read_pandas(tables, "embeddings").sort_values("vec_id").embedding)
    neighbours = sorted(queries.nearest_embeddings(spark, tables).collect())
    assert (
        recall(neighbours, brute_force_top_k(matrix, range(0, len(matrix), 20))) >= 0.9
    )
    assert neighbours == sorted(neighbours, key=lambda row: (row.query_id, -row.score))
    exact_scores = [
        matrix[row.query_id].astype(float) @ matrix[row.vec_id] for row in neighbours
    ]
    assert [row.score for row in neighbours] == pytest.approx(exact_scores, rel=1e-12)


def test_search_handles_skewed_buckets_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(600, 12)) * rng.uniform(0.5, 2, (600, 1))).astype(
        np.float32
    )
    matrix[:200] = matrix[0]
    matrix[200:400] = matrix[200] + rng.normal(size=(200, 12)) / 100
    embeddings_df = make_embeddings(spark, enumerate(matrix.tolist()))
    index = NeighbourIndex.of(
        embeddings_df, SearchSettings(tile_size=32, bucket_size=4)
    )
    queries_df = embeddings_df.where("vec_id % 4 = 0")
    expected = list(brute_force_top_k(matrix, range(0, 600, 4)))
    assert_rows_equal(index.search_exactly(queries_df), expected)
    assert recall(index.search(queries_df).collect(), expected) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0]),
        (3, [0.5, 2.0]),
        (3, [0.5, 2.0]),
        (4, [0.5, -1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [NAN, 1.0]),
        (9, [INF]),
        (10, [None, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings(
            spark, [*valid_rows, *invalid_rows, (None, [9.0]), (4, [7.0, 7.0])]
        )
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id NOT IN (2, 3, 4)")
    )
    assert_rows_equal(neighbours_df, [(1, 1, 3, 0.5), (1, 2, 4, 0.5), (1, 3, 2, -1.0)])


def test_empty_input_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        make_embeddings(spark, []), make_embeddings(spark, [(1, [1.0, 2.0])])
    ).isEmpty()
