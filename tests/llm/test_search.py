"""Tests for exact top-k inner product search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowloom.llm import queries
from flowloom.llm.cover_tree import COVER_BASE, CoverTree, DualTreeSearch
from flowloom.llm.definitions import get_reference_sql
from flowloom.llm.search import VectorIndex, top_inner_products
from flowloom.runtime.staging import local_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_table, run_sql, sample_dir

VECTOR_SCHEMA = "vec_id long, vector array<double>"


def make_clustered_vectors(n_points):
    rng = np.random.default_rng(0)
    return np.rint(
        rng.normal(0, 100, (20, 8))[rng.integers(20, size=n_points)]
        + rng.normal(0, 3, (n_points, 8))
    )


def brute_force_neighbors(points, query_ids, k):
    ranked = (
        (query_id, np.lexsort((np.arange(len(points)), -points @ points[query_id])))
        for query_id in query_ids
    )
    return [order[order != query_id][:k].tolist() for query_id, order in ranked]


def test_cover_tree_satisfies_nesting_covering_and_separation():
    points = make_clustered_vectors(600)
    tree = CoverTree(points, leaf_points=5)
    for node in np.arange(len(tree.size)).reshape(-1, 1):
        assert (
            np.linalg.norm(points[tree.rows(node)] - tree.centre[node], axis=1).max()
            <= tree.radius[node]
        )
        if len(children := tree.children(node)):
            centres = tree.centre[children]
            cover_radius = tree.radius[node] / COVER_BASE
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (centres[0] == tree.centre[node]).all() and sorted(
                tree.rows(children)
            ) == sorted(tree.rows(node))
            assert (
                tree.radius[children].max() - 0.01
                <= cover_radius
                < distances.min() + 0.01
            )


def test_most_pairs_are_pruned_on_clustered_data():
    points = make_clustered_vectors(6000)
    ids = np.arange(6000)
    search = DualTreeSearch(ids[::2], points[::2], ids, points, k=10, leaf_points=32)
    assert search.ids.tolist() == brute_force_neighbors(points, ids[::2], 10)
    assert search.n_scored < 0.25 * 3000 * 6000


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=60
    ),
    st.integers(1, 6),
)
def test_pruning_preserves_ties(rows, k):
    points = np.array(rows, float)
    ids = np.arange(len(rows))
    search = DualTreeSearch(ids, points, ids, points, k, leaf_points=1)
    neighbors = [
        top_ids[scores > -np.inf].tolist()
        for top_ids, scores in zip(search.ids, search.scores)
    ]
    assert neighbors == brute_force_neighbors(points, ids, k)


def test_multi_block_search_with_duplicate_vectors_matches_brute_force(spark):
    points = make_clustered_vectors(600)
    points[::3] = points[0]
    vectors = local_table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    rows = sorted(
        top_inner_products(
            vectors.where("vec_id % 4 = 0"), vectors, k=7, block_rows=100
        ).collect()
    )
    assert [row.vec_id for row in rows] == sum(
        brute_force_neighbors(points, range(0, 600, 4), 7), []
    )
    assert all(row.score == points[row.query_id] @ points[row.vec_id] for row in rows)


def test_queries_are_routed_only_to_candidate_cells(spark):
    points = make_clustered_vectors(2000)
    vectors = local_table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = VectorIndex.build(vectors, block_rows=100)
    query_vectors = vectors.where("vec_id % 10 = 0")
    assert index.visits(query_vectors, k=5).count() < 0.25 * 200 * np.count_nonzero(
        index.cells.sizes
    )
    neighbors = sorted(index.search(query_vectors, k=5).collect())
    assert [row.vec_id for row in neighbors] == sum(
        brute_force_neighbors(points, range(0, 2000, 10), 5), []
    )


@pytest.mark.parametrize(("block_rows", "max_cells"), [(3, 2048), (60, 1), (60, 5)])
def test_result_is_independent_of_index_partitioning(spark, block_rows, max_cells):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 5)) * 10.0 ** rng.integers(-2, 3, (200, 1))
    points[::50] = 0
    vectors = local_table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    neighbors = VectorIndex.build(vectors, block_rows, max_cells).search(
        vectors.where("vec_id % 10 = 0"), k=4
    )
    assert [row.vec_id for row in sorted(neighbors.collect())] == sum(
        brute_force_neighbors(points, range(0, 200, 10), 4), []
    )


def test_duplicate_rows_are_indexed_once_and_repeated_within_top_k(spark):
    vectors = local_table(
        spark, [(0, [1.0]), (1, [3.0])] + [(2, [2.0])] * 5000, VECTOR_SCHEMA
    )
    index = VectorIndex.build(vectors, block_rows=10)
    assert index.cells.sizes.sum() == 3
    assert [
        row.vec_id
        for row in sorted(index.search(vectors.where("vec_id = 0"), k=4).collect())
    ] == [1, 2, 2, 2]


def test_handles_edge_case_inputs(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, [1, 1]),
        (3, []),
        (4, [-1, 0, 9]),
    ]
    invalid_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
        (7, [math.nan, 9]),
        (8, [math.inf, 9]),
    ]
    vectors = with_conflicting_columns(
        local_table(spark, valid_rows + invalid_rows, VECTOR_SCHEMA),
        "score",
        "rank",
        "query_block",
    )
    neighbors = top_inner_products(vectors.where("vec_id IN (0, 6, 7)"), vectors, k=20)
    assert sorted(neighbors.collect()) == [
        (0, 1, 1, 3),
        (0, 2, 1, 3),
        (0, 3, 2, 3),
        (0, 4, 3, 0),
        (0, 5, 4, -1),
    ]
    assert (
        top_inner_products(vectors, vectors.limit(0), 3).count()
        == top_inner_products(vectors.limit(0), vectors, 3).count()
        == 0
    )


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_table(
        queries.nearest_embeddings(spark, data_dir),
        run_sql(get_reference_sql("nearest_embeddings"), data_dir),
    )
