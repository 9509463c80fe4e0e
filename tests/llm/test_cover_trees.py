from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from millrace.llm import queries
from millrace.llm.cover_forest import VectorSpace, build_forest, probe_forest
from millrace.llm.cover_tree import CoverTree, traverse_dual_tree
from millrace.llm.embedding_dedup import find_embedding_duplicates, find_embedding_pairs
from millrace.llm.top_k import top_inner_products
from tests.llm.support import (
    connected_component_labels,
    collect_records,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_row_multiset, create_df, run_sql

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None, 0, 0, 0],
    [math.nan] * 5,
    [math.inf, 0, 0, 0, 0],
]


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right, axis=2)


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return random vectors, a tight cluster, duplicates, a zero-padded vector and zero vectors."""
    rng = np.random.default_rng(5)
    cluster = rng.normal(size=5) + 0.05 * rng.normal(size=(60, 5))
    duplicates = np.tile(rng.normal(size=5), (80, 1))
    noise = rng.normal(size=(120, 5))
    return np.vstack([noise, cluster, duplicates, [[2, 1, 0, 0, 0]], np.zeros((3, 5))])


@pytest.fixture(scope="module")
def embeddings(spark, points):
    vectors = [
        *(np.trim_zeros(point, "b").tolist() for point in points),
        *INVALID_EMBEDDINGS,
    ]
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[7])]
    return with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), "vector", "id", "score", "weight"
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants(points):
    tree = CoverTree.build(points, np.arange(len(points)), np.ones(len(points)))
    tree = CoverTree.from_bytes(tree.to_bytes())
    assert (tree.points == points[tree.ids]).all() and len(set(tree.ids)) == len(points)
    for node in np.flatnonzero(tree.radius):
        start = tree.start[node]
        children = tree.below(np.array([node]))
        covered = tree.points[start : start + tree.size[node]]
        assert pairwise_distances(covered[:1], covered).max() == pytest.approx(
            tree.radius[node]
        )
        assert (
            tree.start[children[0]] == start
            and tree.size[children].sum() == tree.size[node]
        )
        cover_radius = 2 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centres = tree.points[tree.start[children]]
        centre_distances = pairwise_distances(centres, centres)[
            np.triu_indices(len(centres), 1)
        ]
        assert tree.radius[children].max() <= cover_radius < centre_distances.min()


def test_dual_tree_traversal_prunes_most_pairs_of_clustered_points():
    rng = np.random.default_rng(6)
    points = np.repeat(rng.normal(size=(200, 16)), 8, axis=0) + 0.01 * rng.normal(
        size=(1600, 16)
    )
    tree = CoverTree.build(points, np.arange(1600), np.ones(1600))

    def candidate_mask(left_nodes, right_nodes):
        left = tree.balls(left_nodes)
        right = tree.balls(right_nodes)
        return (
            pairwise_distances(left.centres, right.centres)
            <= 0.2 + left.radii[:, None] + right.radii
        )

    visit_counts = np.zeros((1600, 1600), int)
    for rows, columns in traverse_dual_tree(tree, tree, candidate_mask):
        visit_counts[np.ix_(tree.ids[rows], tree.ids[columns])] += 1
    cluster_ids = np.arange(1600) // 8
    assert (
        visit_counts[cluster_ids[:, None] == cluster_ids] == 1
    ).all() and visit_counts.mean() < 0.2


def test_query_tree_is_sent_once_per_group_and_probes_each_target_once(spark, points):
    rows = [(n, point.tolist(), 1) for n, point in enumerate(points)]
    vectors_df = create_df(spark, "id long, vector array<double>, weight long", rows)
    trees_df, regions = build_forest(
        vectors_df, VectorSpace.sampled(vectors_df, 25), 25
    )
    num_trees = int(regions.first_tree[-1])

    def record_probe(query_tree, target_trees):
        yield pa.record_batch(
            {"tree_id": [query_tree["tree_id"]], "hosts": [sorted(target_trees)]}
        )

    query_trees_df = trees_df.withColumn("hosts", lit(np.arange(num_trees)))
    schema = "tree_id long, hosts array<long>"
    probes = collect_records(
        probe_forest(
            query_trees_df,
            trees_df,
            regions._replace(trees_per_grove=4),
            record_probe,
            schema,
        )
    )
    tree_groups = [
        list(range(num_trees))[start : start + 4] for start in range(0, num_trees, 4)
    ]
    expected = [
        (tree_id, group) for tree_id in range(num_trees) for group in tree_groups
    ]
    assert sorted((row["tree_id"], row["hosts"]) for row in probes) == expected


def test_duplicates_match_brute_force(embeddings, points):
    unit_vectors = points / np.maximum(np.linalg.norm(points, axis=1), 1e-9)[:, None]
    is_similar = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )
    ids = range(len(points) + len(INVALID_EMBEDDINGS))
    roots = connected_component_labels(ids, zip(*is_similar.nonzero()))
    neighbour_counts = [*is_similar.sum(axis=1), *[0] * len(INVALID_EMBEDDINGS)]
    actual_df = find_embedding_duplicates(embeddings, tree_size=25)
    assert_rows_equal(
        actual_df, *((n, neighbour_counts[n], roots[n], roots[n] == n) for n in ids)
    )

    canonical_ids = np.unique(points, axis=0, return_index=True)[1]
    pairs = [
        (low, high)
        for low in canonical_ids
        for high in canonical_ids
        if low < high and is_similar[low, high]
    ]
    assert_rows_equal(
        find_embedding_pairs(embeddings, tree_size=100).select("low", "high"), *pairs
    )


@pytest.mark.parametrize("k, scale, tree_size", [(7, 4, 25), (300, 1e8, 4096)])
def test_top_k_search_matches_brute_force(embeddings, points, k, scale, tree_size):
    quantized = np.floor(scale * points).astype(np.int64)
    expected = []
    for query_id in range(0, len(points), 3):
        ranked = sorted(
            (-score, n)
            for n, score in enumerate(quantized @ quantized[query_id])
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    queries_df = embeddings.filter("vec_id % 3 = 0")
    assert_rows_equal(
        top_inner_products(queries_df, embeddings, k, scale, tree_size), *expected
    )


def test_empty_input_returns_no_rows(spark, embeddings):
    empty_df = create_df(spark, EMBEDDINGS_SCHEMA, [])
    assert not collect_records(find_embedding_duplicates(empty_df))
    assert not collect_records(top_inner_products(empty_df, empty_df, 3, 64))
    assert not collect_records(top_inner_products(embeddings, empty_df, 3, 64))


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.NEAREST_EMBEDDINGS_SQL)
    assert to_row_multiset(
        queries.nearest_embeddings(spark, sample_dir)
    ) == to_row_multiset(expected)
