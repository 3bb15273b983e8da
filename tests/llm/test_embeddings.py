"""Test the pivot index against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import queries
from logloom.llm.embeddings import PivotIndex, find_near_duplicate_vectors
from tests.llm.corpus import (
    create_test_df,
    sort_rows,
    get_sample_dir,
    read_sample_rows,
    find_connected_components,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, n, component_ids[i], i == component_ids[i])
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def generate_near_duplicate_vectors(n_pairs, cluster_size):
    """Generate pairs with cosine similarity near the threshold, plus a cluster of near and exact duplicates."""
    rng = np.random.default_rng(0)
    bases = rng.normal(size=(n_pairs, 64))
    cluster = bases[0] + 0.13 * rng.normal(size=(cluster_size, 64))
    vectors = np.vstack(
        [
            bases,
            bases + 0.19 * rng.normal(size=bases.shape),
            cluster,
            np.tile(cluster[0], (20, 1)),
        ]
    )
    labels = [*(n % 2 for n in range(n_pairs))] * 2 + [0] * (cluster_size + 20)
    return list(zip(range(len(vectors)), vectors.tolist(), labels))


@pytest.mark.parametrize(
    "index", [PivotIndex(), PivotIndex(min_pivots=1000, lists=6, pivots_per_list=2)]
)
def test_recall_near_threshold_for_pairs_and_dense_cluster(spark, index):
    rows = generate_near_duplicate_vectors(1000, 1000)
    actual = np.array(
        sorted(
            find_near_duplicate_vectors(
                create_test_df(spark, rows, VECTORS_SCHEMA), index=index
            ).collect()
        )
    )[:, 1]
    expected = np.array(brute_force_duplicates(rows))[:, 1]
    assert (actual <= expected).all()
    assert actual[1:1000].sum() >= 0.98 * expected[1:1000].sum() > 500
    assert actual[2000:].sum() >= 0.98 * expected[2000:].sum()


def generate_clustered_pairs(n_pairs, dimensions=384):
    """Generate vectors with cosine similarity 0.981 within each pair and about 0.9 across pairs."""
    planes = np.linalg.qr(
        np.random.default_rng(2).normal(size=(n_pairs, dimensions - 1, 2))
    ).Q
    residuals = np.vstack([planes[..., 0], planes @ [0.81, math.sqrt(1 - 0.81**2)]])
    vectors = np.column_stack(
        [np.full(len(residuals), math.sqrt(0.9)), math.sqrt(0.1) * residuals]
    )
    return [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]


def test_recall_with_thousands_of_pivots_in_a_narrow_cone(spark):
    vectors_df = create_test_df(spark, generate_clustered_pairs(3000), VECTORS_SCHEMA)
    actual = find_near_duplicate_vectors(
        vectors_df, index=PivotIndex(min_pivots=3000)
    ).collect()
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 3000
        for row in actual
        if row.n_links
    )
    assert np.mean([row.n_links for row in actual]) >= 0.99


@pytest.mark.parametrize("tile_rows, pivots_per_list", [(30, 1), (4096, 2)])
def test_counts_each_pair_once_across_lists_and_tiles(
    spark, tile_rows, pivots_per_list
):
    rows = generate_near_duplicate_vectors(30, 50)
    exhaustive_index = PivotIndex(
        min_pivots=3, max_pivots=3, pivots_per_list=pivots_per_list, tile_rows=tile_rows
    )
    actual = find_near_duplicate_vectors(
        create_test_df(spark, rows, VECTORS_SCHEMA), index=exhaustive_index
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_duplicates(rows))


@pytest.mark.parametrize("dimensions, tile_rows", [(2, 4096), (64, 100)])
def test_counts_are_exact_for_clusters_with_dense_core_and_sparse_border(
    spark, dimensions, tile_rows
):
    rng = np.random.default_rng(1)
    noise = rng.uniform(0, 0.25, (600, 1)) * rng.normal(size=(600, dimensions))
    vectors = (
        np.repeat(rng.normal(size=(2, dimensions)), 300, axis=0) + noise
    ).tolist()
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors + vectors[:40])]
    exhaustive_index = PivotIndex(described=32, lists=32, tile_rows=tile_rows)
    actual = find_near_duplicate_vectors(
        create_test_df(spark, rows, VECTORS_SCHEMA), index=exhaustive_index
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_duplicates(rows))


def test_handles_cluster_too_large_for_pairwise_comparison(spark):
    size = 200_000
    embedding = F.array(*(1 + 0.01 * F.rand(seed) for seed in range(0, 400, 100)))
    cluster_df = spark.range(size).select(
        F.col("id").alias("vec_id"),
        embedding.alias("embedding"),
        F.lit(1).alias("label"),
    )
    assert find_near_duplicate_vectors(cluster_df).groupBy(
        "n_links", "component_id"
    ).count().collect() == [(size - 1, 0, size)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(None, [1.0, 2.0], 1), (24, [-1.0, -2.0], 1), (25, [1.0] * 5000, 1)]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e200, 2e200], 1),
        (32, [1e-200, 2e-200], 1),
    ]
    expected = [(i, 0, i, True) for i, _, _ in singletons] + [
        (i, 3, 30, i == 30) for i, _, _ in duplicates
    ]
    actual = find_near_duplicate_vectors(
        create_test_df(spark, singletons + duplicates, VECTORS_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_test_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


def test_query_on_sample_data(spark):
    expected = brute_force_duplicates(
        read_sample_rows("embeddings", "vec_id", "embedding", "label")
    )
    assert sort_rows(
        queries.embedding_groups(spark, get_sample_dir()).collect()
    ) == sort_rows(expected)
