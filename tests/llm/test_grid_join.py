"""Tests for the epsilon grid order join against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import brute_force_components
from wardlake.llm import grid_join
from wardlake.llm.grid_join import cluster_embeddings
from wardlake.sources.local import create_local_df

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def table(spark, rows):
    return create_local_df(spark, [(*row, "extra") for row in rows], SCHEMA)


@pytest.mark.parametrize("dimensions, block_size", [(3, 8), (24, 1024)])
def test_neighbor_counts_and_clusters_match_brute_force(spark, dimensions, block_size):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))
    assignments = np.minimum(rng.integers(0, 120, 700), 39)
    # Skew the data: most vectors share one centroid, and nearly all of those are very close to it.
    noise_std = np.where((assignments == 39) & (rng.random(700) < 0.85), 0.005, 0.15)
    vectors = centroids[assignments] + rng.normal(
        0, noise_std[:, None], (700, dimensions)
    )
    vectors[:60], labels = vectors[0], rng.integers(0, 8, 700) // 7
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = brute_force_components(range(700), lambda i, j: adjacency[i, j])

    rows = zip(range(700), vectors.tolist(), labels.tolist())
    actual = sorted(
        cluster_embeddings(table(spark, rows), block_size=block_size).collect()
    )
    assert actual == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(700)
    ]


def run_block_join(spark, step, radius):
    """Self-join 300 blocks spaced along one axis and return the candidate pairs and fully connected pairs."""
    bounds = [
        (n, 0, [n * step, 0.0], [n * step + 0.05, 0.1], [n * step, 0.0], radius, 1, n)
        for n in range(300)
    ]
    blocks_df = create_local_df(
        spark, bounds, f"block long, group long, {grid_join._BOUNDS_SCHEMA}"
    )
    return [
        pairs_df.collect()
        for pairs_df in grid_join._self_join_levels(
            grid_join._build_interval_levels(blocks_df), 0.2
        )
    ]


def test_prunes_distant_block_pairs(spark):
    candidate_pairs, connected_pairs = run_block_join(spark, step=0.15, radius=0.5)
    assert (
        sorted(candidate_pairs)
        == [(i, j) for i in range(300) for j in (i, i + 1) if j < 300]
        and not connected_pairs
    )


def test_counts_dense_cluster_without_pairwise_block_comparison(spark):
    candidate_pairs, [connected_pair] = run_block_join(spark, step=0.00001, radius=0.05)
    assert (
        not candidate_pairs
        and connected_pair.left.rows == connected_pair.right.rows == 300
    )


def test_invalid_or_incomparable_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    isolated_rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    isolated_rows.append((22, [1.0, 0.0, 0.0], 1))
    clustered_rows = [
        (31, [1e300, 0.0], 1),
        (31, [1e300, -0.0], 1),
        (None, [1e-300, 0.0], 1),
        (32, [1.0, 0.1], 1),
    ]
    expected = [(n, 0, n, True) for n, _, _ in isolated_rows] + [
        (n, 3, 31, n == 31) for n, _, _ in clustered_rows
    ]
    assert Counter(
        map(
            tuple,
            cluster_embeddings(table(spark, isolated_rows + clustered_rows)).collect(),
        )
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []
