"""Tests for in-memory union-find and distributed connected components."""

import random

import numpy as np
import pytest

from tests.llm.support import brute_force_components
from wardlake.llm.components import connected_components, union_find
from wardlake.sources.local import create_local_df


def partition(node_labels):
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return sorted(map(sorted, nodes_by_label.values()))


@pytest.mark.parametrize("seed", range(5))
def test_union_find_uses_min_node_as_component_root(seed):
    left, right = np.random.default_rng(seed).integers(0, 120, (2, 90))
    edges = {frozenset(edge) for edge in zip(left, right)}
    expected = brute_force_components(
        range(120), lambda *pair: frozenset(pair) in edges
    )
    nodes, roots = union_find(left, right)
    assert roots.tolist() == [expected[node] for node in nodes]


def test_merges_chain_and_star_graphs_across_tasks(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(-(2**63), n) for n in range(1000, 1150)]
    edges = [*chain, *star, *star, (7000, 7000), (8000, 8001), (8001, 8000)]
    random.Random(0).shuffle(edges)
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task=40
    ).collect()
    assert partition(actual) == [
        [-(2**63), *range(1000, 1150)],
        list(range(201)),
        [7000],
        [8000, 8001],
    ]
    assert len(actual) == 355


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(create_local_df(spark, [], "a long, b long")).collect()
        == []
    )
