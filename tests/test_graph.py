"""Tests for co-purchase graph algorithms and the category hierarchy."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from basketmine.operators.graph import (
    detect_communities,
    connected_components,
    pagerank,
)
from basketmine.operators.taxonomy import build_category_lineage
from basketmine.plans.common_sql import PAIRS, RECEIPT_BASKETS
from basketmine.plans.pairs import product_communities
from tests.helpers import make_df, collect_as_dict, rows, run_sql


def make_edge_df(spark, edges):
    return make_df(
        spark,
        [(*sorted(edge[:2]), edge[2]) for edge in edges],
        "item_a int, item_b int, freq bigint",
    )


def modularity_and_best_merge(edges, membership):
    total_degree = 2 * sum(weight for _, _, weight in edges)
    degrees, pair_weights = Counter(), Counter()
    for a, b, weight in edges:
        degrees[membership[a]] += weight
        degrees[membership[b]] += weight
        pair_weights[frozenset((membership[a], membership[b]))] += weight
    internal_weight = sum(
        weight for endpoints, weight in pair_weights.items() if len(endpoints) == 1
    )
    gains = [
        2 * weight / total_degree
        - 2 * np.prod([degrees[community] for community in endpoints]) / total_degree**2
        for endpoints, weight in pair_weights.items()
        if len(endpoints) == 2
    ]
    return 2 * internal_weight / total_degree - sum(
        (degree / total_degree) ** 2 for degree in degrees.values()
    ), max(gains, default=0)


def test_connected_components_handles_long_chains_and_hubs(spark):
    shuffled = random.Random(41).sample(range(1000, 1100), 100)
    components = [
        list(pairwise(range(300))),
        list(pairwise(shuffled)),
        [(2999, leaf) for leaf in range(2000, 2050)],
    ]
    result = connected_components(
        make_edge_df(
            spark, [(*edge, 1) for component in components for edge in component]
        )
    )
    expected = []
    for component in components:
        degrees = Counter(node for edge in component for node in edge)
        expected += [
            (node, min(degrees), len(degrees), degree)
            for node, degree in degrees.items()
        ]
    assert rows(result) == sorted(expected)


def test_pagerank_matches_power_iteration(spark, any_limits):
    edges = [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 3, 7), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * weights @ (scores / weights.sum(axis=0))
    assert collect_as_dict(
        pagerank(make_edge_df(spark, edges), 7), "item", "score"
    ) == pytest.approx(dict(enumerate(scores)))


def test_community_detection_separates_loosely_connected_cliques(spark):
    cliques = [
        (a, b, 5)
        for start in (0, 10, 20)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    result = detect_communities(
        make_edge_df(spark, [*cliques, (4, 10, 1), (14, 20, 1)])
    )
    assert collect_as_dict(result, "item", "community") == {
        start + i: start for start in (0, 10, 20) for i in range(5)
    }


def test_uniform_ring_is_not_merged_into_one_community(spark):
    ring = [(node, (node + 1) % 8, 1) for node in range(8)]
    membership = collect_as_dict(
        detect_communities(make_edge_df(spark, ring)), "item", "community"
    )
    modularity, best_merge_gain = modularity_and_best_merge(ring, membership)
    assert modularity >= 0.2
    assert best_merge_gain <= 0.001


def test_product_communities_have_higher_modularity_than_departments(
    spark, medium_tables
):
    sql = f"WITH {RECEIPT_BASKETS}, {PAIRS} SELECT a, b, freq FROM pair WHERE a < b AND freq >= 3"
    _, edges = run_sql(medium_tables, f"{sql} AND freq * n >= 2 * freq_a * freq_b")
    result = rows(product_communities(spark, medium_tables))
    modularity, best_merge_gain = modularity_and_best_merge(
        edges, {sku: community for sku, _, _, community in result}
    )
    department_modularity, _ = modularity_and_best_merge(
        edges, {sku: department for sku, _, department, _ in result}
    )
    assert modularity > department_modularity + 0.2
    assert best_merge_gain <= 0.001
    assert sum(weight for _, weight, _, _ in result) == 2 * sum(
        weight for _, _, weight in edges
    )
    assert all(community <= sku for sku, _, _, community in result)


def test_lineage_handles_deep_trees_missing_parents_and_cycles(spark):
    parents = [
        (0, None),
        *((node, node - 1) for node in range(1, 50)),
        (60, 99),
        (70, 71),
        (71, 70),
        (72, 70),
    ]
    lineage = build_category_lineage(
        make_df(spark, parents, "category_id bigint, parent_id bigint")
    )
    result = {
        node: (set(ancestors), department)
        for node, ancestors, department in rows(lineage)
    }
    unrooted = {
        60: ({60}, None),
        70: ({70, 71}, None),
        71: ({70, 71}, None),
        72: ({70, 71, 72}, None),
    }
    assert result == {node: (set(range(node + 1)), 0) for node in range(50)} | unrooted
