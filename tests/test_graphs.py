"""Tests for greedy set cover, and reference implementations for community detection."""

import random
from collections import Counter

import numpy as np
import pytest
from tests.shops import create_baskets
from tillwise.operators.cover import greedy_cover


def reference_greedy_cover(
    baskets: list[set[str]], max_products: int
) -> list[tuple[str, int]]:
    selected = []
    while baskets and len(selected) < max_products:
        gains = Counter(product for basket in baskets for product in basket)
        selected.append(min(gains.items(), key=lambda item: (-item[1], item[0])))
        baskets = [basket for basket in baskets if selected[-1][0] not in basket]
    return selected


def contract_graph(weights: np.ndarray, communities: list) -> np.ndarray:
    membership = np.array(communities)[:, None] == np.unique(communities)
    return membership.T @ weights @ membership


def modularity(weights: np.ndarray) -> float:
    normalized_weights = weights / weights.sum()
    return normalized_weights.trace() - np.square(normalized_weights.sum(axis=1)).sum()


def reference_louvain(weights: np.ndarray) -> np.ndarray:
    degrees = weights.sum(axis=1)
    communities = list(range(len(weights)))
    prev_communities = None
    gains = weights - np.outer(degrees, degrees) / degrees.sum()
    np.fill_diagonal(gains, 1e-9)
    while communities != prev_communities:
        prev_communities = communities.copy()
        for node, node_gains in enumerate(gains):
            communities[node] = np.bincount(communities, node_gains).argmax()
    contracted = contract_graph(weights, communities)
    return (
        contracted if len(contracted) == len(weights) else reference_louvain(contracted)
    )


@pytest.mark.parametrize("shortlist", [2, 50])
def test_greedy_cover_matches_reference_for_any_shortlist_size(spark, shortlist):
    rng = random.Random(2)
    purchases = {
        customer: rng.sample("ABCDEFGHIJ", rng.randint(1, 4)) for customer in range(25)
    }
    actual = greedy_cover(create_baskets(spark, purchases).holdings, 20, shortlist)
    assert actual == reference_greedy_cover(
        [set(products) for products in purchases.values()], 20
    )
