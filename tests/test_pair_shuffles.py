"""Pairs are counted exactly without shuffling one row per pair."""

import random

import pytest

from tests import brute_force
from tests.comparison import sorted_rows
from tests.shops import create_baskets
from tests.shuffled import collect_with_plans, max_exchange_rows
from tillwise import Thresholds, mine_rules
from tillwise.operators.mining import mine_pair_rules
from tillwise.operators.pairs import count_all_pairs

PURCHASES = {
    c: [f"P{n}" for n in random.Random(c).sample(range(600), 30)] for c in range(100)
}
HOLDING_COUNT = 3000


@pytest.fixture(scope="module")
def baskets(spark):
    return create_baskets(spark, PURCHASES, 64)


def test_pair_rule_shuffles_are_bounded_by_input_rows(baskets, capsys):
    def build_rules():
        rules = mine_pair_rules(baskets, Thresholds(min_confidence=0), min_hits=3)
        return rules.select("premise", "conclusion", "hits")

    actual, plans = collect_with_plans(build_rules, capsys)
    assert actual == sorted(
        (*pair, n)
        for pair, n in brute_force.count_pair_hits(PURCHASES).items()
        if n > 2
    )
    assert max_exchange_rows(plans) <= HOLDING_COUNT


def test_all_pairs_shuffles_are_bounded_by_input_rows(baskets, capsys):
    actual, plans = collect_with_plans(
        lambda: count_all_pairs(baskets)["premise", "conclusion", "hits"], capsys
    )
    hits = brute_force.count_pair_hits(PURCHASES)
    assert actual == sorted((a, b, count) for (a, b), count in hits.items() if a < b)
    assert max_exchange_rows(plans) <= HOLDING_COUNT


def test_popular_product_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillwise.operators.pairs.POPULAR_BUYERS", 8)
    purchases = {
        c: random.Random(c).choices("ABCDEFGH", range(1, 9), k=c % 7 + 1)
        for c in range(30)
    }
    skewed_baskets = create_baskets(spark, purchases, 3)
    hits = brute_force.count_pair_hits(purchases)
    assert sorted_rows(
        mine_rules(skewed_baskets), "premise", "conclusion", "hits"
    ) == brute_force.rules(purchases)
    actual = sorted_rows(
        count_all_pairs(skewed_baskets), "premise", "conclusion", "hits"
    )
    assert actual == sorted((a, b, count) for (a, b), count in hits.items() if a < b)
