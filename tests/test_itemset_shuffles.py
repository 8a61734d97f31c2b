"""Tests that multi-item rules are mined in one pass, without shuffling a row per candidate."""

import random

import pytest

from tests import brute_force
from tests.comparison import sorted_rows
from tests.shops import create_baskets
from tests.shuffled import (
    collect_with_plans,
    max_exchange_rows,
    session_without_broadcasts,
)
from tillwise import Thresholds, mine_rules


def test_does_not_shuffle_one_row_per_rule(spark, capsys):
    purchases = dict.fromkeys(range(4), "ABCDEFGHIJKL")
    baskets = create_baskets(session_without_broadcasts(spark), purchases)
    actual, plans = collect_with_plans(
        lambda: mine_rules(baskets, Thresholds(3), 3), capsys
    )
    assert [row[:3] for row in actual] == brute_force.rules(purchases, 3, 0.4, 3)
    assert max_exchange_rows(plans) < len(actual) / 2


@pytest.mark.parametrize("slice_size", [2, 4])
def test_counts_are_exact_for_popular_products_and_large_baskets(
    spark, monkeypatch, slice_size
):
    monkeypatch.setattr("tillwise.operators.pairs.POPULAR_BUYERS", 20)
    purchases = {
        c: random.Random(c).choices("ABCDEFGH", range(1, 9), k=c % 9 + 1)
        for c in range(40)
    }
    purchases[40] = [*"ABCDEFGH", *map(str, range(60))]
    rules_df = mine_rules(
        create_baskets(spark, purchases, slice_size), Thresholds(12), 4
    )
    assert sorted_rows(rules_df, "premise", "conclusion", "hits") == brute_force.rules(
        purchases, 12, 0.4, 4
    )
