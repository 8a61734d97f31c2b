"""Itemsets of popular products are counted without generating a row per itemset and basket."""

from itertools import combinations

import pytest

from tests import brute_force
from tests.comparison import sorted_rows
from tests.shops import create_baskets, create_df
from tests.shuffled import collect_with_plans, max_exchange_rows
from tillwise import Thresholds, mine_rules
from tillwise.operators.containment import itemset_support

PURCHASES = dict(enumerate(list(combinations("ABCDEFGH", 7)) * 25))
HOLDING_COUNT = 1400


@pytest.mark.parametrize("top_seeds", [None, 2])
def test_long_rule_shuffles_are_bounded_by_input_rows(spark, capsys, top_seeds):
    baskets = create_baskets(spark, PURCHASES, 64)
    actual, plans = collect_with_plans(
        lambda: mine_rules(baskets, Thresholds(50), 3, top_seeds), capsys
    )
    assert [row[:3] for row in actual] == brute_force.rules(
        PURCHASES, 50, 0.4, 3, top_seeds
    )
    assert max_exchange_rows(plans) <= HOLDING_COUNT


def test_itemset_support_omits_unmatched_itemsets(spark):
    baskets = create_baskets(spark, {1: "ABCD", 2: "AB", 3: "BE"}, 2)
    itemsets = [
        (list(products),)
        for products in ("AB", "AB", "ABCD", "AE", "ABZ", [None, "A"], "")
    ]
    actual = itemset_support(
        create_df(spark, itemsets, itemset="array<string>"), baskets
    )
    assert sorted_rows(actual.where("size(itemset) > 1")) == [
        (list("AB"), 2),
        (list("ABCD"), 1),
    ]
