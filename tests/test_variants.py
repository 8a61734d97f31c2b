"""Test mining from best-seller seeds only and from purchases net of returns."""

import math
import random

import pytest

from tests import brute_force
from tests.comparison import sorted_rows
from tests.shops import create_baskets, create_df
from tillwise import Thresholds, mine_rules
from tillwise.operators.mining import filter_baskets_by_seeds, select_seed_items
from tillwise.operators.returns import get_net_purchased_items


@pytest.mark.parametrize("min_support", [1, 7])
def test_top_seeds_prune_baskets_without_changing_confidence(spark, min_support):
    rng = random.Random(4)
    thresholds = Thresholds(min_support, 0.3)
    purchases = {customer: rng.choices("AABBCDEFGH", k=4) for customer in range(60)}
    purchases |= {customer: "CDXY" for customer in range(60, 66)}
    baskets = create_baskets(spark, purchases)
    pruned = filter_baskets_by_seeds(
        baskets, select_seed_items(baskets.products, thresholds, 2), thresholds
    )
    assert pruned.holdings.where("basket >= 60").isEmpty()
    actual = sorted_rows(
        mine_rules(baskets, thresholds, 4, 2), "premise", "conclusion", "hits"
    )
    assert actual == brute_force.rules(purchases, min_support, 0.3, 4, 2)


def test_net_quantities_are_exact_at_every_magnitude(spark):
    positive = [
        [1e-13],
        [5e-324],
        [1e300, 1e-300, -1e300],
        [1, -1e-40],
        [2, -1, None],
        [math.inf, -5],
    ]
    positive += [
        [0.30000000000000004, -0.3],
        [1e12, -999_999_999_999.5],
        [0.0012345678901234567],
    ]
    non_positive = [
        [0.1, 0.2, -0.3],
        [None, math.nan, 0],
        [-1e-13],
        [1e-40, -1],
        [-math.inf, 5],
        [-0.0],
    ]
    non_positive += [[1e9, -999_999_999, -1], [1e300, -1e-300, -1e300], [0.5, 0.5, -1]]
    cases = positive + non_positive
    rows = [
        (case, "A", amount, 1)
        for case, amounts in enumerate(cases)
        for amount in amounts
    ]
    schema = {"customerid": "bigint", "product_id": "string", "qty_ordered": "double"}
    actual = get_net_purchased_items(
        create_df(spark, rows, **schema, line_count="bigint")
    )
    assert sorted_rows(actual) == [
        (case, "A", len(amounts)) for case, amounts in enumerate(positive)
    ]
