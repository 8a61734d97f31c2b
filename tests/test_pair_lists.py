"""Pairs are generated within each partition, and only product codes are shuffled for counting."""

import random

from tests import brute_force
from tests.comparison import sorted_rows
from tests.shops import create_baskets
from tests.shuffled import (
    collect_with_plans,
    shuffled_bytes,
    session_without_broadcasts,
)
from tillwise.operators.pairs import count_all_pairs


def test_product_names_are_not_shuffled_per_pair(spark, capsys):
    names = [f"{number:01000d}" for number in range(60)]
    baskets = create_baskets(
        session_without_broadcasts(spark), {1: names, 2: names[:30]}
    )
    actual, plans = collect_with_plans(lambda: count_all_pairs(baskets), capsys)
    assert len(actual) == 60 * 59 // 2
    assert 0 < shuffled_bytes(plans) < len(actual) * len(names[0])


def test_counts_pairs_in_lists_of_more_than_64_products(spark):
    names = [f"P{number}" for number in range(200)]
    sizes = (190, 150, 100, 70, 5)
    purchases = {size: random.Random(size).sample(names, size) for size in sizes}
    actual = sorted_rows(
        count_all_pairs(create_baskets(spark, purchases, 100)),
        "premise",
        "conclusion",
        "hits",
    )
    hits = brute_force.count_pair_hits(purchases)
    assert actual == sorted((a, b, count) for (a, b), count in hits.items() if a < b)
