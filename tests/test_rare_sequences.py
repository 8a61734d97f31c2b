"""Partitioning sequences by their least frequent product does not change their counts."""

import random
from collections import Counter
from itertools import combinations

from tests.comparison import sorted_rows
from tests.shuffled import (
    collect_with_plans,
    max_exchange_rows,
    session_without_broadcasts,
)
from tests.test_follow_ups import dated_purchases
from tillwise.operators.sequences import PurchaseHistories, mine_frequent_sequences


def brute_force_sequences(purchases, min_customers, max_len):
    counts = Counter()
    for customer in {row[0] for row in purchases}:
        history = sorted(
            {(day, product) for c, product, day in purchases if c == customer}
        )
        candidates = (
            seq for k in range(2, max_len + 1) for seq in combinations(history, k)
        )
        increasing = (
            seq for seq in candidates if len({day for day, _ in seq}) == len(seq)
        )
        counts.update({tuple(product for _, product in seq) for seq in increasing})
    return sorted(
        (list(seq), count) for seq, count in counts.items() if count >= min_customers
    )


def test_infrequent_sequences_are_not_shuffled(spark, capsys):
    orders = {c: random.Random(c).sample("ABCDEFGHIJKL", 12) for c in range(12)}
    purchases = [
        (c, item, day)
        for c, order in orders.items()
        for day, item in enumerate(order, 1)
    ]
    purchases_df = dated_purchases(session_without_broadcasts(spark), purchases)
    actual, plans = collect_with_plans(
        lambda: mine_frequent_sequences(PurchaseHistories(purchases_df), 7, 3), capsys
    )
    assert actual == brute_force_sequences(purchases, 7, 3)
    assert max_exchange_rows(plans) < 2 * len(purchases)


def test_mixed_product_frequencies_and_history_lengths_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr("tillwise.operators.sequences.POPULAR_BUYERS", 50)
    rng = random.Random(5)
    baskets = [rng.sample("BCDEFG", 2) + ["A"] for _ in range(30)] + [
        "ABCD",
        "ABCE",
        "ABFG",
    ]
    purchases = [
        (c, p, rng.randint(1, 7))
        for c, items in enumerate(baskets)
        for p in [*items] * 2
    ]
    actual = mine_frequent_sequences(
        PurchaseHistories(dated_purchases(spark, purchases), 3), 4, 4
    )
    assert sorted_rows(actual) == brute_force_sequences(purchases, 4, 4)
