"""Tests that rare-product sequences are checked against long histories only if they may be frequent."""

from itertools import product

from tests.comparison import sorted_rows
from tests.shuffled import (
    collect_with_plans,
    max_exchange_rows,
    session_without_broadcasts,
)
from tests.test_follow_ups import dated_purchases
from tests.test_rare_sequences import brute_force_sequences
from tillwise.operators.sequences import PurchaseHistories, mine_frequent_sequences


def test_long_histories_do_not_extend_each_frequent_sequence_with_every_product(
    spark, capsys
):
    item_ids = range(80)
    purchases = list(product(range(4), "ABCD", (1, 2, 3)))
    purchases += [(item // 20, f"P{item}", 4) for item in item_ids]
    purchases += product(range(100, 124), "ABCD", [1])
    purchases += [
        (100 + item // 10 * 3 + i, f"P{item}", 2) for item in item_ids for i in range(3)
    ]
    purchases_df = dated_purchases(session_without_broadcasts(spark), purchases)
    actual, plans = collect_with_plans(
        lambda: mine_frequent_sequences(PurchaseHistories(purchases_df, 16), 4, 4),
        capsys,
    )
    assert actual == brute_force_sequences(purchases, 4, 4)
    assert max_exchange_rows(plans) < 4**3 * len(item_ids) / 2


def test_long_histories_match_sequences_with_a_rare_product_at_any_position(
    spark, monkeypatch
):
    monkeypatch.setattr("tillwise.operators.sequences.POPULAR_BUYERS", 5)
    monkeypatch.setattr("tillwise.operators.listed_histories.MAX_BROADCAST_ROWS", 0)
    sequences = ["WABA", "AXBA", "ABYA", "ABAZ"] * 3
    purchases = [
        (c, item, day)
        for c, seq in enumerate(sequences)
        for day, item in enumerate(seq, 1)
    ]
    purchases += [(c, f"P{c}", 1) for c in range(4)] + [(20, item, 1) for item in "AAW"]
    actual = sorted_rows(
        mine_frequent_sequences(
            PurchaseHistories(dated_purchases(spark, purchases), 3), 3, 4
        )
    )
    assert actual == brute_force_sequences(purchases, 3, 4)
    assert all((list(seq), 3) in actual for seq in sequences)
