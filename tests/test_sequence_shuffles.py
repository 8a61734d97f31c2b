"""Sequences are mined from short histories without a join per sequence step and customer."""

from itertools import combinations

from tests.shuffled import (
    collect_with_plans,
    max_exchange_rows,
    session_without_broadcasts,
)
from tests.test_follow_ups import SEQUENTIAL_PURCHASES, dated_purchases
from tillwise.operators.sequences import PurchaseHistories, mine_frequent_sequences


def test_does_not_shuffle_one_row_per_step_and_customer(spark, capsys):
    purchases_df = dated_purchases(
        session_without_broadcasts(spark), SEQUENTIAL_PURCHASES
    )
    actual, plans = collect_with_plans(
        lambda: mine_frequent_sequences(PurchaseHistories(purchases_df), 10, 3), capsys
    )
    assert actual == sorted(
        (list(s), 10) for k in (2, 3) for s in combinations("ABCDEFGH", k)
    )
    assert max_exchange_rows(plans) < sum(
        support for products, support in actual if len(products) == 2
    )
