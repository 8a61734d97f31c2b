"""Pair counts are shuffled at most twice, once for each product in the pair."""

from tests import brute_force
from tests.shops import create_baskets
from tests.shuffled import (
    shuffle_row_counts,
    collect_with_plans,
    session_without_broadcasts,
)
from tillwise import mine_rules

PURCHASES = {
    customer: [f"P{customer // 2}-{n}" for n in range(10)] for customer in range(6)
}


def test_rules_are_shuffled_at_most_twice(spark, capsys):
    baskets = create_baskets(session_without_broadcasts(spark), PURCHASES)
    actual, plans = collect_with_plans(
        lambda: mine_rules(baskets)["premise", "conclusion", "hits"], capsys
    )
    assert actual == brute_force.rules(PURCHASES)
    assert (
        0
        < sum(row_count >= len(actual) for row_count in shuffle_row_counts(plans))
        <= 2
    )
