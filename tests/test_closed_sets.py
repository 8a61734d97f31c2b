"""Tests that closed itemsets are mined from merged baskets."""

from itertools import combinations

from tests import brute_force
from tests.shops import create_baskets
from tests.shuffled import collect_with_plans, max_exchange_rows
from tillwise.operators.closed_sets import closed_sets


def test_closed_set_shuffles_do_not_exceed_the_input_row_count(spark, capsys):
    purchases = dict(enumerate(list(combinations("ABCDE", 3)) * 30))
    baskets = create_baskets(spark, purchases, 64)
    actual, plans = collect_with_plans(lambda: closed_sets(baskets, 25), capsys)
    supports = brute_force.support_counts(purchases, 3).items()
    assert actual == sorted(
        (list(s), count, len(s) == 3) for s, count in supports if len(s) > 1
    )
    assert max_exchange_rows(plans) <= 900
