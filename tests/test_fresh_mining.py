"""Tests that mining from scratch evaluates pairs using the product totals from pair counting."""

from tests import brute_force
from tests.comparison import sorted_rows
from tests.shops import create_purchases_df
from tillwise.operators import incremental


def test_initial_pair_counts_are_not_rejoined_to_product_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(incremental, "with_totals")
    purchases = dict(enumerate(["AB", "AB", "AC", "A", "A", "DE"]))
    state = incremental.IncrementalRules(spark, str(tmp_path))
    state.advance(create_purchases_df(spark, purchases), 0)
    expected = [(*premise, *rest) for premise, *rest in brute_force.rules(purchases)]
    assert sorted_rows(state.rules.read(), "premise", "conclusion", "hits") == expected
