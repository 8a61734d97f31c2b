"""A weekly run recounts a candidate pair using only the baskets of its less frequent product."""

from tests.comparison import sorted_rows
from tests.shops import create_purchases_df
from tillwise.operators import incremental
from tillwise.operators.pairs import shared_baskets


def test_recount_join_excludes_unrelated_baskets(spark, tmp_path, monkeypatch):
    state = incremental.IncrementalRules(spark, str(tmp_path))
    state.advance(
        create_purchases_df(spark, dict(enumerate(["XY", "X", "X", *["YZ"] * 20]))), 0
    )
    join_input_counts = []

    def record_join_input_count(pairs, holdings):
        join_input_counts.append(holdings.count())
        return shared_baskets(pairs, holdings)

    monkeypatch.setattr(incremental, "shared_baskets", record_join_input_count)
    state.advance(create_purchases_df(spark, {1: "Y"}), 1)
    assert sorted_rows(state.rules.read().where("premise = 'X'")) == [
        ("X", "Y", 2, 2 / 3)
    ]
    assert join_input_counts == [5]
