"""Tests that rule counting materializes each customer-product pair once, not once per fold."""

import random

from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import sorted_rows
from tests.shops import create_purchases_df
from tillwise.operators import scenarios
from tillwise.workspace import materialize

PURCHASES = {c: random.Random(c).sample("ABCDEFGHIJKLMNOPQRST", 4) for c in range(15)}


def test_basket_items_are_materialized_once_for_all_folds(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        scenarios,
        "materialize",
        lambda df: row_counts.append(df.count()) or materialize(df),
    )
    train_filters = [F.col("customerid") % 5 != fold for fold in range(5)]
    rule_counts_df = scenarios.count_scenario_rules(
        create_purchases_df(spark, PURCHASES), train_filters
    )
    assert sorted_rows(rule_counts_df.groupBy("scenario").agg(F.sum("rules"))) == [
        (
            fold,
            len(
                brute_force.rules({c: PURCHASES[c] for c in PURCHASES if c % 5 != fold})
            ),
        )
        for fold in range(5)
    ]
    assert max(row_counts) == 4 * len(PURCHASES)
