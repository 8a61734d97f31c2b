"""Tests that rule impact aggregations scale their partition count with the size of the cart data."""

import re

from pyspark.sql import functions as F

from tests.shuffled import collect_with_plans
from tillwise import Baskets
from tillwise.operators.impact import rule_impact


def test_rule_impact_partition_count_scales_with_input_size(spark, capsys, monkeypatch):
    monkeypatch.setattr("tillwise.operators.shuffles.PORTION_ROWS", 40)
    lines_df = spark.range(200).selectExpr(
        "id div 2 AS customerid",
        "if(id % 2 = 0, 'A', if(id < 150, 'C', 'B')) AS product_id",
        "1 AS line_count",
    )
    carts = Baskets.of(
        lines_df, details={"moment": F.timestamp_seconds(F.max("customerid"))}
    )
    rules_df = spark.range(1).selectExpr(
        "id",
        "array('A') AS premise",
        "'B' AS conclusion",
        "timestamp_seconds(50) AS moment",
    )
    actual, plans = collect_with_plans(lambda: rule_impact(rules_df, carts), capsys)
    assert actual == [(0, 50, 50, 0.5, None)]
    assert re.search(r"hashpartitioning\(basket#\w+, 5\)", plans)
    assert re.search(r"hashpartitioning\(itemset#\w+, moment#\w+, 10\)", plans)
