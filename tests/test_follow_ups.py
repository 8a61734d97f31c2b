"""Tests for follow-up purchase gaps in short and long histories, and their shuffle sizes."""

import random
from collections import defaultdict
from itertools import combinations, permutations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.shops import create_df, utc
from tests.shuffled import (
    collect_with_plans,
    max_exchange_rows,
    session_without_broadcasts,
)
from tillwise.operators.sequences import PurchaseHistories, with_mean_gap_days
from tillwise.plans import temporal

SEQUENTIAL_PURCHASES = [
    (c, product, day) for c in range(10) for day, product in enumerate("ABCDEFGH", 1)
]


def dated_purchases(spark, bought):
    rows = [
        (customer, product, 1, utc(2025, 1, day)) for customer, product, day in bought
    ]
    schema = {"customerid": "bigint", "product_id": "string", "line_count": "bigint"}
    return create_df(spark, rows, **schema, sale_date="timestamp")


def test_does_not_shuffle_one_row_per_rule_and_customer(spark, capsys, monkeypatch):
    monkeypatch.setattr(temporal, "read_purchases", dated_purchases)
    session = session_without_broadcasts(spark)
    actual, plans = collect_with_plans(
        lambda: temporal.next_purchase_rules(session, SEQUENTIAL_PURCHASES), capsys
    )
    assert actual == [
        (a, b, 10, 1, ord(b) - ord(a)) for a, b in combinations("ABCDEFGH", 2)
    ]
    partial_agg_rows = len(actual) * spark.sparkContext.defaultParallelism
    assert max_exchange_rows(plans) <= max(len(SEQUENTIAL_PURCHASES), partial_agg_rows)


def test_follow_ups_aggregate_across_short_and_long_histories(spark):
    rng = random.Random(4)
    gaps_by_pair = defaultdict(list)
    purchases = [
        (rng.randrange(25), rng.choice("AAABBCDE"), rng.randint(1, 6))
        for _ in range(140)
    ]
    for customer in range(25):
        days = {
            item: [row[2] for row in purchases if row[:2] == (customer, item)]
            for item in "ABCDE"
        }
        for a, b in permutations(filter(days.get, days), 2):
            if later_days := [day for day in days[b] if day > min(days[a])]:
                gaps_by_pair[a, b].append(min(later_days) - min(days[a]))
    result_df = with_mean_gap_days(
        PurchaseHistories(dated_purchases(spark, purchases), 3).follow_ups(F.lit(4))
    )
    assert sorted_rows(result_df, "premise", "conclusion", "hits", "mean_gap_days") == [
        (*pair, len(gaps), pytest.approx(mean(gaps)))
        for pair, gaps in sorted(gaps_by_pair.items())
        if len(gaps) >= 4
    ]
