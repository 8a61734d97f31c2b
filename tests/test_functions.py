"""Tests for column expressions and distributed row numbering."""

from datetime import date, datetime, timedelta, timezone
from itertools import accumulate

from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.shops import create_df, utc
from tillwise.functions import itemsets, text, times
from tillwise.operators import ranking
from tillwise.operators.shuffles import expand_range


def values(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_itemset_operations(spark):
    subset = F.lit(["A", "C"])
    superset = F.lit(["A", "B", "C"])
    assert values(
        spark,
        itemsets.is_subset(subset, superset),
        itemsets.is_subset(superset, subset),
        itemsets.has_item(subset, F.lit("B")),
        itemsets.with_item(subset, F.lit("B")),
        itemsets.without_items(superset, subset),
        itemsets.proper_subsets(subset),
    ) == (True, False, False, ["A", "B", "C"], ["B"], [[], ["A"], ["C"]])


def test_rule_and_product_label_formatting(spark):
    assert values(
        spark,
        text.rule_line(text.parse_premise(F.lit("B, A, B, ,  A")), F.lit(7)),
        text.product_label(F.lit("A"), F.lit("")),
        text.product_label(F.lit("A"), F.lit(None)),
    ) == ("[,  A, A, B],7", "A:", "A")


def test_percentages_round_half_to_even(spark):
    fractions = [
        (hits / buyers,) for buyers in (3, 32, 160, 800) for hits in range(buyers + 1)
    ]
    formatted_df = create_df(spark, fractions, x="double").select(
        "x", text.format_confidence(F.col("x"))
    )
    labels = dict(sorted_rows(formatted_df))
    assert labels[17 / 32] == "- Confidence: 53.12%"
    assert labels == {x: f"- Confidence: {x * 100:.2f}%" for (x,) in fractions}


def test_day_and_week_boundaries_use_utc(spark):
    sunday = utc(2025, 10, 5)
    timestamps_df = create_df(
        spark, [(sunday,), (sunday - timedelta(microseconds=1),)], at="timestamp"
    )
    assert sorted_rows(
        timestamps_df.select(times.utc_day("at"), times.week_start("at"))
    ) == [
        (date(2025, 10, 4), date(2025, 9, 28)),
        (date(2025, 10, 5), date(2025, 10, 5)),
    ]


def test_audit_timestamp_is_formatted_in_utc(spark):
    local_time = datetime(2024, 1, 7, 2, tzinfo=timezone(timedelta(hours=2)))
    assert values(spark, times.audit_timestamp(local_time)) == ("2024-01-07 00:00:00",)


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = session.range(1000)
    descending_ids = range(999, -1, -1)
    numbered_df = ranking.number_rows(ids_df, [F.desc("id")], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert sorted_rows(numbered_df, "place", "id") == list(enumerate(descending_ids, 1))
    totals_df = ranking.with_running_total(ids_df, [F.desc("id")], "id", "total")
    assert dict(sorted_rows(totals_df)) == dict(
        zip(descending_ids, accumulate(descending_ids))
    )


def test_large_range_is_expanded_across_multiple_partitions(spark):
    ranges_df = create_df(
        spark, [(5, 9000), (3, 2), (0, 0)], first="bigint", last="bigint"
    )
    expanded_df = expand_range(ranges_df, F.col("first"), F.col("last"), "number")
    rows = sorted_rows(expanded_df.select("number", F.spark_partition_id()))
    assert [number for number, _ in rows] == [0, *range(5, 9001)]
    assert len({partition_id for _, partition_id in rows}) > 1
