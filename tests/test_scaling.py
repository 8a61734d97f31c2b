"""Test query plan structure and scalability with very large baskets."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tillwise import Baskets, FolderTable, Thresholds
from tillwise.operators.diagnostics import category_coverage, sweep_thresholds
from tillwise.operators.mining import mine_pair_rules
from tillwise.operators.scenarios import count_scenario_rules
from tillwise.operators.shuffles import (
    GroupedLists,
    broadcast_if_small,
    rebalance_for_join,
    salted_join,
    filter_by_keys,
)
from tillwise.plans import sales

LARGE_SIZE = 30_000


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def giant_account(spark):
    """Build baskets with two customers per disjoint product pair and one who bought everything."""
    product = F.format_string("P%05d", F.col("id") % LARGE_SIZE).alias("product_id")
    customer = F.expr(f"if(id < {LARGE_SIZE}, -1, id div 2) AS customerid")
    purchases_df = spark.range(3 * LARGE_SIZE).select(
        customer, product, F.lit(1).alias("line_count")
    )
    return Baskets.of(purchases_df)


def test_mines_large_basket_without_materializing_900_million_pairs(giant_account):
    rules = mine_pair_rules(giant_account)
    assert sorted_rows(rules.groupBy("hits", "confidence").count()) == [
        (3, 1, LARGE_SIZE)
    ]


@pytest.fixture(scope="module")
def rare_purchases(spark):
    """Build purchases with one buyer of every product and another per even-numbered product."""
    product_no = F.expr(f"if(id < {LARGE_SIZE}, id, 2 * (id - {LARGE_SIZE}))")
    return spark.range(LARGE_SIZE + LARGE_SIZE // 2).select(
        F.expr(f"if(id < {LARGE_SIZE}, 0, 2 * id + 1) AS customerid"),
        F.format_string("P%05d", product_no).alias("product_id"),
        F.lit("TOYS").alias("category"),
        F.lit(1).alias("line_count"),
    )


def test_counts_675_million_rules_without_materializing_them(rare_purchases):
    seeds = LARGE_SIZE // 2
    sweep_df = sweep_thresholds(Baskets.of(rare_purchases), [1], [40, 60])
    assert sorted_rows(sweep_df) == [
        (
            1,
            40,
            LARGE_SIZE * (LARGE_SIZE - 1) - seeds * (seeds - 1),
            LARGE_SIZE,
            LARGE_SIZE,
        ),
        (1, 60, seeds * seeds, seeds, seeds),
    ]
    assert sorted_rows(category_coverage(rare_purchases, Thresholds())) == [
        ("TOYS", *[LARGE_SIZE] * 3, 1)
    ]
    counts_df = count_scenario_rules(
        rare_purchases, [F.lit(True)], Thresholds(min_confidence=0.6)
    )
    assert sorted_rows(counts_df.agg(F.sum("rules"))) == [(seeds * seeds,)]


def test_skewed_premise_join_is_balanced_across_partitions(spark):
    rules = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS itemset", "id AS rule_id"
    )
    baskets = spark.range(600).selectExpr(
        "if(id < 500, 0, 3 * id + 1) AS itemset", "id AS basket"
    )
    joined = GroupedLists(rules, "itemset", ["rule_id"]).join(baskets)
    partition_sizes = [
        n for _, n in sorted_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 500 * 3000 + 100 and max(
        partition_sizes
    ) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize(
    ("keys", "pushed"), [(3, "In(id, "), (500, "LessThanOrEqual(id,499)")]
)
def test_batch_keys_are_pushed_down_to_state_scan(
    spark, tmp_path, capsys, keys, pushed
):
    state = FolderTable(spark, str(tmp_path), sorted_by="id")
    state.replace(spark.range(5000))
    filtered = filter_by_keys(state.read(), spark.range(keys), "id")
    assert filtered.count() == keys and pushed in get_query_plan(filtered, capsys)


def test_salted_join_spreads_large_group_across_partitions(spark):
    members = spark.range(600).selectExpr(
        "id div 600 AS basket", "60 AS slices", "id AS a"
    )
    joined = salted_join(members, members.withColumnRenamed("a", "b"), "basket", "b")
    partition_sizes = [
        n for _, n in sorted_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 600 * 600 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_hot_key_is_split_when_joined_to_its_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000).selectExpr("if(id % 50 = 0, id, 0) AS key", "id")
    joined = skewed_df.join(rebalance_for_join(skewed_df.groupBy("key").count()), "key")
    assert len(joined.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined, capsys)


def test_lookup_is_broadcast_only_within_row_limit(spark, capsys, monkeypatch):
    monkeypatch.setattr("tillwise.operators.shuffles.MAX_BROADCAST_ROWS", 10)
    for row_count, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        assert strategy in get_query_plan(
            spark.range(5).join(broadcast_if_small(spark.range(row_count)), "id"),
            capsys,
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, corner_shop, capsys):
    plan = get_query_plan(sales.product_popularity(spark, corner_shop), capsys)
    assert "EqualTo(lookup_key,category_code)" in plan and "IsNotNull(item_id)" in plan
    assert not any(
        unneeded in plan for unneeded in ("description_1", "quantity", "LeftOuter")
    )
