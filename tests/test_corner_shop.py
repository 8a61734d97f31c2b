"""End-to-end tests from source tables to rules, on a dataset small enough to verify by hand."""

import pytest

from tests.comparison import sorted_rows
from tillwise import Baskets, Thresholds, mine_rules, read_shop
from tillwise.operators import lines
from tillwise.plans import audits, bundles, evaluation, sales
from tillwise.plans.common import read_baskets


@pytest.fixture(scope="module")
def baskets(spark, corner_shop):
    return read_baskets(spark, corner_shop)


def test_row_counts_after_each_filtering_step(spark, corner_shop):
    joined_df = lines.sale_lines(read_shop(spark, corner_shop))
    assert joined_df.count() == 22
    assert lines.exclude_category(joined_df).count() == 21
    assert lines.facts(lines.purchases(joined_df)).count() == 16


def test_audit_reports_a_reason_for_every_dropped_line(spark, corner_shop):
    assert dict(sorted_rows(audits.line_drop_audit(spark, corner_shop))) == {
        "mined": 17,
        "delivery": 1,
        "no_category": 2,
        "no_contact": 1,
        "no_inventory": 1,
        "no_sale": 1,
        "null_customer": 1,
        "null_order": 1,
    }


def test_basket_includes_all_orders_for_a_customer(spark, corner_shop):
    basket_df = sales.customer_basket_lookup(spark, corner_shop, customer=1)
    assert sorted_rows(basket_df, "product_id") == [("A",), ("B",), ("C",)]


def test_rule_evaluation_returns_expected_confidences(spark, corner_shop):
    evaluation_df = evaluation.rule_evaluation(spark, corner_shop)
    assert sorted_rows(
        evaluation_df, "premise", "conclusion", "confidence", "eval_confidence"
    ) == [
        ("A", "B", 3 / 5, 1 / 3),
        ("B", "A", 1, 1),
        ("B", "C", 2 / 3, 1),
        ("C", "A", 1, 1),
        ("C", "B", 1, 1),
        ("I", "A", 1, -1),
        ("I", "B", 1, -1),
        ("J", "K", 1, 1),
        ("K", "J", 1, 1),
    ]


def test_levelwise_search_stops_at_the_first_empty_level(spark, corner_shop):
    itemsets_df = bundles.levelwise_itemsets(
        spark, corner_shop, Thresholds(), max_len=6
    )
    assert sorted_rows(itemsets_df.where("k > 2")) == [
        (["A", "B", "C"], 3, 6, 2),
        (["A", "B", "I"], 3, 3, 1),
    ]


def test_single_seed_limits_rules_to_the_best_seller(baskets):
    rules = sorted_rows(mine_rules(baskets, top_seeds=1), "premise", "conclusion")
    assert rules == [(["A"], "B"), (["B"], "A"), (["C"], "A"), (["I"], "A")]
