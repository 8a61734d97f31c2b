"""Compare the miners with brute force. Small slices send most baskets down the bulk-account path."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import sorted_rows
from tests.shops import create_baskets, create_df, utc
from tillwise import Baskets, Thresholds, mine_rules, rule_table
from tillwise.operators.closed_sets import closed_sets
from tillwise.operators.pairs import count_all_pairs
from tillwise.operators.scenarios import mine_scenario_rules
from tillwise.operators.sequences import PurchaseHistories, mine_frequent_sequences
from tillwise.operators.similarity import find_similar_sets

PRODUCTS = ["", "A", "a", "B", "C", "D", "E", "F", "G", "H", "￥", "\U0001f388"]


def uneven_purchases(seed: int) -> dict[int, list[str]]:
    rng = random.Random(seed)
    weights = [0.6**rank for rank in range(len(PRODUCTS))]
    purchases = {
        c: rng.choices(PRODUCTS, weights, k=rng.choice((1, 2, 3, 8))) for c in range(30)
    }
    return purchases | {-1: [*PRODUCTS, "once", "only"], -2: PRODUCTS[3:]}


PURCHASES = uneven_purchases(0)


@pytest.fixture(scope="module")
def baskets(spark):
    return create_baskets(spark, PURCHASES, slice_size=2)


@given(
    purchases=st.integers(0, 1000).map(uneven_purchases),
    min_support=st.integers(0, 5),
    min_confidence=st.sampled_from([0.4, 0.0, 0.25, 2 / 3]),
    slice_size=st.integers(1, 4),
)
def test_pair_rules(spark, purchases, min_support, min_confidence, slice_size):
    thresholds = Thresholds(min_support, min_confidence)
    rules = mine_rules(create_baskets(spark, purchases, slice_size), thresholds)
    expected = brute_force.rules(purchases, min_support, min_confidence)
    assert sorted_rows(rules, "premise", "conclusion", "hits") == expected


@pytest.mark.parametrize(
    ("min_support", "max_len", "top_seeds"), [(7, 5, None), (4, 3, 2), (3, 2, 3)]
)
def test_longer_rules_and_best_seller_seeds(baskets, min_support, max_len, top_seeds):
    rules = mine_rules(baskets, Thresholds(min_support), max_len, top_seeds)
    expected = brute_force.rules(PURCHASES, min_support, 0.4, max_len, top_seeds)
    assert sorted_rows(rules, "premise", "conclusion", "hits") == expected


def test_mines_generic_order_lines_with_integer_keys(spark, sample_shop):
    names = ("lineitem", "orders", "part")
    lines, orders, parts = (
        spark.read.parquet(f"{sample_shop}/{name}.parquet") for name in names
    )
    purchases_df = (
        lines.join(orders, F.expr("l_orderkey = o_orderkey"))
        .join(parts.where("p_type != 'PROMO'"), F.expr("l_partkey = p_partkey"))
        .withColumn("line_count", F.lit(1))
    )
    table = rule_table(mine_rules(Baskets.of(purchases_df, "o_custkey", "l_partkey")))
    assert sorted_rows(table, "id") == [(number,) for number in range(1, 167)]


@pytest.mark.parametrize("min_confidence", [0.0, 0.1, 0.29, 0.4, 1 / 3, 0.7, 1.0])
def test_hits_needed_is_tight_lower_bound(spark, min_confidence):
    min_hits = Thresholds(1, min_confidence).hits_needed(F.col("id"))
    for buyers, hits in sorted_rows(spark.range(1, 500).select("id", min_hits)):
        assert (hits - 1) / buyers <= min_confidence < (hits + 1) / buyers


@pytest.mark.parametrize("settings", [{"min_support": -1}, {"min_confidence": 40}])
def test_rejects_invalid_thresholds(settings):
    with pytest.raises(ValueError):
        Thresholds(**settings)


def test_all_pairs(baskets):
    expected = [
        (*pair, hits) for pair, hits in brute_force.count_pair_hits(PURCHASES).items()
    ]
    actual = sorted_rows(count_all_pairs(baskets), "premise", "conclusion", "hits")
    assert actual == sorted(row for row in expected if row[0] < row[1])


def test_scenario_rules_match_independent_runs(spark, baskets):
    purchases_df = baskets.holdings.withColumnRenamed("basket", "customerid")
    limits = [-5, 0, 12, 99]
    predicates = [F.col("customerid") < limit for limit in limits]
    rules = mine_scenario_rules(purchases_df, predicates, slice_size=2)
    rows = rules.collect()
    for i, limit in enumerate(limits):
        matched = [row for row in rows if row.scenarios[i].confidence is not None]
        actual = sorted(
            ([row.premise], row.conclusion, row.scenarios[i].hits) for row in matched
        )
        assert actual == brute_force.rules(
            {c: items for c, items in PURCHASES.items() if c < limit}
        )


def test_closed_sets(spark):
    purchases = {
        customer: [*products, "everyone"] for customer, products in PURCHASES.items()
    }
    frequent = {
        s: count
        for s, count in brute_force.support_counts(purchases, 15).items()
        if count >= 2
    }
    expected = []
    for itemset, count in frequent.items():
        superset_counts = [
            frequent[other] for other in frequent if set(itemset) < set(other)
        ]
        if len(itemset) > 1 and count not in superset_counts:
            expected.append((list(itemset), count, not superset_counts))
    assert sorted_rows(closed_sets(create_baskets(spark, purchases, 3), 2)) == sorted(
        expected
    )


def test_large_bundle_yields_single_closed_set(spark):
    bundle = [f"K{number:02d}" for number in range(40)]
    actual = closed_sets(create_baskets(spark, dict.fromkeys(range(5), bundle)), 3)
    assert sorted_rows(actual) == [(bundle, 5, True)]


def test_sequences_require_strictly_increasing_timestamps(spark):
    rng = random.Random(3)
    times = [
        utc(1969, 12, 31, 23, 59, 59),
        utc(1970, 1, 1),
        utc(2025, 1, 1),
        utc(2025, 1, 2),
    ]
    times += [
        utc(2025, 1, 1, 0, 0, 0, 1),
        utc(2025, 1, 1, 0, 0, 30),
        utc(2025, 1, 1, 9),
    ]
    rows = [
        (rng.randrange(12), rng.choice("ABC"), 1, rng.choice(times)) for _ in range(110)
    ]
    expected = Counter()
    for customer in range(12):
        history = sorted(
            {(time, product) for c, product, _, time in rows if c == customer}
        )
        candidates = (
            seq for length in (2, 3, 4) for seq in combinations(history, length)
        )
        increasing = (
            seq for seq in candidates if len({time for time, _ in seq}) == len(seq)
        )
        expected.update({tuple(product for _, product in seq) for seq in increasing})

    schema = {"customerid": "bigint", "product_id": "string", "line_count": "bigint"}
    histories = PurchaseHistories(
        create_df(spark, rows, **schema, sale_date="timestamp"), slice_size=2
    )
    frequent = sorted(
        (list(products), count) for products, count in expected.items() if count >= 3
    )
    assert sorted_rows(mine_frequent_sequences(histories, 3, 4)) == frequent


@pytest.mark.parametrize("min_similarity", [0.2, 0.6])
def test_similar_sets_match_brute_force(baskets, min_similarity):
    sets = {
        customer: set(items)
        for customer, items in PURCHASES.items()
        if len(set(items)) > 1
    }
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    actual = find_similar_sets(
        baskets.holdings, "basket", "product_id", 2, min_similarity
    )
    assert sorted_rows(actual) == [pair for pair in pairs if pair[2] >= min_similarity]
