"""Test rule trigger evaluation for small and large baskets, and the state a stream persists."""

import os
import random

import pytest

from tests import shops
from tests.comparison import sorted_rows
from tests.shops import utc
from tillwise.streaming import purchases

OFFERS = [
    (1, ["A"], "B"),
    (2, ["A", "C"], "D"),
    (3, ["B", "C", "D"], "A"),
    (4, ["C"], "C"),
]
OFFERS += [(5 + number, ["E"], product) for number, product in enumerate("ABCDFGHZ")]


def filter_due_offers(triggers: dict) -> dict:
    return {
        key: (fired_at, owned_at)
        for key, (fired_at, owned_at) in triggers.items()
        if owned_at is None or owned_at > fired_at
    }


@pytest.mark.parametrize("changes_only", [True, False])
def test_incremental_triggers_match_full_recompute(spark, monkeypatch, changes_only):
    monkeypatch.setattr("tillwise.operators.triggers.LIST_SIZE", 6)
    schema = "basket long, product_id string, line_count long, owned_at long"
    offers = spark.createDataFrame(
        OFFERS, "rule_id long, itemset array<string>, product_id string"
    )
    rng, evaluator, history, state = (
        random.Random(0),
        purchases.TriggerEvaluator(offers),
        [],
        {},
    )
    for size in (120, 25):
        keys = sorted(
            {(rng.randrange(16), rng.choice("ABCDEFGH")) for _ in range(size)}
        )
        batch = [(*key, 1, rng.randrange(6)) for key in keys]
        history_df, batch_df = (
            spark.createDataFrame(rows, schema) for rows in (history, batch)
        )
        updates = sorted_rows(evaluator.completed(history_df, batch_df, changes_only))
        state |= {row[:2]: row[2:] for row in updates}
        history = history + batch
        owned_at = {row[:2]: row[3] for row in sorted(history, reverse=True)}
        expected = {
            (basket, rule): (
                max(owned_at[basket, item] for item in premise),
                owned_at.get((basket, conclusion)),
            )
            for basket in range(16)
            for rule, premise, conclusion in OFFERS
            if all((basket, item) in owned_at for item in premise)
        }
        assert filter_due_offers(state) == filter_due_offers(expected) != {}


def test_unchanged_suggestion_is_stored_once(spark, corner_shop, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.streaming.feeds.MAX_FILES_PER_BATCH", 1)
    for month in (5, 6):
        landing_file = tmp_path / "in" / "sale_details" / f"{month}.parquet"
        event_time = utc(2025, month, 1)
        shops.write_table(landing_file, "sale_details", [(1, 2, "B", 1, event_time)])
        os.utime(landing_file, (event_time.timestamp(),) * 2)
    folders = str(tmp_path / "state"), str(tmp_path / "in")
    suggestions = purchases.stream_rule_triggers(spark, corner_shop, *folders)
    assert sorted_rows(suggestions.where("rule_id = 3")) == [
        (1, 3, utc(2025, 5, 1), False)
    ]
    assert (
        spark.read.parquet(f"{folders[0]}/suggestions/*").where("rule_id = 3").count()
        == 1
    )
