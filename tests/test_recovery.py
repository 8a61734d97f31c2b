"""Test recovery of incremental and streaming jobs that are interrupted and restarted."""

import os
import random
from contextlib import contextmanager

import pytest

from tests import brute_force, shops
from tests.comparison import sorted_rows
from tests.shops import create_purchases_df, utc
from tillwise import FolderTable, Thresholds
from tillwise.operators import incremental
from tillwise.operators.incremental import IncrementalRules
from tillwise.streaming import purchases


@contextmanager
def stopped_after(table: str, version: int):
    """Inject a failure right after the given table version is written; expect the job to raise."""
    original_write = FolderTable._write

    def write_and_fail(self, df, kind, write_version):
        original_write(self, df, kind, write_version)
        if self.path.endswith(f"/{table}") and write_version == version:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(FolderTable, "_write", write_and_fail)
        yield


def test_late_arriving_line_retracts_suggestion(spark, corner_shop, tmp_path):
    def ingest_file(name, *lines):
        landing_file = tmp_path / "landing" / "sale_details" / name
        shops.write_table(landing_file, "sale_details", lines)
        mtime = max(line[-1] for line in lines).timestamp()
        os.utime(landing_file, (mtime, mtime))
        folders = str(tmp_path / "state"), str(tmp_path / "landing")
        suggestions = purchases.stream_rule_triggers(spark, corner_shop, *folders)
        return sorted_rows(suggestions.where("rule_id = 3"))

    triggered_at = utc(2025, 5, 1)
    first = ingest_file(
        "1.parquet", (1, 2, "B", 1, triggered_at), (1, 1, "A", 1, utc(2025, 6, 1))
    )
    assert first == [(1, 3, triggered_at, True)]
    assert ingest_file("2.parquet", (2, 1, "A", 1, triggered_at)) == []


def test_incremental_rules_match_full_recompute(spark, tmp_path):
    rng = random.Random(5)
    weeks = [
        {customer: rng.choices("AAABBCDEFG", k=2) for customer in range(40)}
        | {50: "XY", 51: "VW"},
        {customer: "G" for customer in range(0, 40, 7)} | {50: "X", 51: "VW"},
        {customer: "G" for customer in range(25)} | {52: "V", 53: "V"},
    ]
    history: dict[int, list[str]] = {}
    for run_no, week in enumerate(weeks, 1):
        batch_df = create_purchases_df(spark, week)
        if run_no == 2:
            with stopped_after("products", run_no):
                IncrementalRules(spark, str(tmp_path)).advance(batch_df, run_no)
        state = IncrementalRules(spark, str(tmp_path))
        state.advance(batch_df, run_no)
        state.advance(batch_df, run_no)

        for customer, products in week.items():
            history.setdefault(customer, []).extend(products)
        expected = [(*premise, *rest) for premise, *rest in brute_force.rules(history)]
        assert (
            sorted_rows(state.rules.read(), "premise", "conclusion", "hits") == expected
        )

    with pytest.raises(ValueError, match="cannot follow"):
        state.advance(batch_df, run_no + 2)


@pytest.mark.parametrize("thresholds", [Thresholds(), Thresholds(3, 0.3)])
def test_incremental_runs_pair_only_updated_baskets(
    spark, tmp_path, monkeypatch, thresholds
):
    rng = random.Random(6)
    products = "AAAABBCDEFGHIJKLMNOP"
    history = {customer: rng.choices(products, k=3) for customer in range(70)} | {
        99: ["X", "Y"]
    }
    state = IncrementalRules(spark, str(tmp_path), thresholds)
    state.advance(create_purchases_df(spark, history), 0)

    input_counts, new_hits = [], incremental._new_hits
    monkeypatch.delattr(incremental, "pairs_reaching")
    monkeypatch.setattr(
        incremental,
        "_new_hits",
        lambda load: input_counts.append(load.touched.count()) or new_hits(load),
    )
    for run_no in range(1, 5):
        week = {
            customer: rng.sample("CDEFYZ", 3) for customer in rng.sample(range(80), 6)
        }
        if run_no == 3:
            with stopped_after("tallies", run_no):
                state.advance(create_purchases_df(spark, week), run_no)
        state.advance(create_purchases_df(spark, week), run_no)
        for customer, items in week.items():
            history.setdefault(customer, []).extend(items)
        expected = brute_force.rules(
            history, thresholds.min_support, thresholds.min_confidence
        )
        buyers = brute_force.support_counts(history, 1)
        assert sorted_rows(state.rules.read()) == [
            (premise, conclusion, hits, hits / buyers[(premise,)])
            for (premise,), conclusion, hits in expected
        ]
        assert input_counts[-1] == sum(len(set(history[customer])) for customer in week)
