"""Incrementally maintain exact pair rules by generating pairs only for new purchases.

The state stores hit counts for a subset of pairs. Pairs that were at least halfway to the
confidence threshold at the last full recompute have *exact* counts. Any other pair had at most its
premise's ``ceiling`` hits at that point, and its stored count covers only the hits since. Such a
pair is recounted, from the baskets of its rarer product, only when the ceiling plus the stored
count could meet the threshold. Each table stores a run's changes as a new part.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.baskets import SLICE_SIZE, Baskets, aggregate_holdings
from tillwise.operators.pairs import (
    pairs_reaching,
    rarity_sort_key,
    shared_baskets,
    with_totals,
)
from tillwise.operators.shuffles import rebalance_for_join, salted_join, filter_by_keys
from tillwise.sources.folder_table import FolderTable, KeyedTable, newest
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import (
    map_concurrently,
    materialize,
    scratch_scope,
    run_concurrently,
)

# Above this many new pairs per saved holding, a full recompute beats an incremental update.
RECOMPUTE_THRESHOLD = 8

_PAIR_KEYS = ["premise", "conclusion"]
_HITS_SCHEMA = "premise string, conclusion string, hits bigint"


class _IncrementalBatch(NamedTuple):
    """A run's affected holdings, their basket sizes and the estimated number of new pairs."""

    touched: DataFrame
    sizes: DataFrame
    new_pairs: int


class RuleTable(KeyedTable):
    """Rules keyed by premise and conclusion. Upserting a null confidence deletes the rule."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_funcs = {"hits": newest, "confidence": newest}
        super().__init__(spark, path, f"{_HITS_SCHEMA}, confidence double", merge_funcs)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the active rules at version ``as_of``, defaulting to the latest version."""
        return super().read(as_of).where("confidence IS NOT NULL")


class IncrementalRules:
    """A rule table and its supporting state, stored under ``path`` and updated on each run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self.rules = RuleTable(spark, f"{path}/rules")
        self._holdings = FolderTable(spark, f"{path}/holdings", sorted_by="basket")
        self._products = KeyedTable(
            spark,
            f"{path}/products",
            "product_id string, line_count bigint, buyers bigint, ceiling bigint",
            dict.fromkeys(("line_count", "buyers", "ceiling"), F.sum),
        )
        merge_funcs = {"hits": F.sum, "is_exact": F.bool_or}
        self._tallies = KeyedTable(
            spark, f"{path}/tallies", f"{_HITS_SCHEMA}, is_exact boolean", merge_funcs
        )
        self._spark = spark
        self._thresholds = thresholds

    def advance(self, purchases_df: DataFrame, run_id: int) -> None:
        """Ingest one run's new purchases and publish the rules for all purchases to date.

        Each run starts from the last published state, so retrying a completed or partial run
        is idempotent.
        """
        last_run_id = self.rules.version()
        if last_run_id is not None and run_id <= last_run_id:
            return
        if last_run_id is not None and run_id != last_run_id + 1:
            raise ValueError(f"Run {run_id} cannot follow run {last_run_id}")
        with scratch_scope(self._spark):
            incoming_df = materialize(aggregate_holdings(purchases_df))
            if last_run_id is None:
                self._mine_afresh(incoming_df.withColumn("is_new", F.lit(True)), run_id)
                return
            saved_df = self._holdings.read(last_run_id)
            load, saved_count = run_concurrently(
                self._spark, lambda: _load(saved_df, incoming_df), saved_df.count
            )
            if load.new_pairs > RECOMPUTE_THRESHOLD * saved_count:
                self._mine_afresh(load.touched, run_id)
            else:
                self._add(load, run_id)
        for table in (self._holdings, self._products, self._tallies):
            table.tidy(run_id)

    def _mine_afresh(self, affected_holdings_df: DataFrame, run_id: int) -> None:
        min_hits = self._thresholds.hits_needed(F.col("buyers"))
        # Single-hit pairs are too common to track exactly, unless one hit is enough for a rule.
        tracking_threshold = F.least(
            min_hits, F.greatest(F.lit(2), F.ceil(min_hits / 2))
        )
        previous_df = self._products.read_or_empty(run_id - 1)
        totals_df = _sum_by_product(
            previous_df.unionByName(_product_changes(affected_holdings_df))
        )
        run_concurrently(
            self._spark,
            lambda: self._save_holdings(affected_holdings_df, run_id),
            lambda: self._products.replace(
                totals_df.withColumn("ceiling", tracking_threshold - 1), run_id
            ),
        )
        baskets = Baskets(self._holdings.read())
        baskets.products = self._products.read()
        tracked_df = materialize(
            self._judged(pairs_reaching(baskets, tracking_threshold))
        )
        self._tallies.replace(
            tracked_df.selectExpr(*_PAIR_KEYS, "hits", "true AS is_exact"), run_id
        )
        self.rules.replace(tracked_df.where("confidence IS NOT NULL"), run_id)

    def _add(self, load: _IncrementalBatch, run_id: int) -> None:
        changes_df = _sum_by_product(_product_changes(load.touched))
        pairs_df, *_ = run_concurrently(
            self._spark,
            lambda: self._affected(
                load, self._changed_products(changes_df, run_id), run_id
            ),
            lambda: self._save_holdings(load.touched, run_id),
            lambda: self._products.upsert(changes_df.where("line_count > 0"), run_id),
        )
        candidates_df = pairs_df.where("is_doubtful")
        candidate_holdings_df = _candidate_holdings(
            candidates_df, self._holdings.read()
        )
        recounted_df = (
            shared_baskets(candidates_df, candidate_holdings_df)
            .groupBy(*pairs_df.columns)
            .count()
        )
        count_updates = {
            "added": F.expr("added + count - hits"),
            "hits": F.col("count"),
        }
        recounted_df = recounted_df.withColumns(
            {**count_updates, "is_exact": F.lit(True)}
        ).drop("count")
        pairs_df = pairs_df.where("NOT is_doubtful").unionByName(
            materialize(recounted_df)
        )
        increments_df = pairs_df.where("added > 0").selectExpr(
            *_PAIR_KEYS, "added AS hits", "is_exact"
        )
        self._tallies.upsert(increments_df, run_id)
        self.rules.upsert(self._judged(pairs_df.where("is_exact")), run_id)

    def _changed_products(self, changes_df: DataFrame, run_id: int) -> DataFrame:
        """Return updated totals, flagging new seeds (``seeded``) and buyer growth (``grew``)."""
        previous_df = self._products.read(run_id - 1).selectExpr(
            "*", "line_count AS old_lines", "buyers AS old_buyers"
        )
        is_seed = self._thresholds.is_seed
        return _sum_by_product(
            previous_df.unionByName(changes_df, allowMissingColumns=True)
        ).select(
            *changes_df.columns,
            (is_seed(F.col("line_count")) & ~is_seed(F.col("old_lines"))).alias(
                "seeded"
            ),
            F.expr("buyers > old_buyers AS grew"),
        )

    def _affected(
        self, load: _IncrementalBatch, products_df: DataFrame, run_id: int
    ) -> DataFrame:
        """Return pair counts with ``added`` hits, plus exact counts whose rule may have changed."""
        products_df, affected_premises_df, new_seeds_df = map_concurrently(
            self._spark,
            materialize,
            [
                products_df,
                load.touched.selectExpr("product_id AS premise").distinct(),
                products_df.where("seeded").selectExpr("product_id AS conclusion"),
            ],
        )
        saved_df = self._tallies.upserts(run_id - 1)
        new_seed_pairs_df = saved_df.join(new_seeds_df, "conclusion", "semi").join(
            affected_premises_df, "premise", "anti"
        )
        saved_df = saved_df.join(affected_premises_df, "premise", "semi").unionByName(
            new_seed_pairs_df
        )
        saved_df = saved_df.withColumn("added", F.lit(0))
        new_hits_df = _new_hits(load).selectExpr(
            "*", "1L AS hits", "false AS is_exact", "1L AS added"
        )
        agg_exprs = (
            "sum(hits) AS hits",
            "sum(added) AS added",
            "any(is_exact) AS is_exact",
        )
        pair_counts_df = (
            saved_df.unionByName(new_hits_df)
            .groupBy(*_PAIR_KEYS)
            .agg(*map(F.expr, agg_exprs))
        )
        change_predicate = "premise_grew OR premise_seeded OR conclusion_seeded"
        max_hits = F.col("hits") + F.col("premise_ceiling")
        may_qualify = self._thresholds.is_confident(max_hits, F.col("premise_buyers"))
        return materialize(
            with_totals(pair_counts_df, products_df, ["conclusion", "premise"])
            .where(f"added > 0 OR is_exact AND ({change_predicate})")
            .withColumn("is_exact", F.expr("is_exact OR premise_ceiling = 0"))
            .withColumn("is_doubtful", ~F.col("is_exact") & may_qualify)
        )

    def _save_holdings(self, affected_holdings_df: DataFrame, run_id: int) -> None:
        self._holdings.append(
            affected_holdings_df.where("is_new").select("basket", "product_id"), run_id
        )

    def _judged(self, pair_counts_df: DataFrame) -> DataFrame:
        """Compute confidence from exact pair counts, or null where the thresholds are not met."""
        hits = F.col("hits")
        buyers = F.col("premise_buyers")
        line_counts = F.col("premise_line_count"), F.col("conclusion_line_count")
        confidence = F.when(
            self._thresholds.pair_holds(hits, buyers, *line_counts), hits / buyers
        )
        return pair_counts_df.select(
            *_PAIR_KEYS, "hits", confidence.alias("confidence")
        )


def _load(saved_df: DataFrame, incoming_df: DataFrame) -> _IncrementalBatch:
    existing_df = filter_by_keys(saved_df, incoming_df, "basket").withColumn(
        "line_count", F.lit(0)
    )
    # Saved holdings have a line count of 0, so a positive minimum indicates a first purchase.
    is_new_agg = {"is_new": F.min("line_count") > 0}
    affected_holdings_df = materialize(
        aggregate_holdings(
            existing_df.unionByName(incoming_df), "basket", details=is_new_agg
        )
    )
    sizes_df = affected_holdings_df.groupBy("basket").agg(
        F.count("*").alias("size"), F.count_if("is_new").alias("new")
    )
    return _IncrementalBatch(
        affected_holdings_df,
        sizes_df,
        sizes_df.selectExpr("zeroifnull(sum(double(size) * new))").first()[0],
    )


def _candidate_holdings(pairs_df: DataFrame, holdings_df: DataFrame) -> DataFrame:
    """Return the holdings of all baskets that contain the rarer product of any pair."""
    rarer_product = F.least(rarity_sort_key("premise"), rarity_sort_key("conclusion"))[
        "product_id"
    ].alias("product_id")
    buyers_df = filter_by_keys(
        holdings_df, pairs_df.select(rarer_product), "product_id"
    )
    return filter_by_keys(holdings_df, buyers_df, "basket")


def _new_hits(load: _IncrementalBatch) -> DataFrame:
    """Return one row per ordered pair for each basket that contains it for the first time."""
    changed_baskets_df = load.sizes.where("new > 0")
    slices_df = changed_baskets_df.select(
        "basket", F.ceil(F.col("size") / SLICE_SIZE).alias("slices")
    )
    items_df = load.touched.join(rebalance_for_join(slices_df), "basket")
    new_items_df = items_df.where("is_new").selectExpr(
        "basket", "slices", "product_id AS a"
    )
    all_items_df = items_df.selectExpr("basket", "slices", "product_id AS b", "is_new")
    pairs_df = salted_join(new_items_df, all_items_df, "basket", "b").where(
        "NOT is_new OR a < b"
    )
    return pairs_df.selectExpr("stack(2, a, b, b, a) AS (premise, conclusion)")


def _product_changes(affected_holdings_df: DataFrame) -> DataFrame:
    return affected_holdings_df.selectExpr(
        "product_id", "line_count", "bigint(is_new) AS buyers", "0L AS ceiling"
    )


def _sum_by_product(rows: DataFrame) -> DataFrame:
    """Group by ``product_id`` and sum all remaining columns."""
    metric_cols = (col_name for col_name in rows.columns if col_name != "product_id")
    return rows.groupBy("product_id").agg(
        *(F.sum(col_name).alias(col_name) for col_name in metric_cols)
    )
