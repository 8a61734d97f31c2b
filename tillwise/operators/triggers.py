"""Detect when incrementally updated baskets first contain a rule's premise and its conclusion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import SLICE_SIZE, Baskets
from tillwise.operators.containment import with_rarest_product, containment_join
from tillwise.operators.ranking import number_rows
from tillwise.operators.shuffles import (
    GroupedLists,
    broadcast_if_small,
    repartition_by_load,
    filter_by_keys,
)
from tillwise.workspace import materialize

# Maximum number of holdings, or of offers, collected into a single row.
LIST_SIZE = 4 * SLICE_SIZE

# A batch below this fraction of the existing rows looks up its baskets to avoid a full scan.
_SMALL_BATCH_RATIO = 0.25

_TRIGGER_COLUMNS = ("basket", "rule_id", "triggered_at", "bought_at")


def is_suggestion_due(triggered_at: Column, bought_at: Column) -> Column:
    """Return whether the premise was completed while the conclusion had not yet been bought."""
    return triggered_at.isNotNull() & (bought_at.isNull() | (bought_at > triggered_at))


class TriggerEvaluator:
    """Evaluates baskets against offers: ``rule_id``, ``itemset`` to match and ``product_id``."""

    def __init__(self, offers: DataFrame) -> None:
        self._offers = materialize(offers)
        self._lists = GroupedLists(self._offers, "itemset", ["rule_id"])

    def completed(
        self, existing: DataFrame, batch: DataFrame, changes_only: bool
    ) -> DataFrame:
        """Return ``triggered_at`` and ``bought_at`` per triggered rule for baskets in ``batch``.

        Both inputs are holdings, and the earliest ``owned_at`` is used. With ``changes_only``, a
        row may be omitted if it does not change the suggestions due from ``existing`` alone.
        """
        batch_count = batch.count()
        existing_count = existing.count()
        if batch_count < _SMALL_BATCH_RATIO * existing_count:
            existing = materialize(filter_by_keys(existing, batch, "basket"))
            existing_count = existing.count()
        holdings = existing.selectExpr("*", "false AS is_new")
        holdings = holdings.unionByName(batch.selectExpr("*", "true AS is_new"))
        basket_sizes = holdings.groupBy("basket").agg(
            F.count("*").alias("size"), _any_new()
        )
        large_baskets = materialize(basket_sizes.where(F.col("size") > LIST_SIZE))
        small_rows = holdings.join(
            broadcast_if_small(large_baskets), "basket", "left_anti"
        )
        small_rows = repartition_by_load(
            small_rows, 4 * (batch_count + existing_count), "basket"
        )
        triggers = _judged(small_rows, self._bundles(Baskets(batch)))
        if changes_only:
            is_due, was_due = (
                is_suggestion_due(
                    F.col(f"{state}.triggered_at"), F.col(f"{state}.bought_at")
                )
                for state in ("now", "before")
            )
            triggers = triggers.where((is_due | was_due) & ~F.expr("now <=> before"))
        triggers = triggers.select("basket", "rule_id", "now.*").where(
            "triggered_at IS NOT NULL"
        )
        if large_baskets.where("is_new").isEmpty():
            return triggers
        large_rows = holdings.join(
            broadcast_if_small(large_baskets.where("is_new")), "basket", "left_semi"
        )
        return triggers.unionByName(self._probed(large_rows))

    def _bundles(self, baskets: Baskets) -> DataFrame:
        """Group offers into bounded chunks, keyed by the rarest product of their premise."""
        anchors = with_rarest_product(self._lists.groups, baskets).toDF(
            "itemset", "anchor"
        )
        numbered = number_rows(
            self._offers.join(anchors, "itemset"), ["anchor", "rule_id"], "slot"
        )
        offer = F.expr(
            "struct(rule_id, product_id, array_remove(itemset, anchor) AS others)"
        )
        grouped = numbered.groupBy("anchor", F.floor(F.col("slot") / LIST_SIZE))
        chunks = grouped.agg(F.collect_list(offer).alias("offers"))
        return chunks.select(
            "anchor", "offers.rule_id", "offers.product_id", "offers.others"
        )

    def _probed(self, holdings: DataFrame) -> DataFrame:
        """Find triggered rules using joins, for baskets too large to collect into a single row."""
        baskets = Baskets.of(
            holdings, "basket", details={"owned_at": F.min("owned_at")}
        )
        matches = containment_join(self._lists.groups, baskets, latest="owned_at")
        conclusions = baskets.holdings.selectExpr(
            "basket", "product_id", "owned_at AS bought_at"
        )
        triggered = self._lists.join(
            matches.withColumnRenamed("owned_at", "triggered_at")
        )
        return triggered.join(conclusions, ["basket", "product_id"], "left").select(
            *_TRIGGER_COLUMNS
        )


def _any_new() -> Column:
    return F.bool_or("is_new").alias("is_new")


def _judged(holdings: DataFrame, offer_chunks: DataFrame) -> DataFrame:
    """Compute the trigger and purchase times of each basket's candidate offers.

    ``now`` includes the basket's new rows and ``before`` excludes them. Offers are joined to a
    basket in chunks and evaluated against its map of holdings.
    """
    times = F.expr(
        "struct(min(owned_at) AS now, min(if(is_new, NULL, owned_at)) AS before)"
    )
    times_by_product = F.map_from_entries(
        F.collect_list(F.struct("product_id", "times"))
    )
    updated_baskets = (
        holdings.groupBy("basket", "product_id")
        .agg(times.alias("times"), _any_new())
        .groupBy("basket")
        .agg(times_by_product.alias("held"), _any_new())
        .where("is_new")
    )

    def build_state_sql(state: str) -> str:
        premise_times = (
            f"transform(array_append(others, anchor), item -> held[item].{state})"
        )
        triggered_at = f"if(exists({premise_times}, at -> at IS NULL), NULL, array_max({premise_times}))"
        bought_at = f"held[product_id].{state}"
        return f"struct({triggered_at} AS triggered_at, {bought_at} AS bought_at) AS {state}"

    states_sql = (
        f"inline(array(struct({build_state_sql('now')}, {build_state_sql('before')})))"
    )
    return (
        updated_baskets.select("basket", F.explode(F.map_keys("held")).alias("anchor"))
        .join(offer_chunks.hint("merge"), "anchor")
        .join(updated_baskets.hint("merge"), "basket")
        .selectExpr(
            "basket",
            "anchor",
            "held",
            "inline(arrays_zip(rule_id, product_id, others))",
        )
        .selectExpr("basket", "rule_id", states_sql)
    )
