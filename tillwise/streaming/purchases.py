"""Streaming jobs that join incoming sale lines with the other, static sales tables.

Sale lines are read from Parquet files in ``<landing>/sale_details``. If no landing folder is given,
the source table is replayed. Each job stores its tables and checkpoint under the target and returns
the state after the last micro-batch. No watermark is set because late data must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import week_start
from tillwise.operators.baskets import aggregate_holdings, product_lists
from tillwise.operators.incremental import IncrementalRules
from tillwise.operators.lines import count_lines, facts, purchases, sale_lines
from tillwise.operators.mining import sales_sort_order
from tillwise.operators.ranking import top_n_per_group
from tillwise.operators.rule_tables import rules_to_offers
from tillwise.operators.triggers import TriggerEvaluator, is_suggestion_due
from tillwise.plans.common import Target, resolve_output_folder, read_rules
from tillwise.sources.folder_table import (
    FolderTable,
    KeyedTable,
    MergeAggregates,
    newest,
)
from tillwise.sources.shop import Source, read_shop
from tillwise.streaming.feeds import process_batches, read_table_stream
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import materialize

BatchAggregator = Callable[[DataFrame], DataFrame]


class PurchaseStream:
    """A stream of sale lines, joined with the static sales tables to produce purchases."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | None,
        landing: str | None,
    ) -> None:
        self.folder = resolve_output_folder(spark, target)
        stream_df = read_table_stream(
            spark, source, "sale_details", self.folder, landing
        )
        self._shop = read_shop(spark, source, sale_details=stream_df)

    def table(
        self,
        name: str,
        aggregator: BatchAggregator,
        merge_aggs: MergeAggregates,
        sorted_by: str | None = None,
    ) -> KeyedTable:
        """Return the keyed table ``name``, deriving its schema from the ``aggregator`` output."""
        template_df = aggregator(purchases(sale_lines(self._shop)))
        path = f"{self.folder}/{name}"
        return KeyedTable(
            template_df.sparkSession, path, template_df.schema, merge_aggs, sorted_by
        )

    def keep_current(
        self, name: str, aggregator: BatchAggregator, merge_aggs: MergeAggregates
    ) -> DataFrame:
        """Aggregate and upsert each micro-batch into the table ``name``, then return its rows."""
        table = self.table(name, aggregator, merge_aggs)

        def upsert_batch(purchases_df: DataFrame, batch_id: int) -> None:
            table.upsert(aggregator(purchases_df), batch_id)

        self.each_batch(upsert_batch, table)
        return table.read_or_empty()

    def each_batch(
        self, handler: Callable[[DataFrame, int], None], *tables: FolderTable
    ) -> None:
        """Pass each micro-batch's purchases and ID to ``handler``, which writes to ``tables``.

        Joins run on the micro-batch rather than the stream so that Spark can handle key skew.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                purchases(sale_lines(self._shop._replace(sale_details=batch_df))),
                batch_id,
            )

        process_batches(self._shop.sale_details, self.folder, process_batch, tables)


def stream_purchase_facts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Incrementally update the purchase fact table from the sale line stream."""
    stream = PurchaseStream(spark, source, target, landing)
    return stream.keep_current("facts", facts, {"line_count": F.sum})


def stream_customer_baskets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's basket from the sale line stream.

    The table is keyed by customer and product to avoid rewriting a large basket for each new line.
    """

    def aggregate_basket_updates(purchases_df: DataFrame) -> DataFrame:
        return aggregate_holdings(
            purchases_df, details={"last_booked": F.max("created_at")}
        )

    stream = PurchaseStream(spark, source, target, landing)
    merge_aggs = {"line_count": F.sum, "last_booked": F.max}
    holdings_df = stream.keep_current("baskets", aggregate_basket_updates, merge_aggs)
    agg_exprs = {name: agg_func(name) for name, agg_func in merge_aggs.items()}
    return product_lists(holdings_df, agg_exprs).withColumnRenamed(
        "basket", "customerid"
    )


def stream_rule_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    landing: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Incrementally update the rule table from the sale line stream, adding and removing rules."""
    stream = PurchaseStream(spark, source, target, landing)
    state = IncrementalRules(spark, stream.folder, thresholds)
    stream.each_batch(state.advance, state.rules)
    return state.rules.read_or_empty()


def stream_weekly_bestsellers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    landing: str | None = None,
    count: int = 5,
) -> DataFrame:
    """Track each week's best sellers, updating past weeks when late data arrives.

    Purchases are assigned to weeks by sale date. Weeks start on Sunday, UTC.
    """

    def aggregate_weekly_sales(purchases_df: DataFrame) -> DataFrame:
        dated_df = purchases_df.where("sale_date IS NOT NULL")
        return count_lines(
            dated_df, week_start("sale_date").alias("week_start"), "product_id"
        )

    stream = PurchaseStream(spark, source, target, landing)
    counts_df = stream.keep_current(
        "weekly_sales", aggregate_weekly_sales, {"line_count": F.sum}
    )
    bestsellers_df = top_n_per_group(counts_df, "week_start", sales_sort_order(), count)
    return bestsellers_df.select("week_start", "position", "product_id", "line_count")


def stream_rule_triggers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    landing: str | None = None,
    published: Target | None = None,
) -> DataFrame:
    """Emit suggestions when customers satisfy a published rule's antecedent, and track conversion.

    Ownership starts at the earliest ``created_at`` for a customer and product. Each micro-batch
    re-evaluates the customers it contains, so late data can backdate or retract a suggestion.
    """

    def aggregate_ownership(purchases_df: DataFrame) -> DataFrame:
        dated_df = purchases_df.where("created_at IS NOT NULL")
        return aggregate_holdings(dated_df, details={"owned_at": F.min("created_at")})

    stream = PurchaseStream(spark, source, target, landing)
    evaluator = TriggerEvaluator(rules_to_offers(read_rules(spark, source, published)))
    ownership_table = stream.table(
        "ownership",
        aggregate_ownership,
        {"line_count": F.sum, "owned_at": F.min},
        "basket",
    )
    columns = (
        "basket",
        "0L AS rule_id",
        "owned_at AS triggered_at",
        "owned_at AS bought_at",
    )
    suggestions_table = stream.table(
        "suggestions",
        lambda purchases_df: aggregate_ownership(purchases_df).selectExpr(*columns),
        {"triggered_at": newest, "bought_at": newest},
    )
    # A previous run may have used different rules, so its results cannot be relied on.
    is_first_run = suggestions_table.version() is None

    def upsert_batch(purchases_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(aggregate_ownership(purchases_df))
        ownership_table.upsert(updates_df, batch_id)
        triggered_df = evaluator.completed(
            ownership_table.upserts(batch_id - 1), updates_df, is_first_run
        )
        suggestions_table.upsert(triggered_df, batch_id)

    stream.each_batch(upsert_batch, ownership_table, suggestions_table)
    due_df = suggestions_table.read_or_empty().where(
        is_suggestion_due(F.col("triggered_at"), F.col("bought_at"))
    )
    return due_df.selectExpr(
        "basket AS customerid",
        "rule_id",
        "triggered_at",
        "bought_at IS NOT NULL AS converted",
    )
