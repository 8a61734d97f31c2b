"""Jobs for weekly incremental rule updates, sales change merges and historical backfills."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import midnight, utc_day
from tillwise.operators.changes import apply_changes, sale_versions
from tillwise.operators.incremental import IncrementalRules
from tillwise.operators.lines import purchases, sale_lines
from tillwise.operators.scenarios import mine_scenario_rules
from tillwise.plans.common import (
    Target,
    open_or_copy_table,
    resolve_output_folder,
    read_purchases,
)
from tillwise.sources.shop import Source, read_shop, read_table
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


def incremental_rule_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    run_no: int = 1,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Merge lines created in ``[since, until)`` into the saved state and publish the rules.

    Performs one weekly run. Omit ``since`` for the initial load, which also includes undated lines.
    The state and the rule table are stored under the target. Returns the rules after this run.
    """
    state = IncrementalRules(spark, resolve_output_folder(spark, target), thresholds)
    return _run_weekly_increment(
        state, read_purchases(spark, source), run_no, since, until
    )


def incremental_rule_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    cutoffs: Sequence[date] = (date(2025, 12, 21), date(2025, 12, 28)),
) -> DataFrame:
    """Catch up on weekly runs: one ending at each cutoff, and one for the remaining lines.

    Runs already applied to the target are skipped. Returns the rules after each run.
    """
    state = IncrementalRules(spark, resolve_output_folder(spark, target), thresholds)
    purchases_df = read_purchases(spark, source)
    periods = enumerate(pairwise([None, *sorted(cutoffs), None]), start=1)
    runs = [
        _run_weekly_increment(state, purchases_df, run_no, *period)
        for run_no, period in periods
    ]
    return reduce(DataFrame.unionByName, runs)


def sale_changes_merge(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Merge the source's inserts, updates and deletes into a stored copy of the sales table.

    Handles out-of-order and duplicate changes. Returns the updated table.
    """
    changes = read_table(spark, source, "sale_changes")
    table = open_or_copy_table(spark, target, source, "sales_master")
    table.replace(apply_changes(table.read(), changes))
    return table.read()


def corrected_rule_changes(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the rules that pending sale changes would add, remove or change in confidence."""
    shop = read_shop(spark, source)
    sales = sale_versions(shop.sales_master, read_table(spark, source, "sale_changes"))
    purchases_df = purchases(sale_lines(shop._replace(sales_master=sales)))
    rules = mine_scenario_rules(
        purchases_df, [F.col("in_old"), F.col("in_new")], thresholds
    )
    return rules.selectExpr(
        "premise",
        "conclusion",
        "scenarios[0].confidence AS old_confidence",
        "scenarios[1].confidence AS new_confidence",
    ).where("old_confidence IS DISTINCT FROM new_confidence")


def weekly_rule_backfill(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    first_sunday: date = date(2025, 10, 5),
    weeks: int = 13,
) -> DataFrame:
    """Backfill weekly runs and return each rule's validity intervals of consecutive Sundays.

    Each run covers undated lines and lines created before its date. All runs are mined in one pass.
    """
    day_offset = F.datediff(utc_day("created_at"), F.lit(first_sunday))
    shop = read_shop(spark, source)
    # Clamp earlier days to -1, as they are equivalent. Offsets take far less join space than timestamps.
    details = shop.sale_details.withColumn("day", F.greatest(day_offset, F.lit(-1)))
    purchases_df = purchases(sale_lines(shop._replace(sale_details=details)))
    run_filters = [F.col("day") < 7 * week for week in range(weeks)]
    active_weeks = F.transform(
        "scenarios", lambda run, week: F.when(run.confidence.isNotNull(), week)
    )
    runs = mine_scenario_rules(purchases_df, run_filters, thresholds)
    rules = runs.withColumn("weeks", F.array_compact(active_weeks))

    def get_boundary_dates(step: int) -> Column:
        boundary_weeks = F.filter(
            "weeks", lambda week: ~F.array_contains("weeks", week + step)
        )
        return F.transform(
            boundary_weeks, lambda week: F.date_add(F.lit(first_sunday), 7 * week)
        )

    intervals = F.arrays_zip(
        get_boundary_dates(-1).alias("first_sunday"),
        get_boundary_dates(1).alias("last_sunday"),
    )
    return rules.select("premise", "conclusion", F.inline(intervals))


def _run_weekly_increment(
    state: IncrementalRules,
    purchases_df: DataFrame,
    run_no: int,
    since: date | None,
    until: date | None,
) -> DataFrame:
    """Apply one period's lines to the state. Predicate pushdown limits the scan to that period."""
    created_at = F.col("created_at")
    if since is not None:
        purchases_df = purchases_df.where(created_at >= midnight(since))
    if until is not None:
        purchases_df = purchases_df.where(
            created_at.isNull() | (created_at < midnight(until))
        )
    state.advance(purchases_df, run_no)
    return state.rules.read(as_of=run_no).select(F.lit(run_no).alias("run_no"), "*")
