"""Jobs that export sale lines, facts and rules to files, and mine rules from a facts snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import parse_premise, rule_line
from tillwise.operators.baskets import Baskets
from tillwise.operators.mining import mine_pair_rules
from tillwise.operators.rule_tables import build_lookup_feed
from tillwise.plans.common import (
    Target,
    open_or_copy_table,
    resolve_output_folder,
    read_rules,
)
from tillwise.plans.publishing import refresh_rule_table
from tillwise.plans.sales import purchase_facts, sale_extract
from tillwise.sources.folder_table import FolderTable
from tillwise.sources.formats import CSV, TEXT
from tillwise.sources.plain_folder import export
from tillwise.sources.shop import Source
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import materialize

# Read customer ids as strings, which keeps them distinct whether the source type is numeric or text.
FACTS_SNAPSHOT_SCHEMA = "customerid string, product_id string, category string, order_id string, line_count bigint"


def extract_csv_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export all sale lines, unfiltered, to CSV and return the exported data.

    Nulls, empty strings, padding, quotes and line breaks all round-trip. Files are written directly
    to the target folder and overwritten on rerun.
    """
    return export(
        sale_extract(spark, source), resolve_output_folder(spark, target), CSV
    )


def rule_table_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    published: Target | None = None,
) -> DataFrame:
    """Export the published rule table to CSV, ordered by id, and return the exported data."""
    rules = read_rules(spark, source, published)
    return export(rules.orderBy("id"), resolve_output_folder(spark, target), CSV)


def rule_feed_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    published: Target | None = None,
) -> DataFrame:
    """Export the published rules as a CSV lookup feed with one row of suggestions per premise."""
    feed = build_lookup_feed(read_rules(spark, source, published))
    return export(feed, resolve_output_folder(spark, target), CSV)


def published_rule_feed(
    spark: SparkSession,
    source: Source,
    target: Target | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    feed_folder: str | None = None,
) -> DataFrame:
    """Refresh the rule table and its lookup feed, and return the feed before and after."""
    table = open_or_copy_table(spark, target, source, "live_rules")
    folder = resolve_output_folder(spark, feed_folder)

    def export_feed(stage: str) -> DataFrame:
        feed = rule_feed_export(spark, source, folder, table)
        return feed.select(F.lit(stage).alias("stage"), "*")

    previous_feed = materialize(export_feed("before"))
    refresh_rule_table(spark, source, table, thresholds)
    return previous_feed.unionByName(export_feed("after"))


def rule_text_lines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    published: Target | None = None,
) -> DataFrame:
    """Write the published rules as text lines of the form ``[a, b],c``, ordered by id.

    Returns each rule id with its formatted line.
    """
    line = rule_line(parse_premise("if_bought"), F.col("then_also")).alias("rule_line")
    lines = read_rules(spark, source, published).select("id", line)
    export(lines.orderBy("id").drop("id"), resolve_output_folder(spark, target), TEXT)
    return lines


def facts_snapshot_resume(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Mine rules from a CSV snapshot of the purchase facts, creating the snapshot if it is missing.

    Once the target has a complete snapshot, thresholds can be tuned without rereading the source.
    A partially written snapshot is treated as missing.
    """
    snapshot = FolderTable(
        spark, resolve_output_folder(spark, target), CSV, FACTS_SNAPSHOT_SCHEMA
    )
    if snapshot.version() is None:
        snapshot.replace(purchase_facts(spark, source))
    rules = mine_pair_rules(Baskets.of(snapshot.read()), thresholds)
    return rules.select("premise", "conclusion", "hits", "misses", "confidence")
