"""Shared job helpers for reading purchases and opening target tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.baskets import Baskets
from tillwise.operators.lines import DELIVERY, purchases, sale_lines
from tillwise.operators.rule_tables import fill_missing_ids
from tillwise.sources.database import DatabaseTable
from tillwise.sources.folder_table import FolderTable
from tillwise.sources.schemas import conform_to_schema
from tillwise.sources.shop import Source, read_shop, read_table
from tillwise.workspace import new_scratch_path

Table = FolderTable | DatabaseTable
Target = str | Table

# Default start date of the holdout period.
HOLDOUT_START = date(2025, 7, 1)

RULE_COLUMNS = ("premise", "conclusion", "hits", "confidence")


def read_purchases(
    spark: SparkSession, source: Source, excluded_category: str = DELIVERY
) -> DataFrame:
    """Read the sale lines that are eligible for mining."""
    return purchases(sale_lines(read_shop(spark, source)), excluded_category)


def read_baskets(spark: SparkSession, source: Source) -> Baskets:
    """Read the full purchase history as one basket per customer."""
    return Baskets.of(read_purchases(spark, source))


def read_carts(spark: SparkSession, source: Source) -> Baskets:
    """Read purchases as one basket per sale."""
    return build_carts(read_purchases(spark, source))


def build_carts(
    purchases_df: DataFrame, details: Mapping[str, Column] | None = None
) -> Baskets:
    """Group purchases into one basket per sale."""
    # Grouping by the join key itself would stop Spark from splitting that join's skewed partitions.
    return Baskets.of(purchases_df, basket=F.col("sale_id") + 0, details=details)


def read_rules(
    spark: SparkSession, source: Source, published: Target | None = None
) -> DataFrame:
    """Read rules from ``published``, or from the source by default, and fill in missing ids."""
    if published is None:
        return fill_missing_ids(read_table(spark, source, "live_rules"))
    return fill_missing_ids(
        conform_to_schema(open_table(spark, published).read(), "live_rules")
    )


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return the target folder, or a scratch folder for a dry run if no target is given."""
    return target or new_scratch_path(spark, "rehearsal")


def open_table(spark: SparkSession, target: Target | None) -> Table:
    """Open the target table, treating a path as a Parquet folder."""
    return (
        target
        if isinstance(target, Table)
        else FolderTable(spark, resolve_output_folder(spark, target))
    )


def open_or_copy_table(
    spark: SparkSession, target: Target | None, source: Source, name: str
) -> Table:
    """Open the target table, initializing a new folder table from the source table ``name``."""
    table = open_table(spark, target)
    if isinstance(table, FolderTable) and table.version() is None:
        table.replace(read_table(spark, source, name))
    return table
