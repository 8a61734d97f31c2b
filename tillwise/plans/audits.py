"""Data quality checks for the source tables and the published rule table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.itemsets import has_item, with_item
from tillwise.operators.codes import code_variants
from tillwise.operators.lines import line_outcomes, sale_lines
from tillwise.operators.rule_tables import parse_rule_text
from tillwise.plans.common import Target, open_table, read_rules
from tillwise.sources.shop import Source, read_shop, read_table
from tillwise.workspace import materialize


def line_drop_audit(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Count sale lines by outcome: mined, or the reason they were dropped.

    Overwrites the target quarantine table with the dropped lines and their drop reasons.
    """
    outcomes = materialize(line_outcomes(read_shop(spark, source)))
    open_table(spark, target).replace(outcomes.where("outcome != 'mined'"))
    return outcomes.groupBy("outcome").agg(F.count("*").alias("line_count"))


def live_rule_audit(
    spark: SparkSession, source: Source, published: Target | None = None
) -> DataFrame:
    """List problems in published rules: duplicate, self_rule, unknown_product, missing_time."""
    rules = parse_rule_text(read_rules(spark, source, published))
    first_ids = (
        rules.groupBy("premise", "conclusion").agg(F.min("id").alias("id")).select("id")
    )
    sold_items = materialize(
        read_table(spark, source, "sale_details").select("item_id").distinct()
    )
    rule_items = rules.select(
        "id", F.explode(with_item("premise", "conclusion")).alias("item_id")
    )
    violations = {
        "duplicate": rules.join(first_ids, "id", "left_anti"),
        "self_rule": rules.where(has_item("premise", F.col("conclusion"))),
        "unknown_product": rule_items.join(sold_items, "item_id", "left_anti")
        .select("id")
        .distinct(),
        "missing_time": rules.where("created_at IS NULL OR updated_at IS NULL"),
    }
    problems = (
        df.select("id", F.lit(name).alias("problem")) for name, df in violations.items()
    )
    return reduce(DataFrame.unionByName, problems)


def product_catalog_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find product codes that were sold under more than one description or category."""
    shop = read_shop(spark, source)
    stock_id = F.col("stock_id").alias("id")
    product_lines = sale_lines(shop).where("product_id IS NOT NULL")
    grouped_lines = product_lines.groupBy("product_id", "category", stock_id)
    return (
        grouped_lines.count()
        .join(shop.inventory_master, "id")
        .groupBy("product_id")
        .agg(
            F.count_distinct("description_1").alias("descriptions"),
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.sum("count").alias("line_count"),
        )
        .where("descriptions > 1 OR size(categories) > 1")
    )


def item_code_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find product codes that differ only in case or padding, with their canonical spelling."""
    return code_variants(read_table(spark, source, "sale_details"))
