"""Product code labels, and normalization of codes that differ in case or padding."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import product_label
from tillwise.operators.shuffles import rebalance_for_join
from tillwise.workspace import materialize


def product_labels(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build each product's ``label`` from the lexicographically first description it sold under.

    Descriptions can be long, so lines are deduplicated by product and stock record before the join.
    """
    label = product_label(F.col("product_id"), F.min("description_1")).alias("label")
    stock_keys = lines.selectExpr("product_id", "stock_id AS id").distinct()
    return stock_keys.join(inventory, "id").groupBy("product_id").agg(label)


def code_variants(details: DataFrame) -> DataFrame:
    """Return each ``item_id`` that has variants, with its ``line_count`` and ``preferred`` variant.

    Codes are variants if they match after trimming spaces and uppercasing ASCII letters. The variant
    with the most lines is preferred, with ties broken by the smallest ``item_id``.
    """
    normalized_code = F.translate(F.trim("item_id"), ascii_lowercase, ascii_uppercase)
    variants = materialize(
        details.where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.count("*").alias("line_count"))
        .withColumn("normal_form", normalized_code)
    )
    preferred = F.min(F.struct(-F.col("line_count"), "item_id"))["item_id"].alias(
        "preferred"
    )
    codes = variants.groupBy("normal_form").agg(
        preferred, F.count("*").alias("spellings")
    )
    duplicate_codes = rebalance_for_join(codes.where("spellings > 1"))
    return variants.join(duplicate_codes, "normal_form").select(
        "item_id", "preferred", "line_count"
    )


def normalise_codes(details: DataFrame) -> DataFrame:
    """Replace each line's ``item_id`` with its preferred variant."""
    corrections = (
        code_variants(details).where("item_id != preferred").drop("line_count")
    )
    joined = details.join(materialize(corrections), "item_id", "left")
    return joined.withColumn("item_id", F.coalesce("preferred", "item_id")).drop(
        "preferred"
    )
