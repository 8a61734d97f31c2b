"""Encode short purchase histories as arrays of product codes and extract sequences from them.

A ``tail`` lists codes in purchase order, with a 0 delimiter after each timestamp. A row with a
``path`` represents a history that matches that prefix, and its tail holds the remaining suffix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.projections import ascending, once
from tillwise.operators.shuffles import MAX_BROADCAST_ROWS, repartition_by_load
from tillwise.workspace import materialize

_SUFFIX_EXPR = "slice(tail, int(array_position(tail, code)), size(tail))"

# The distinct codes in a tail, and the suffix after the first purchase of ``code``.
DISTINCT_CODES_EXPR = "array_except(tail, array(0))"
LATER_CODES_EXPR = (
    f"slice({_SUFFIX_EXPR}, int(array_position({_SUFFIX_EXPR}, 0)) + 1, size(tail))"
)


def encode_histories(purchases: DataFrame, codes: DataFrame, load: int) -> DataFrame:
    """Build the ``tail`` of each ``basket`` that has encoded products at multiple timestamps."""
    encoded = purchases.join(codes, "product_id").select("basket", "bought_at", "code")
    entries_expr = """transform(bought, (one, i) -> CASE
        WHEN get(bought, i + 1).bought_at IS DISTINCT FROM one.bought_at THEN array(one.code, 0)
        WHEN get(bought, i + 1).code != one.code THEN array(one.code)
        ELSE array() END)"""
    return (
        repartition_by_load(encoded, 4 * load, "basket")
        .groupBy("basket")
        .agg(ascending(F.struct("bought_at", "code")).alias("bought"))
        .where("bought[0].bought_at < element_at(bought, -1).bought_at")
        .selectExpr("basket", f"flatten({entries_expr}) AS tail")
    )


def filter_codes(histories: DataFrame, condition: str) -> DataFrame:
    """Filter tails by a SQL ``condition`` on ``code``, keeping rows with two or more timestamps."""
    filtered_tail = F.expr(f"filter(tail, code -> code = 0 OR {condition})")
    compacted_tail = F.expr(
        "filter(tail, (code, i) -> code != 0 OR get(tail, i - 1) != 0)"
    )
    return (
        histories.withColumn("tail", once(filtered_tail))
        .withColumn("tail", once(compacted_tail))
        .where("array_position(tail, 0) < size(tail)")
    )


def extended(histories: DataFrame) -> DataFrame:
    """Extend each ``path`` with every distinct code in its ``tail``, at its first occurrence."""
    exploded = histories.selectExpr("*", f"explode({DISTINCT_CODES_EXPR}) AS code")
    return exploded.selectExpr(
        "concat(path, array(code)) AS path", f"{LATER_CODES_EXPR} AS tail"
    )


def split_last_code(sequences: DataFrame) -> DataFrame:
    """Split each sequence into its prefix (``path``) and its last code (``next``)."""
    return sequences.selectExpr(
        "slice(path, 1, size(path) - 1) AS path", "element_at(path, -1) AS next"
    )


def filter_to_extensions(histories: DataFrame, sequences: DataFrame) -> DataFrame:
    """Keep the tail codes that extend each ``path`` to one of the materialized ``sequences``."""
    extensions = (
        split_last_code(sequences)
        .groupBy("path")
        .agg(F.collect_list("next").alias("allowed"))
    )
    # Choose the join strategy by total array length, since a few paths may have many extensions.
    join_strategy = "broadcast" if sequences.count() <= MAX_BROADCAST_ROWS else "merge"
    joined = histories.join(materialize(extensions).hint(join_strategy), "path")
    joined = joined.withColumn("allowed", once(F.array_intersect("allowed", "tail")))
    return filter_codes(joined, "array_contains(allowed, code)").drop("allowed")


def with_products(sequences: DataFrame, codes: DataFrame) -> DataFrame:
    """Decode materialized paths into ``products``, using one lookup map per rarest code."""
    with_pivot = sequences.withColumn("pivot", F.array_min("path"))
    used_codes = with_pivot.select("pivot", F.explode("path").alias("code")).distinct()
    product_map = F.map_from_entries(
        F.collect_list(F.struct("code", "product_id"))
    ).alias("names")
    lookups = materialize(
        used_codes.join(codes, "code").groupBy("pivot").agg(product_map)
    )
    products = F.expr("transform(path, code -> names[code]) AS products")
    return with_pivot.join(lookups, "pivot").select(products, "support")
