"""Prefix projections of baskets, for counting longer itemsets without a row per itemset and basket.

Each product gets a ``code`` in ascending order of frequency. A *projection* represents ``weight``
baskets that contain the prefix ``stem``, and its ``tail`` lists their later codes that are still
candidates. Identical projections are merged, so the many baskets of best sellers produce few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import Baskets
from tillwise.operators.ranking import SortOrder, number_rows
from tillwise.operators.shuffles import repartition_by_load, rebalance_for_join


def assign_rarity_codes(
    products: DataFrame, order_by: SortOrder = ("buyers", "product_id")
) -> DataFrame:
    """Materialize ``products`` with a 1-based ``code``, cast to a 32-bit integer if it fits."""
    numbered = number_rows(products, order_by, "code")
    code_type = "int" if numbered.count() < 2**31 else "long"
    return numbered.withColumn("code", F.col("code").cast(code_type))


def build_product_codes(baskets: Baskets, product_ids: DataFrame) -> DataFrame:
    """Return ``buyers`` and ``code`` for each given ``product_id`` that occurs in a basket."""
    products = baskets.products.join(product_ids.distinct(), "product_id", "left_semi")
    return assign_rarity_codes(products.select("product_id", "buyers"))


def build_initial_projections(
    baskets: Baskets, codes: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Build unmerged single-product projections whose tails cover at least their ``extensions``."""
    suffixes = build_regular_suffixes(baskets, codes)
    regular_projections = suffixes.selectExpr(
        "array(code) AS stem", "tail", "1L AS weight"
    )
    bulk_items = baskets.holdings.join(baskets.bulk, "basket", "left_semi").join(
        codes, "product_id"
    )
    return regular_projections.union(build_bulk_projections(bulk_items, extensions))


def build_regular_suffixes(baskets: Baskets, codes: DataFrame) -> DataFrame:
    """Return each ``code`` in a regular basket except the last, with its suffix as ``tail``."""
    items = baskets.holdings.join(codes, "product_id").select("basket", "code")
    regular_items = items.join(baskets.bulk, "basket", "left_anti")
    return (
        repartition_by_load(regular_items, baskets.holdings.count(), "basket")
        .groupBy("basket")
        .agg(ascending("code").alias("held"))
        .selectExpr(
            "held", "posexplode(slice(held, 1, size(held) - 1)) AS (index, code)"
        )
        .selectExpr("code", "slice(held, index + 2, size(held)) AS tail")
    )


def build_bulk_projections(bulk_items: DataFrame, extensions: DataFrame) -> DataFrame:
    """Build projections from encoded bulk items by probing for each extension's ``last`` code."""
    return (
        bulk_items.selectExpr("basket", "array(code) AS stem")
        .join(extensions.select("stem", "last").hint("merge"), "stem")
        .join(
            bulk_items.selectExpr("basket", "code AS last"),
            ["basket", "last"],
            "left_semi",
        )
        .groupBy("basket", "stem")
        .agg(ascending("last").alias("tail"))
        .selectExpr("stem", "tail", "1L AS weight")
    )


def with_recurring_codes(df: DataFrame, codes: Column, min_count: Column) -> DataFrame:
    """Add ``recurring``: the values occurring at least ``min_count`` times in a row's ``codes``."""
    offset = F.greatest(min_count - 1, F.lit(0)).cast("int")
    with_sorted_codes = df.withColumn("_gap", offset).withColumn(
        "_all", once(F.sort_array(codes))
    )
    recurring = F.expr(
        "array_distinct(filter(_all, (one, i) -> get(_all, i - _gap) = one))"
    )
    return with_sorted_codes.withColumn("recurring", once(recurring)).drop(
        "_gap", "_all"
    )


def once(column: Column) -> Column:
    """Evaluate ``column`` once per row rather than inside each lambda that references it."""
    return F.explode(F.array(column))


def prune_projections(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    """Restrict each tail to the ``last`` codes listed for its stem in ``extensions``."""
    allowed_codes = extensions.groupBy("stem").agg(
        F.collect_set("last").alias("allowed")
    )
    joined = projections.join(rebalance_for_join(allowed_codes), "stem")
    return joined.withColumn("tail", F.array_intersect("tail", "allowed")).drop(
        "allowed"
    )


def extend_projections(projections: DataFrame) -> DataFrame:
    """Extend each stem with every code in its tail, one code per new projection.

    Duplicates come from the same stem, so rows just joined on it are merged without a shuffle.
    """
    exploded = projections.selectExpr(
        "*", "posexplode(tail) AS (index, code)"
    ).selectExpr("stem", "code", "slice(tail, index + 2, size(tail)) AS tail", "weight")
    return merged(exploded).selectExpr(
        "concat(stem, array(code)) AS stem", "tail", "weight"
    )


def merged(projections: DataFrame) -> DataFrame:
    """Merge identical projections by summing their weights, dropping those with an empty tail."""
    group_keys = [name for name in projections.columns if name != "weight"]
    return (
        projections.where("size(tail) > 0")
        .groupBy(*group_keys)
        .agg(F.sum("weight").alias("weight"))
    )


def count_suffix_hits(projections: DataFrame) -> DataFrame:
    """Count the baskets (``hits``) that contain both the stem and each tail code (``last``)."""
    group_keys = [
        name for name in projections.columns if name not in ("tail", "weight")
    ]
    grouped = projections.withColumn("last", F.explode("tail")).groupBy(
        *group_keys, "last"
    )
    return grouped.agg(F.sum("weight").alias("hits"))


def decoded(itemsets: DataFrame, codes: DataFrame) -> DataFrame:
    """Decode each ``itemset`` into a sorted array of product IDs. Input rows must be distinct."""
    items = itemsets.withColumn("code", F.explode("itemset")).join(
        codes.hint("merge"), "code"
    )
    grouped = items.groupBy(*itemsets.columns).agg(
        ascending("product_id").alias("products")
    )
    return grouped.withColumn("itemset", F.col("products")).drop("products")


def ascending(column: Column | str) -> Column:
    """Collect a group's non-null values into a sorted array."""
    return F.sort_array(F.collect_list(column))
