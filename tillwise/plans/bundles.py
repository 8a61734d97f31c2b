"""Jobs that mine itemsets of more than two products and rules with multi-item premises."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.itemsets import proper_subsets
from tillwise.operators import itemsets
from tillwise.operators.closed_sets import closed_sets
from tillwise.operators.mining import (
    get_best_sellers,
    mine_rules,
    with_confidence,
    select_seed_items,
)
from tillwise.plans.common import RULE_COLUMNS, read_baskets
from tillwise.sources.shop import Source
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import materialize

log = logging.getLogger(__name__)

# Long itemsets need a higher minimum support. At 1, every subset of every basket is frequent.
HIGH_SUPPORT_THRESHOLDS = Thresholds(min_support=50)


def levelwise_itemsets(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = HIGH_SUPPORT_THRESHOLDS,
    max_len: int = 5,
) -> DataFrame:
    """Mine itemsets level by level from the seed items, stopping at the first empty level."""
    baskets = read_baskets(spark, source)
    levels = itemsets.seeded_levels(baskets, thresholds, max_len)
    frequent_itemsets = itemsets.kept_itemsets(
        levels, select_seed_items(baskets.products, thresholds), thresholds
    )
    return frequent_itemsets.drop("parent_supports")


def multi_item_rules(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = HIGH_SUPPORT_THRESHOLDS,
    max_len: int = 5,
) -> DataFrame:
    """Mine rules of up to ``max_len`` products using a level-wise itemset search."""
    return mine_rules(read_baskets(spark, source), thresholds, max_len)


def bestseller_multi_item_rules(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = HIGH_SUPPORT_THRESHOLDS,
    max_len: int = 5,
    top_seeds: int = 5,
) -> DataFrame:
    """Mine rules of up to ``max_len`` products, using only the best sellers as seed items.

    Only baskets containing a best seller are searched, but confidence is computed over all baskets.
    """
    baskets = read_baskets(spark, source)
    best_sellers = get_best_sellers(baskets.products, top_seeds).collect()
    line_counts = {row.product_id: row.line_count for row in best_sellers}
    log.info("Mining %d baskets around the best sellers %s", baskets.count, line_counts)
    return mine_rules(baskets, thresholds, max_len, top_seeds)


def closed_itemsets(
    spark: SparkSession, source: Source, min_baskets: int = 25
) -> DataFrame:
    """Mine closed frequent itemsets of any size as bundle candidates.

    An itemset is closed if no superset has the same support, and maximal if none is frequent.
    """
    return closed_sets(read_baskets(spark, source), min_baskets)


def non_redundant_rules(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 25,
    min_confidence: float = DEFAULT_THRESHOLDS.min_confidence,
    max_len: int = 4,
) -> DataFrame:
    """Mine rules whose premise gives higher confidence than all of its proper subsets.

    This includes the empty subset, so confidence must also exceed the conclusion's base rate.
    """
    baskets = read_baskets(spark, source)
    levels = itemsets.support_levels(baskets, lambda length: min_baskets, max_len)
    empty_itemset = spark.range(1, numPartitions=1).select(
        F.array().alias("itemset"), F.lit(baskets.count).alias("support")
    )
    frequent_itemsets = reduce(DataFrame.unionByName, levels)
    candidate_rules = itemsets.score_itemset_rules(
        frequent_itemsets, [*levels, empty_itemset]
    )
    scored_rules = materialize(with_confidence(candidate_rules))
    subrules = scored_rules.selectExpr(
        "premise AS part", "conclusion", "confidence AS part_confidence"
    )
    return (
        scored_rules.where(F.col("confidence") > min_confidence)
        .withColumn("part", F.explode(proper_subsets("premise")))
        .join(subrules, ["part", "conclusion"])
        .groupBy(*RULE_COLUMNS)
        .agg(F.max("part_confidence").alias("simpler_confidence"))
        .where("confidence > simpler_confidence")
    )
