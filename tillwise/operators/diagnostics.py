"""Rule diagnostics: threshold sensitivity, category coverage and the influence of bulk baskets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import Baskets, basket_sizes
from tillwise.operators.compact_rules import rule_census
from tillwise.operators.lines import count_lines
from tillwise.operators.mining import mine_pair_rules
from tillwise.thresholds import Thresholds
from tillwise.workspace import materialize

_THRESHOLD_COLUMNS = ("min_support", "min_confidence_pct")


def sweep_thresholds(
    baskets: Baskets, supports: Sequence[int], confidence_pcts: Sequence[int]
) -> DataFrame:
    """Compute ``rule_count`` and distinct ``premises`` and ``conclusions`` per threshold pair.

    The baskets are mined once, at the lowest thresholds. A rule that passes a threshold passes all
    lower ones, so only the highest support and confidence levels that it passes are needed.
    """

    def grade_rule(hits: Column, buyers: Column, *line_counts: Column) -> Column:
        passes_support = {
            thresholds.min_support: thresholds.is_kept(
                thresholds.pair_ext_count(hits, *line_counts)
            )
            for thresholds in map(Thresholds, supports)
        }
        passes_confidence = {
            level: hits * 100 > buyers * level for level in confidence_pcts
        }
        return F.array(
            _highest_passing_level(passes_support),
            _highest_passing_level(passes_confidence),
        )

    def explode_thresholds(df: DataFrame) -> DataFrame:
        for name, levels in zip(_THRESHOLD_COLUMNS, (supports, confidence_pcts)):
            df = df.withColumn(name, F.explode(F.lit(sorted(set(levels)))))
        return df

    rule_stats = rule_census(
        baskets, F.expr(f"buyers * {min(confidence_pcts):d} div 100 + 1"), grade_rule
    )
    per_product = (
        explode_thresholds(rule_stats)
        .where("min_support <= grade[0] AND min_confidence_pct <= grade[1]")
        .groupBy(*_THRESHOLD_COLUMNS, "is_premise", "product_id")
        .agg(F.sum("rules").alias("rules"))
    )
    full_grid = explode_thresholds(
        rule_stats.sparkSession.range(1, numPartitions=1)
    ).drop("id")
    return (
        per_product.unionByName(full_grid, allowMissingColumns=True)
        .groupBy(*_THRESHOLD_COLUMNS)
        .agg(
            F.expr("sum(if(is_premise, rules, 0)) AS rule_count"),
            F.expr("count_if(is_premise) AS premises"),
            F.expr("count_if(NOT is_premise) AS conclusions"),
        )
    )


def category_coverage(purchases: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Count total, premise and suggested products per category, with the suggested sales share."""
    min_hits = thresholds.hits_needed(F.col("buyers"))
    product_roles = (
        rule_census(Baskets.of(purchases), min_hits, thresholds.pair_holds)
        .where("grade")
        .groupBy("product_id")
        .agg(
            F.bool_or("is_premise").alias("triggers"),
            F.expr("any(NOT is_premise) AS offered"),
        )
    )
    return (
        count_lines(purchases, "category", "product_id")
        .join(product_roles, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.count_if("triggers").alias("premise_products"),
            F.count_if("offered").alias("suggested_products"),
            F.expr(
                "sum(if(offered, line_count, 0)) / sum(line_count) AS suggested_share"
            ),
        )
    )


def bulk_influence(
    holdings: DataFrame, thresholds: Thresholds, bulk_size: int
) -> DataFrame:
    """Mine all pair rules, counting ``bulk_hits`` from baskets with over ``bulk_size`` products.

    ``ordinary_confidence`` excludes those baskets, and ``survives`` indicates whether it still
    passes the confidence threshold.
    """
    bulk_baskets = materialize(
        basket_sizes(holdings).where(F.col("basket_size") > bulk_size)
    )
    flagged = holdings.join(bulk_baskets, "basket", "left").selectExpr(
        *holdings.columns, "int(basket_size IS NOT NULL) AS is_bulk"
    )
    baskets = Baskets(materialize(flagged), {"bulk_buyers": F.sum("is_bulk")})
    non_bulk_hits = F.col("hits") - F.col("bulk_hits")
    non_bulk_buyers = F.col("premise_buyers") - F.col("premise_bulk_buyers")
    return mine_pair_rules(
        baskets, thresholds, {"bulk_hits": "{a}.is_bulk"}
    ).withColumns(
        {
            "ordinary_confidence": F.try_divide(non_bulk_hits, non_bulk_buyers),
            "survives": thresholds.is_confident(non_bulk_hits, non_bulk_buyers),
        }
    )


def _highest_passing_level(conditions: Mapping[int, Column]) -> Column:
    """Return the highest level whose condition is true, or null if there is none."""
    return F.array_max(
        F.array(*(F.when(passed, level) for level, passed in conditions.items()))
    )
