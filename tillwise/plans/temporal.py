"""Jobs that mine time-dependent rules and sequential patterns. Undated sales are excluded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.times import MICROS_PER_DAY, midnight, utc_day
from tillwise.operators.baskets import Baskets
from tillwise.operators.mining import (
    filter_frequent_pairs,
    mine_pair_rules,
    with_confidence,
)
from tillwise.operators.pairs import pairs_reaching
from tillwise.operators.sequences import (
    PurchaseHistories,
    mine_frequent_sequences,
    with_mean_gap_days,
)
from tillwise.plans.common import RULE_COLUMNS, read_purchases
from tillwise.sources.shop import Source
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

MAX_HALF_LIVES = 20


def next_purchase_rules(
    spark: SparkSession,
    source: Source,
    min_confidence: float = DEFAULT_THRESHOLDS.min_confidence,
    min_customers: int = 2,
) -> DataFrame:
    """Mine sequential rules for follow-up offers, with the mean days between the two purchases."""
    histories = PurchaseHistories(read_purchases(spark, source))
    min_hits = Thresholds(min_confidence=min_confidence).hits_needed(F.col("buyers"))
    follow_ups = histories.follow_ups(F.greatest(min_hits, F.lit(min_customers)))
    rules = with_confidence(with_mean_gap_days(follow_ups))
    return rules.where(F.col("confidence") > min_confidence).select(
        *RULE_COLUMNS, "mean_gap_days"
    )


def purchase_sequences(
    spark: SparkSession, source: Source, min_customers: int = 25, max_len: int = 4
) -> DataFrame:
    """Mine frequent product sequences across successive customer visits."""
    return mine_frequent_sequences(
        PurchaseHistories(read_purchases(spark, source)), min_customers, max_len
    )


def recency_weighted_rules(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    as_of: date = date(2026, 1, 1),
    half_life_days: int = 90,
) -> DataFrame:
    """Mine rules with exponential time decay, giving recent buyers more weight.

    A buyer's weight halves with each whole half-life between their last purchase of the premise
    and ``as_of``.
    """
    age_micros = F.unix_micros(midnight(as_of)) - F.unix_micros(F.max("sale_date"))
    half_lives = F.least(
        F.floor(age_micros / (half_life_days * MICROS_PER_DAY)), F.lit(MAX_HALF_LIVES)
    )
    baskets = Baskets.of(
        read_purchases(spark, source).where(F.col("sale_date") < midnight(as_of)),
        details={"weight": F.pow(F.lit(0.5), half_lives)},
        totals={"weight": F.sum("weight"), "top_weight": F.max("weight")},
    )
    # Lower bound on the hits a rule needs, assuming every hit has the maximum weight.
    min_hits = thresholds.hits_needed(F.col("weight") / F.col("top_weight"))
    pair_counts = pairs_reaching(baskets, min_hits, {"hit_weight": "{a}.weight"})
    confidence = (F.col("hit_weight") / F.col("premise_weight")).alias("confidence")
    return (
        filter_frequent_pairs(pair_counts, thresholds)
        .select("premise", "conclusion", "premise_weight", confidence)
        .where(F.col("confidence") > thresholds.min_confidence)
    )


def quarterly_rules(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules per calendar quarter and add each rule's confidence from the previous quarter.

    The basket and product keys include the quarter, so all quarters are mined in one pass.
    """
    quarter = F.trunc(utc_day("sale_date"), "quarter").alias("quarter_start")
    baskets = Baskets.of(
        read_purchases(spark, source).where("sale_date IS NOT NULL"),
        basket=F.struct(quarter, "customerid"),
        product=F.struct("product_id", quarter),
    )
    rules = mine_pair_rules(baskets, thresholds).selectExpr(
        "premise.quarter_start",
        "premise.product_id AS premise",
        "conclusion.product_id AS conclusion",
        "hits",
        "confidence",
    )
    rule_window = Window.partitionBy("premise", "conclusion").orderBy("quarter_start")
    in_previous_quarter = F.lag("quarter_start").over(rule_window) == F.add_months(
        "quarter_start", -3
    )
    previous_confidence = F.when(
        in_previous_quarter, F.lag("confidence").over(rule_window)
    )
    return rules.withColumn("previous_confidence", previous_confidence)
