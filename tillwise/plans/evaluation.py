"""Jobs that evaluate how well rules generalize across customers and time periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import midnight, parse_audit_timestamp
from tillwise.operators.baskets import Baskets
from tillwise.operators.compact_rules import CompactRules
from tillwise.operators.containment import rule_counts
from tillwise.operators.evaluation import (
    EXCLUDED_CUSTOMERS,
    Backtest,
    customer_fold,
    evaluation_subset,
    is_evaluated,
)
from tillwise.operators.impact import rule_impact
from tillwise.operators.mining import (
    confidence_sort_order,
    sales_sort_order,
    mine_pair_rules,
)
from tillwise.operators.ranking import top_n_rows
from tillwise.operators.rule_tables import parse_rule_text
from tillwise.operators.scenarios import count_scenario_rules, mine_scenario_rules
from tillwise.operators.suggestions import popular_suggestions, rule_suggestions
from tillwise.plans.common import (
    HOLDOUT_START,
    Target,
    build_carts,
    read_purchases,
    read_rules,
)
from tillwise.sources.shop import Source
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import map_concurrently, materialize

# Sentinel reported when confidence is undefined because no evaluation basket contains the premise.
NOT_MEASURED = -1.0

_EVAL_HIT_SUMS = {"eval_hits": "{a}.evaluated"}


def rule_evaluation(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    excluded: range = EXCLUDED_CUSTOMERS,
) -> DataFrame:
    """Compare each rule's overall confidence with its confidence on the evaluation set.

    The evaluation set contains customers whose number is not in ``excluded``. They are also used
    for mining, so it is not a holdout set. Evaluation confidence is -1 if none bought the premise.
    """
    baskets = _build_evaluation_baskets(read_purchases(spark, source), excluded)
    evaluated_rules = _with_evaluation_metrics(
        mine_pair_rules(baskets, thresholds, _EVAL_HIT_SUMS)
    )
    return evaluated_rules.fillna({"eval_confidence": NOT_MEASURED})


def top_evaluated_rules(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    excluded: range = EXCLUDED_CUSTOMERS,
    count: int = 5,
) -> DataFrame:
    """Return the top ``count`` rules by confidence on the evaluation set."""
    baskets = _build_evaluation_baskets(read_purchases(spark, source), excluded)
    evaluated_rules = _with_evaluation_metrics(
        CompactRules(baskets, thresholds, _EVAL_HIT_SUMS).leading(count)
    )
    scores = evaluated_rules.select("premise", "conclusion", "eval_confidence")
    return top_n_rows(scores, confidence_sort_order("eval_confidence"), count)


def live_rule_rescoring(
    spark: SparkSession,
    source: Source,
    min_confidence: float = DEFAULT_THRESHOLDS.min_confidence,
    excluded: range = range(0),
    published: Target | None = None,
) -> DataFrame:
    """Rescore all published rules, of any premise length, against the current baskets.

    Customers whose number is in ``excluded`` are filtered out.
    """
    rules = parse_rule_text(read_rules(spark, source, published))
    baskets = Baskets.of(evaluation_subset(read_purchases(spark, source), excluded))
    scored_rules = rule_counts(rules.select("id", "premise", "conclusion"), baskets)
    exceeds_threshold = F.coalesce(F.col("confidence") > min_confidence, F.lit(False))
    return scored_rules.select(
        "id", "hits", "misses", "confidence", exceeds_threshold.alias("still_holds")
    )


def published_rule_impact(
    spark: SparkSession, source: Source, published: Target | None = None
) -> DataFrame:
    """Measure the change in the attach rate of each rule's conclusion after publication.

    Carts that the rule does not apply to serve as the control group. Rules without a parseable
    creation timestamp and undated sales are excluded.
    """
    rules = parse_rule_text(read_rules(spark, source, published))
    timestamped_rules = rules.withColumn(
        "moment", parse_audit_timestamp(F.col("created_at"))
    )
    dated_purchases = read_purchases(spark, source).where("sale_date IS NOT NULL")
    carts = build_carts(dated_purchases, {"moment": F.max("sale_date")})
    return rule_impact(timestamped_rules.where("moment IS NOT NULL"), carts)


def temporal_rule_holdout(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Mine rules from sales before ``cutoff`` and evaluate them on sales on or after it."""
    is_before_cutoff = F.col("sale_date") < midnight(cutoff)
    dated_purchases = read_purchases(spark, source).where("sale_date IS NOT NULL")
    rules = mine_scenario_rules(
        dated_purchases, [is_before_cutoff], thresholds, observed=[~is_before_cutoff]
    )
    return (
        rules.selectExpr(
            "premise", "conclusion", "scenarios[0] AS mined", "scenarios[1] AS later"
        )
        .where("mined.confidence IS NOT NULL")
        .selectExpr(
            "premise",
            "conclusion",
            "mined.confidence",
            "later.hits AS test_hits",
            "later.buyers - later.hits AS test_misses",
            "try_divide(later.hits, later.buyers) AS test_confidence",
        )
    )


def cross_validated_confidence(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate rule confidence on held-out customers, returning one row per fold.

    A customer's fold is their number modulo ``folds``. All folds are mined in one pass.
    """
    purchases_df = read_purchases(spark, source)
    fold = customer_fold(purchases_df, "customerid", folds)
    fold_counts = count_scenario_rules(
        purchases_df, [fold != index for index in range(folds)], thresholds
    )
    zero_counts = spark.range(folds, numPartitions=1).selectExpr(
        "int(id)", "0L", "0L", "0L"
    )
    return (
        fold_counts.union(zero_counts)
        .groupBy(F.col("scenario").alias("fold"))
        .agg(
            F.expr("sum(rules) AS rule_count"),
            F.expr("sum(if(buyers > 0, rules, 0)) AS tested_rules"),
            F.expr("sum(rules * hits) AS test_hits"),
            F.expr("sum(rules * (buyers - hits)) AS test_misses"),
            F.expr(
                "try_divide(sum(rules * hits), sum(rules * buyers)) AS test_confidence"
            ),
        )
    )


def suggestion_hit_rate(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    cutoff: date = HOLDOUT_START,
    count: int = 5,
) -> DataFrame:
    """Backtest rule-based suggestions against a best-seller baseline on subsequent purchases."""
    backtest = Backtest(read_purchases(spark, source), cutoff)
    train_baskets = backtest.earlier
    eval_holdings = backtest.judged_holdings
    train_baskets.summarize()

    def score_method(method: str) -> DataFrame:
        if method == "rules":
            suggestions = rule_suggestions(
                CompactRules(train_baskets, thresholds), eval_holdings, count
            )
        else:
            suggestions = popular_suggestions(
                train_baskets.products, sales_sort_order(), eval_holdings, count
            )
        return materialize(
            backtest.score(suggestions).select(F.lit(method).alias("method"), "*")
        )

    rule_scores, baseline_scores = map_concurrently(
        spark, score_method, ("rules", "bestsellers")
    )
    return rule_scores.unionByName(baseline_scores)


def _build_evaluation_baskets(purchases_df: DataFrame, excluded: range) -> Baskets:
    """Build baskets with evaluation customers flagged, so they can be counted during mining."""
    return Baskets.of(
        purchases_df,
        details={"evaluated": F.max(is_evaluated(purchases_df, excluded).cast("int"))},
        totals={"evaluated": F.sum("evaluated")},
    )


def _with_evaluation_metrics(rules: DataFrame) -> DataFrame:
    return rules.selectExpr(
        "premise",
        "conclusion",
        "confidence",
        "eval_hits",
        "premise_evaluated - eval_hits AS eval_misses",
        "try_divide(eval_hits, premise_evaluated) AS eval_confidence",
    )
