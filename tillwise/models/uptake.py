"""Logistic regression model for the probability that a customer buys a suggested product."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import utc_day
from tillwise.operators.evaluation import Backtest
from tillwise.operators.shuffles import rebalance_for_join
from tillwise.operators.suggestions import open_rules, rule_candidates
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


def candidate_features(
    backtest: Backtest, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build candidate suggestions and their ``features`` using only sales before the cutoff.

    The ``bought`` label is joined right after candidate generation to avoid an extra shuffle.
    """

    def days_before_cutoff(timestamp: Column) -> Column:
        return F.datediff(F.lit(backtest.cutoff), utc_day(timestamp))

    holdings = backtest.earlier.holdings
    rule_aggs = {
        "rules": F.count("*"),
        "best_confidence": F.max(F.col("hits") / F.col("premise_buyers")),
        "best_hits": F.max("hits"),
        # Smooth confidence by adding five non-converting buyers, which discounts small samples.
        "cautious_confidence": F.sum(F.col("hits") / (F.col("premise_buyers") + 5)),
        "reverse_confidence": F.max(F.col("hits") / F.col("conclusion_buyers")),
        "product_buyers": F.max("conclusion_buyers"),
        "premise_age": F.min("age"),
    }
    customer_stats = holdings.groupBy("basket").agg(
        F.count("*").alias("basket_size"),
        F.sum("line_count").alias("customer_lines"),
        days_before_cutoff(F.max("last_bought")).alias("customer_age"),
    )
    rules = open_rules(backtest.earlier, thresholds)
    # An age in days is smaller than a timestamp, and each holding is shuffled once per matching rule.
    age = days_before_cutoff(F.col("last_bought")).alias("age")
    holding_ages = holdings.select("basket", "product_id", age)
    candidates = backtest.with_outcome(
        rule_candidates(rules, holding_ages, rule_aggs, for_ranking=False)
    )
    features = F.array(
        *(F.log1p(name) for name in [*rule_aggs, *customer_stats.columns[1:]])
    )
    enriched = candidates.join(rebalance_for_join(customer_stats), "basket")
    return enriched.select("basket", "product_id", features.alias("features"), "bought")


def predict_uptake(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fit on ``training`` and add the predicted ``probability`` of ``bought`` to ``candidates``."""
    total, positives = training.agg(F.count("*"), F.count_if("bought")).first()
    if positives in (0, total):
        return candidates.withColumn(
            "probability", F.lit((positives + 1) / (total + 2))
        )

    vector = array_to_vector(F.col("features"))
    examples = training.select(
        vector.alias("vector"), F.expr("double(bought) AS label")
    )
    model = LogisticRegression(featuresCol="vector", maxIter=15, regParam=1e-3).fit(
        examples
    )
    scored = model.transform(candidates.withColumn("vector", vector))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return scored.select(*candidates.columns, probability)
