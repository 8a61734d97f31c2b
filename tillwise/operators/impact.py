"""Difference-in-differences analysis of carts before and after a rule went live."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.itemsets import with_item
from tillwise.operators.baskets import Baskets
from tillwise.operators.containment import containment_join
from tillwise.operators.ranking import with_running_total
from tillwise.operators.shuffles import repartition_by_load, rebalance_for_join
from tillwise.workspace import materialize


def rule_impact(rules: DataFrame, carts: Baskets) -> DataFrame:
    """Compute premise cart counts and the change in the conclusion's attach rate per rule ``id``.

    A cart counts as before if its ``moment`` is earlier than the rule's. ``attach_change`` covers
    the carts that contain the premise, and ``control_change`` covers all others.
    """
    itemsets = {
        "any": F.slice("premise", 1, 0),
        "concluded": F.array("conclusion"),
        "premised": F.col("premise"),
        "both": with_item("premise", "conclusion"),
    }
    role_structs = (
        F.struct(F.lit(role).alias("role"), itemset.alias("itemset"))
        for role, itemset in itemsets.items()
    )
    queries = materialize(
        rules.select("id", "moment", F.inline(F.array(*role_structs)))
    )
    pivoted = (
        _count_carts_before_after(queries, carts)
        .groupBy("id")
        .pivot("role", list(itemsets))
    )
    counts = pivoted.agg(F.max("before").alias("before"), F.max("after").alias("after"))

    def rate_change(numerator: str, denominator: str) -> Column:
        rate_template = f"try_divide({numerator}, {denominator})"
        return F.expr(
            f"{rate_template.format('after')} - {rate_template.format('before')}"
        )

    return counts.select(
        "id",
        F.col("premised_before").alias("carts_before"),
        F.col("premised_after").alias("carts_after"),
        rate_change("both_{0}", "premised_{0}").alias("attach_change"),
        rate_change("concluded_{0} - both_{0}", "any_{0} - premised_{0}").alias(
            "control_change"
        ),
    )


def _count_carts_before_after(queries: DataFrame, carts: Baskets) -> DataFrame:
    """Count carts containing each query's ``itemset``, ``before`` and ``after`` its ``moment``.

    Queries and carts are sorted into one timeline per itemset and counted with a running total,
    which avoids a many-to-many join between a best seller's rules and carts.
    """
    matches = containment_join(
        queries.select("itemset").distinct(), carts, latest="moment"
    )
    # Grouping keys are nearly unique, so repartition first instead of aggregating map-side.
    row_count = carts.holdings.count()
    all_carts = repartition_by_load(
        carts.holdings.select("basket", "moment"), row_count, "basket"
    ).distinct()
    events = matches.unionByName(all_carts.withColumn("itemset", F.array())).drop(
        "basket"
    )
    events = (
        repartition_by_load(events, 2 * row_count, "itemset", "moment")
        .groupBy("itemset", "moment")
        .count()
    )
    timeline = queries.withColumn("count", F.lit(0)).unionByName(
        events, allowMissingColumns=True
    )
    cumulative = with_running_total(
        timeline, ["itemset", "moment", "count", "id"], "count", "passed"
    )
    cumulative = materialize(cumulative)
    bounds = cumulative.groupBy("itemset").agg(
        F.expr("min(passed - count) AS start"), F.expr("max(passed) AS end")
    )
    query_totals = cumulative.where("count = 0").join(
        rebalance_for_join(bounds), "itemset"
    )
    return query_totals.selectExpr(
        "id", "role", "passed - start AS before", "end - passed AS after"
    )
