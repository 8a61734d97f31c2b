"""Negative associations: products that co-occur far less often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import Contingency
from tillwise.operators.baskets import Baskets
from tillwise.operators.ranking import with_running_total
from tillwise.operators.shuffles import (
    broadcast_if_small,
    expand_range,
    rebalance_for_join,
    salted_join,
)
from tillwise.workspace import materialize

_PAIR_COLUMNS = ("premise", "conclusion", "premise_buyers", "conclusion_buyers")


def find_substitute_pairs(
    baskets: Baskets, min_expected: float, max_ratio: float
) -> DataFrame:
    """Return pairs where ``expected >= min_expected`` and ``hits < max_ratio * expected``.

    Includes pairs that never co-occur. The premise is the more popular product.
    """
    expected = Contingency.of_pairs(baskets.count).expected()
    ranked = _with_max_partner_rank(baskets.products, min_expected * baskets.count)
    premises = ranked.where(
        F.col("rank") <= (ranked.agg(F.max("reach")).first()[0] or 0)
    )
    premises = premises.selectExpr(
        "product_id AS premise", "buyers AS premise_buyers", "rank"
    )
    conclusions = ranked.where("reach > 0").selectExpr(
        "product_id AS conclusion", "buyers AS conclusion_buyers", "reach"
    )
    partner_ranks = expand_range(conclusions, F.lit(1), F.col("reach"), "rank")
    candidates = partner_ranks.join(broadcast_if_small(premises), "rank")

    def join_holdings(products: DataFrame, role: str) -> DataFrame:
        return baskets.holdings.selectExpr("basket", f"product_id AS {role}").join(
            products, role
        )

    # Bucket by log2(rank) so a holding joins only premises in eligible tiers, not its whole basket.
    tiers = F.explode(F.sequence(F.lit(0), F.floor(F.log2("reach"))))
    premise_rows = join_holdings(premises, "premise").withColumn(
        "tier", F.floor(F.log2("rank"))
    )
    conclusion_rows = join_holdings(conclusions, "conclusion").withColumn("tier", tiers)
    premise_rows, conclusion_rows = (
        df.withColumn("shelf", F.struct("basket", "tier")).drop("basket", "tier")
        for df in (materialize(premise_rows), conclusion_rows)
    )
    num_salts = F.ceil(F.count("*") / baskets.slice_size).alias("slices")
    salt_counts = rebalance_for_join(premise_rows.groupBy("shelf").agg(num_salts)).hint(
        "merge"
    )
    conclusion_rows, premise_rows = (
        df.join(salt_counts, "shelf") for df in (conclusion_rows, premise_rows)
    )
    cooccurrences = salted_join(conclusion_rows, premise_rows, "shelf", "rank")
    return (
        candidates.selectExpr(*_PAIR_COLUMNS, "0 AS hits")
        .unionByName(
            cooccurrences.where("rank <= reach").selectExpr(*_PAIR_COLUMNS, "1 AS hits")
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("hits").alias("hits"))
        .select("premise", "conclusion", "hits", expected.alias("expected"))
        .where(F.col("expected") >= min_expected)
        .where(F.col("hits") < max_ratio * F.col("expected"))
    )


def _with_max_partner_rank(products: DataFrame, min_buyers_product: float) -> DataFrame:
    """Add the popularity ``rank`` and the maximum rank of a more popular partner (``reach``).

    Two products can pair if their buyer counts multiply to at least ``min_buyers_product``. Each
    product gets a sentinel row, sorted at the buyer count a partner needs, and a running total
    counts the products that precede it.
    """
    entries = products.select(
        "product_id", "buyers", F.explode(F.lit([1, 0])).alias("is_product")
    )
    min_partner_buyers = F.floor(min_buyers_product / F.col("buyers"))
    level = F.when(F.col("is_product") == 1, F.col("buyers")).otherwise(
        min_partner_buyers
    )
    order = [F.desc("level"), F.desc("is_product"), F.asc("product_id")]
    totals = with_running_total(
        entries.withColumn("level", level), order, "is_product", "ahead"
    )
    return materialize(
        totals.groupBy("product_id", "buyers").agg(
            F.max(F.col("ahead") * F.col("is_product")).alias("rank"),
            F.min(F.col("ahead") - F.col("is_product")).alias("reach"),
        )
    )
