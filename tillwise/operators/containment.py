"""Set containment between itemsets and baskets, using equi-joins instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.itemsets import with_item, without_items
from tillwise.operators import projections
from tillwise.operators.baskets import Baskets
from tillwise.workspace import materialize


def containment_join(
    itemsets: DataFrame, baskets: Baskets, latest: str | None = None
) -> DataFrame:
    """Return one row per distinct ``itemset`` and ``basket`` that contains all its products.

    Each itemset is joined only to the baskets with its rarest product, which are then probed for
    the remaining products, so a best seller in the itemset adds no cost. ``latest`` names a
    holdings column whose maximum over the itemset's products is also returned.
    """
    extra_cols = [latest] if latest else []
    holdings = baskets.holdings.select("basket", "product_id", *extra_cols)
    with_rarest = with_rarest_product(itemsets, baskets)

    single_item_matches = with_rarest.where("size(itemset) = 1").join(
        holdings, "product_id"
    )
    other_items = F.explode(without_items("itemset", F.array("product_id"))).alias(
        "product_id"
    )
    probes = (
        with_rarest.where("size(itemset) > 1")
        .join(holdings.hint("merge"), "product_id")
        .select(
            "itemset",
            "basket",
            other_items,
            *(F.col(name).alias("anchored") for name in extra_cols),
        )
    )
    max_aggs = [F.max(F.greatest(name, "anchored")).alias(name) for name in extra_cols]
    multi_item_matches = (
        probes.join(holdings, ["basket", "product_id"])
        .groupBy("itemset", "basket")
        .agg(F.count("*").alias("found"), *max_aggs)
        .where("found = size(itemset) - 1")
    )
    columns = ("itemset", "basket", *extra_cols)
    return single_item_matches.select(*columns).unionByName(
        multi_item_matches.select(*columns)
    )


def itemset_support(itemsets: DataFrame, baskets: Baskets) -> DataFrame:
    """Compute ``support`` for every product and each given ``itemset`` that occurs in a basket.

    Itemsets are counted one product at a time over merged basket projections. Itemsets with a
    common prefix share that work, which avoids a many-to-many join on best sellers.
    """
    support = baskets.products.selectExpr(
        "array(product_id) AS itemset", "buyers AS support"
    )
    multi_item_sets = materialize(
        itemsets.select("itemset").where("size(itemset) > 1").distinct()
    )
    items = multi_item_sets.withColumn("product_id", F.explode("itemset"))
    codes = projections.build_product_codes(baskets, items.select("product_id"))
    encoded = items.join(codes.hint("merge"), "product_id").groupBy("itemset")
    paths = encoded.agg(projections.ascending("code").alias("path"))
    paths = materialize(paths.where("size(path) = size(itemset)"))

    def split_paths(depth: int) -> DataFrame:
        """Return each itemset's first ``depth`` codes as ``stem`` and explode the rest as ``last``."""
        suffix_expr = f"explode(slice(path, {depth + 1}, size(path))) AS last"
        return paths.selectExpr(
            "itemset", f"slice(path, 1, {depth}) AS stem", suffix_expr
        )

    projected = projections.build_initial_projections(
        baskets, codes, split_paths(1).drop("itemset").distinct()
    )
    for depth in range(1, paths.agg(F.max(F.size("path"))).first()[0] or 0):
        projected = materialize(
            projections.merged(
                projections.prune_projections(projected, split_paths(depth))
            )
        )
        completed = split_paths(depth).where(F.size("itemset") == depth + 1)
        hit_counts = completed.join(
            projections.count_suffix_hits(projected).hint("merge"), ["stem", "last"]
        )
        support = support.union(hit_counts.select("itemset", "hits"))
        projected = projections.extend_projections(projected)
    return support


def rule_counts(rules: DataFrame, baskets: Baskets, prefix: str = "") -> DataFrame:
    """Score rules on any baskets, adding ``hits``, ``misses`` and ``confidence`` columns.

    ``prefix`` is prepended to the new column names. ``premise`` is an itemset, and confidence is
    null if no basket contains it.
    """
    rules = materialize(rules.withColumn("whole", with_item("premise", "conclusion")))
    itemsets = rules.select(F.explode(F.array("premise", "whole")).alias("itemset"))
    support = materialize(itemset_support(itemsets, baskets))
    scored = rules.join(
        support.toDF("premise", "with_premise"), "premise", "left"
    ).join(support.toDF("whole", "with_both"), "whole", "left")
    hits = F.zeroifnull("with_both")
    premise_count = F.zeroifnull("with_premise")
    metrics = {
        "hits": hits,
        "misses": premise_count - hits,
        "confidence": F.try_divide(hits, premise_count),
    }
    scored = scored.withColumns(
        {prefix + name: value for name, value in metrics.items()}
    )
    return scored.drop("whole", "with_premise", "with_both")


def with_rarest_product(itemsets: DataFrame, baskets: Baskets) -> DataFrame:
    """Return each distinct itemset with its rarest product. Unsold products count as rarest."""
    items = itemsets.select("itemset", F.explode("itemset").alias("product_id"))
    rarest = F.min(F.struct(F.zeroifnull("buyers"), "product_id"))["product_id"]
    item_counts = items.join(baskets.products, "product_id", "left")
    return materialize(item_counts.groupBy("itemset").agg(rarest.alias("product_id")))
