"""Mine association rules from baskets."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators import itemsets, pairs
from tillwise.operators.baskets import Baskets
from tillwise.operators.containment import itemset_support
from tillwise.operators.ranking import top_n_rows
from tillwise.operators.shuffles import filter_by_keys
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import materialize


def sales_sort_order() -> list[Column]:
    """Return sort keys for descending sales, breaking ties by product ID."""
    return [F.desc("line_count"), F.asc("product_id")]


def confidence_sort_order(confidence_col: str = "confidence") -> list[Column]:
    """Return sort keys for descending confidence, breaking ties by premise, then conclusion."""
    return [F.desc_nulls_last(confidence_col), F.asc("premise"), F.asc("conclusion")]


def get_best_sellers(products: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` products with the most sale lines, with their ``position``."""
    return top_n_rows(
        products.select("product_id", "line_count"), sales_sort_order(), n
    )


def select_seed_items(
    products: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    top_seeds: int | None = None,
) -> DataFrame:
    """Select the search seeds from all products, or from the ``top_seeds`` best sellers."""
    candidates = (
        products if top_seeds is None else get_best_sellers(products, top_seeds)
    )
    return candidates.where(thresholds.is_seed(F.col("line_count")))


def filter_frequent_pairs(
    pair_counts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the seed extension count ``ext_count`` and keep the pairs that meet its threshold."""
    line_counts = F.col("premise_line_count"), F.col("conclusion_line_count")
    with_ext_count = pair_counts.withColumn(
        "ext_count", thresholds.pair_ext_count(F.col("hits"), *line_counts)
    )
    return with_ext_count.where(thresholds.is_kept(F.col("ext_count")))


def with_confidence(rule_counts: DataFrame) -> DataFrame:
    """Add ``misses`` and ``confidence`` to rows with ``hits`` and ``premise_buyers``."""
    return rule_counts.selectExpr(
        "*", "premise_buyers - hits AS misses", "hits / premise_buyers AS confidence"
    )


def filter_confident_rules(
    rule_counts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score rules from their counts and keep those strictly above the minimum confidence."""
    return with_confidence(rule_counts).where(
        F.col("confidence") > thresholds.min_confidence
    )


def mine_pair_rules(
    baskets: Baskets,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sum_exprs: pairs.SumExpressions | None = None,
    min_hits: int = 1,
    min_buyers: int = 1,
) -> DataFrame:
    """Mine single-product ``premise`` to ``conclusion`` rules that meet the thresholds.

    The result includes ``hits``, ``misses``, ``confidence``, the requested sums and both products'
    totals. ``min_hits`` and ``min_buyers`` (per premise) prune the search itself.
    """
    buyers = F.col("buyers")
    support_bound = math.ceil(thresholds.min_support / 2)
    lower_bound = max(
        min_hits, support_bound, math.floor(min_buyers * thresholds.min_confidence)
    )
    required_hits = F.when(
        buyers >= min_buyers,
        F.greatest(thresholds.hits_needed(buyers), F.lit(lower_bound)),
    )
    product_filter = buyers >= lower_bound if lower_bound > 1 else None
    pair_counts = pairs.pairs_reaching(
        baskets, required_hits, sum_exprs, product_filter
    )
    return filter_confident_rules(
        filter_frequent_pairs(pair_counts, thresholds), thresholds
    )


def mine_rules(
    baskets: Baskets,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_len: int = 2,
    top_seeds: int | None = None,
) -> DataFrame:
    """Mine all rules of up to ``max_len`` products, with ``premise`` as an itemset.

    With ``top_seeds``, only that many best sellers can be seeds, so every rule involves one.
    """
    if max_len != 2:
        rules = _mine_itemset_rules(baskets, thresholds, max_len, top_seeds)
    elif top_seeds is None:
        rules = mine_pair_rules(baskets, thresholds).withColumn(
            "premise", F.array("premise")
        )
    else:
        rules = _mine_best_seller_rules(baskets, thresholds, top_seeds)
    return rules.select("premise", "conclusion", "hits", "misses", "confidence")


def filter_baskets_by_seeds(
    baskets: Baskets, seeds: DataFrame, thresholds: Thresholds
) -> Baskets:
    """Restrict the search to baskets that contain a seed and the products frequent in them."""
    seed_items = filter_by_keys(baskets.holdings, seeds, "product_id")
    seed_baskets = Baskets(
        materialize(filter_by_keys(baskets.holdings, seed_items, "basket"))
    )
    frequent_products = seed_baskets.products.where(
        thresholds.is_kept(2 * F.col("buyers"))
    )
    items = materialize(
        seed_baskets.holdings.join(frequent_products, "product_id", "left_semi")
    )
    return Baskets(items, slice_size=baskets.slice_size)


def _mine_itemset_rules(
    baskets: Baskets, thresholds: Thresholds, max_len: int, top_seeds: int | None
) -> DataFrame:
    seeds = select_seed_items(baskets.products, thresholds, top_seeds)
    search_baskets = (
        baskets
        if top_seeds is None
        else filter_baskets_by_seeds(baskets, seeds, thresholds)
    )
    levels = itemsets.seeded_levels(search_baskets, thresholds, max_len)
    frequent_itemsets = itemsets.kept_itemsets(levels, seeds, thresholds)
    if top_seeds is None:
        return filter_confident_rules(
            itemsets.score_kept_rules(frequent_itemsets), thresholds
        )
    # Recount premise support: a premise without a seed also occurs outside the searched baskets.
    frequent_itemsets = materialize(frequent_itemsets.select("itemset", "support"))
    premises = itemsets.candidate_rules(frequent_itemsets).selectExpr(
        "premise AS itemset"
    )
    scored_rules = itemsets.score_itemset_rules(
        frequent_itemsets, [itemset_support(premises, baskets)]
    )
    return filter_confident_rules(scored_rules, thresholds)


def _mine_best_seller_rules(
    baskets: Baskets, thresholds: Thresholds, top_seeds: int
) -> DataFrame:
    """Mine pair rules for a few seeds, joining each basket item to at most ``top_seeds`` others."""
    seed_products = select_seed_items(baskets.products, thresholds, top_seeds)
    seed_ids = [row.product_id for row in seed_products.collect()]
    pair_counts = pairs.count_pairs_containing(baskets, seed_ids)
    seed_count = sum(
        F.col(role).isin(seed_ids).cast("int") for role in ("premise", "conclusion")
    )
    frequent_pairs = pair_counts.where(thresholds.is_kept(F.col("hits") * seed_count))
    rules = filter_confident_rules(
        pairs.with_totals(frequent_pairs, baskets.products, ["premise"]), thresholds
    )
    return rules.withColumn("premise", F.array("premise"))
