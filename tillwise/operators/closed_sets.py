"""Closed frequent itemset mining, without enumerating all frequent itemsets.

A closed itemset includes every product common to all its baskets, so a kit of forty products that
are always bought together takes one search step instead of 2**40. The search is breadth-first and
generates each closed itemset from exactly one parent, using prefix-preserving closure extension
(Uno et al., "An efficient algorithm for enumerating closed patterns in transaction databases",
2004).

The search from each product considers only more frequent ones, so the baskets of best sellers merge
into few projections. Extensions by rarer products are checked in a final pass: the search from the
rarer product finds the same itemset with that product prepended.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import projections
from tillwise.operators.baskets import Baskets
from tillwise.operators.links import linked_projections
from tillwise.workspace import materialize

# An extension adds product ``added`` to closed itemset ``stem``. ``support`` baskets contain both.
_EXTENSION_KEYS = ["stem", "added"]


def closed_sets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Mine closed itemsets of two or more products as ``itemset``, ``support``, ``is_maximal``."""
    codes, links, projected = linked_projections(baskets, min_baskets)
    roots = codes.selectExpr(
        "array(code) AS stem", "buyers AS support", "code AS added"
    )
    hit_counts = links.join(roots, "stem")
    projected = projected.withColumn("added", F.col("stem")[0])

    all_closed = closed = materialize(_compute_closures(hit_counts))
    while not closed.where("can_grow").isEmpty():
        projected = materialize(
            _project_extensions(projected, closed.where("can_grow")),
            releasing=[projected],
        )
        hit_counts = projections.count_suffix_hits(projected).where(
            F.col("hits") >= min_baskets
        )
        closed = materialize(_compute_closures(hit_counts))
        all_closed = all_closed.unionByName(closed)
    return projections.decoded(
        _check_rarer_extensions(all_closed.where("size(itemset) > 1")), codes
    )


def _compute_closures(hit_counts: DataFrame) -> DataFrame:
    """Compute each extension's closure from the ``hits`` of its frequent ``last`` products.

    An extension whose closure adds a product ordered before ``added`` is dropped as a duplicate:
    extending by that product yields the same itemset. ``open`` lists the frequent products outside
    the closure.
    """
    is_implied = F.col("hits") == F.col("support")
    closures = hit_counts.groupBy(*_EXTENSION_KEYS, "support").agg(
        F.collect_list(F.when(is_implied, F.col("last"))).alias("implied"),
        F.collect_list(F.when(~is_implied, F.struct("last", "hits"))).alias("open"),
        F.bool_or(is_implied & F.expr("last < added")).alias("is_repeat"),
        F.bool_or(~is_implied & F.expr("last > added")).alias("can_grow"),
    )
    itemset = F.sort_array(F.concat("stem", "implied")).alias("itemset")
    return closures.where("NOT is_repeat").select(
        *_EXTENSION_KEYS, "support", itemset, "open", "can_grow"
    )


def _project_extensions(projected: DataFrame, closed: DataFrame) -> DataFrame:
    """Build the projections for each candidate extension, keeping only products in ``open``."""
    extensions = (
        projected.drop("support")
        .join(
            closed.select(*_EXTENSION_KEYS, "itemset", "open").hint("merge"),
            _EXTENSION_KEYS,
        )
        .withColumn("tail", F.array_intersect("tail", "open.last"))
        .withColumn("next", F.explode("tail"))
        .where("next > added")
    )
    support_expr = "open[int(array_position(open.last, next)) - 1].hits AS support"
    return projections.merged(
        extensions.selectExpr(
            "itemset AS stem", "next AS added", support_expr, "tail", "weight"
        )
    )


def _check_rarer_extensions(itemsets: DataFrame) -> DataFrame:
    """Drop itemsets that a rarer product extends with equal support, and flag the maximal ones."""
    by_suffix = itemsets.groupBy(
        F.expr("slice(itemset, 2, size(itemset))").alias("itemset")
    )
    return (
        itemsets.join(
            by_suffix.agg(F.max("support").alias("extended")), "itemset", "left"
        )
        .where("NOT support <=> extended")
        .selectExpr(
            "itemset", "support", "size(open) = 0 AND extended IS NULL AS is_maximal"
        )
    )
