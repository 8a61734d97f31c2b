"""Mine purchase sequences from short histories, partitioned by each sequence's rarest product.

That product is the sequence's *pivot*. An encoded history is shuffled once per pivot it contains,
with rarer products removed. Sequences of every length are then grown within the partition, so the
many low-support sequences are never shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.listed_histories import (
    DISTINCT_CODES_EXPR,
    LATER_CODES_EXPR,
    filter_codes,
)
from tillwise.operators.projections import merged, with_recurring_codes
from tillwise.operators.shuffles import repartition_by_load


def mine_rare_sequences(
    histories: DataFrame, codes: DataFrame, max_len: int, load: int
) -> DataFrame:
    """Find each ``path`` of 2 to ``max_len`` codes whose ``support`` meets its pivot's ``needed``.

    ``histories`` are encoded with ``codes``, which order rare products first. Products with null
    ``needed`` come last and cannot be pivots. ``load`` is the approximate number of purchases.
    """
    pivots = codes.where("needed IS NOT NULL").selectExpr("code AS pivot", "needed")
    exploded = histories.selectExpr("tail", f"explode({DISTINCT_CODES_EXPR}) AS pivot")
    tails = filter_codes(
        exploded.where(F.col("pivot") <= pivots.count()), "code >= pivot"
    )
    grouped = (
        repartition_by_load(
            tails.unionByName(pivots, allowMissingColumns=True), 8 * load, "pivot"
        )
        .groupBy("pivot")
        .agg(F.collect_list("tail").alias("tails"), F.max("needed").alias("needed"))
    )
    tail_codes = F.flatten(F.transform("tails", lambda tail: F.array_distinct(tail)))
    with_recurring = with_recurring_codes(
        grouped, tail_codes, F.col("needed")
    ).withColumn("tail", F.explode("tails"))
    pruned = filter_codes(
        with_recurring.drop("tails"), "array_contains(recurring, code)"
    )
    projections = merged(
        pruned.selectExpr("pivot", "needed", "tail", "1L AS weight")
    ).selectExpr(
        "*", "slice(tail, 1, 0) AS path", "weight AS support", "false AS reports"
    )
    for length in range(1, max_len + 1):
        projections = _extend_paths(projections, is_last=length == max_len)
    return projections.where("reports AND size(path) > 1").select("path", "support")


def _extend_paths(projections: DataFrame, is_last: bool) -> DataFrame:
    """Extend each ``path`` by one code, keeping the extensions with enough support.

    Each row represents ``weight`` identical histories. ``reports`` flags one row per path to output
    its ``support``. If the path contains the pivot, that row is also retained with an empty tail.
    """
    is_result_expr = "reports AND array_contains(path, pivot)"
    next_codes_expr = (
        f"if({is_result_expr}, array_union(tail, array(0)), {DISTINCT_CODES_EXPR})"
    )
    candidates = projections.selectExpr(
        "*", f"explode({next_codes_expr}) AS code"
    ).selectExpr(
        "pivot",
        "needed",
        "weight",
        "if(code = 0, path, concat(path, array(code))) AS path",
        f"if({is_last} OR code = 0, slice(tail, 1, 0), {LATER_CODES_EXPR}) AS tail",
        "if(code = 0, support, weight) AS support",
    )
    # The hash is only an optimization that short-circuits most sort comparisons.
    path_window = Window.partitionBy("hash", "pivot", "path").orderBy("pivot")
    unbounded_window = path_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "support": F.sum("support").over(unbounded_window),
        "reports": F.row_number().over(path_window) == 1,
    }
    return (
        candidates.where("array_contains(path, pivot) OR array_contains(tail, pivot)")
        .withColumn("hash", F.xxhash64("pivot", "path"))
        .withColumns(window_cols)
        .where("support >= needed")
    )
