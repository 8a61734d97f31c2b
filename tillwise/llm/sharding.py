"""Stratified sharding that preserves the corpus's source mix by proportional interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import aggregate_for_skew_join, materialize_to_scratch
from tillwise.operators.ranking import number_rows


def assign_stratified_shards(
    df: DataFrame,
    shards: int = 16,
    stratum: str = "source",
    identity: tuple[str, ...] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return each input as a ``row`` struct with a ``shard`` and a gapless, zero-based ``slot``.

    Rows are shuffled within each stratum by a seeded hash of ``identity`` and ranked. A global
    sort by rank divided by stratum size interleaves the strata evenly, and the result is split
    into shards whose row counts differ by at most one. Every shard, and every long run of slots,
    therefore matches the overall distribution. Both rankings are range-partitioned, which splits
    a skewed stratum across tasks.

    Null is treated as an ordinary stratum. Rows with a duplicate or null identity each get a slot
    and are adjacent in their stratum's order. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    hashed = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), stratum, F.isnull(stratum)).alias("stratum"),
        F.xxhash64(F.lit(seed), *identity).alias("draw"),
        F.monotonically_increasing_id().alias("tie"),
    )
    shuffled = _rank_within_groups(
        materialize_to_scratch(hashed), "stratum", "draw", "tie"
    )
    # Stagger equal-sized strata, or all the tiny ones would cluster in the middle of the order.
    stratum_sizes = shuffled.where("rank = 0").selectExpr(
        "first AS head", "size AS rows"
    )
    ranked_strata = _rank_within_groups(
        materialize_to_scratch(stratum_sizes), "rows", "head"
    )
    # Joining on the stratum key again would prevent skew-join splitting in both joins.
    phases = ranked_strata.selectExpr("head AS first", "(rank + 0.5D) / size AS phase")
    with_phase = shuffled.join(phases, "first")
    with_fraction = with_phase.selectExpr(
        "row", "number", "(rank + phase) / size AS fraction"
    )
    interleaved = number_rows(with_fraction, ["fraction", "number"], "position")

    row_count = max(interleaved.count(), 1)
    shard = F.expr(f"CAST((position - 1) * {shards} DIV {row_count} AS INT)")
    slot = F.expr(f"position - 1 - (shard * {row_count}L + {shards - 1}) DIV {shards}")
    return interleaved.withColumn("shard", shard).select(
        "row", "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard. File name order follows slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _rank_within_groups(df: DataFrame, group_col: str, *order_cols: str) -> DataFrame:
    """Add each row's zero-based ``rank`` in its group and the group ``size``, for any size."""
    numbered = number_rows(df, [group_col, *order_cols], "number")
    group_stats = aggregate_for_skew_join(
        numbered, group_col, first=F.min("number"), size=F.count("*")
    )
    return numbered.join(group_stats, group_col).withColumn(
        "rank", F.col("number") - F.col("first")
    )
