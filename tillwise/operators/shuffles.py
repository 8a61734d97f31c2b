"""Skew mitigation for joins and explodes, so that a hot key does not cause a straggler task.

Fan-out joins elsewhere use the "merge" hint. If one side were broadcast, all output rows for a key
would be produced by the task that holds the other side's few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import SortOrder, number_rows
from tillwise.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_LISTED_KEYS = 200
RANGE_BLOCK = 1024
PORTION_ROWS = 1_000_000


def rebalance_for_join(df: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregate that is about to be joined on its grouping key.

    Spark splits skewed join keys only if both sides come directly from a shuffle. The shuffle also
    gives Spark the aggregate's actual size, so it can broadcast it if it is small.
    """
    return df.hint("rebalance")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, otherwise a sort-merge join.

    Intended for joins with exploded rows: Spark estimates their size from their source, and might
    broadcast them instead.
    """
    return table.hint("broadcast" if table.count() <= MAX_BROADCAST_ROWS else "merge")


def filter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the ``key`` values in ``rows``, without shuffling it if there are few.

    The keys are pushed down as an IN list or a range, so a table sorted by the key is pruned.
    """
    keys = materialize(rows.select(key).distinct())
    key_values = [value for (value,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return table.where(F.col(key).isin(key_values))
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    return table.where(F.col(key).between(min_key, max_key)).join(
        keys, key, "left_semi"
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism, by ``keys`` if given, before a fan-out step.

    The partition count is explicit because Spark would otherwise coalesce the small partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_by_load(df: DataFrame, estimated_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, targeting ``PORTION_ROWS`` of the ``estimated_rows`` per task.

    The partition count scales with the workload, which bounds each task's memory use when grouping.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, -(-estimated_rows // PORTION_ROWS)), *keys)


def collect_in_chunks(rows: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Collect the rows of each ``key`` into one row, with an array for every other column.

    A key with more than ``RANGE_BLOCK`` rows is split into chunks by the hash of ``salt_col``.
    """
    value_cols = [name for name in rows.columns if name != key]
    chunk_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / RANGE_BLOCK).alias("_bundles")
    )
    return (
        rows.join(
            broadcast_if_small(materialize(chunk_counts.where("_bundles > 1"))),
            key,
            "left",
        )
        .groupBy(key, F.pmod(F.xxhash64(salt_col), "_bundles"))
        .agg(F.collect_list(F.struct(*value_cols)).alias("_bundle"))
        .select(key, *(f"_bundle.{name}" for name in value_cols))
    )


def salted_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_col: Column | str
) -> DataFrame:
    """Join on ``join_key``, salting hot keys to spread them across partitions.

    Both sides must have a ``slices`` column with the key's number of salt values. A right row gets
    one salt from the hash of ``salt_col``, and a left row is replicated for every salt.
    """
    replicated = left.withColumn("slice", F.expr("explode(sequence(0L, slices - 1))"))
    salted = right.withColumn("slice", F.pmod(F.xxhash64(salt_col), F.col("slices")))
    replicated, salted = (
        repartition_for_fanout(df.drop("slices"), join_key, "slice")
        for df in (replicated, salted)
    )
    return replicated.join(salted.hint("merge"), [join_key, "slice"]).drop("slice")


def expand_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in ``[start, end]``, splitting long ranges across tasks."""
    bounded = df.withColumns({"_first": start.cast("long"), "_last": end.cast("long")})
    blocks = bounded.where("_first <= _last").withColumn(
        "_block", F.explode(F.sequence("_first", "_last", F.lit(RANGE_BLOCK)))
    )
    block_end = F.least(F.col("_block") + RANGE_BLOCK - 1, F.col("_last"))
    expanded = repartition_for_fanout(blocks).withColumn(
        output_col, F.explode(F.sequence("_block", block_end))
    )
    return expanded.drop("_first", "_last", "_block")


class GroupedLists:
    """An ordered list of rows per ``group_key``, for skew-resistant fan-out joins.

    Rows are numbered so that each group is a contiguous range. Ranges are distributed in blocks,
    so neither a large group nor a frequently matched one is processed by a single task.
    """

    def __init__(self, rows: DataFrame, group_key: str, order: SortOrder) -> None:
        self._group = group_key
        self._slots = number_rows(rows, [group_key, *order], "_slot")
        bounds = F.min("_slot").alias("_from"), F.max("_slot").alias("_to")
        self.groups = materialize(self._slots.groupBy(group_key).agg(*bounds))

    def join(self, probes: DataFrame, limit: Column | None = None) -> DataFrame:
        """Join each probe row to all rows of its group, or to the first ``limit`` of them."""
        last_slot = (
            F.col("_to")
            if limit is None
            else F.least("_to", F.col("_from") + limit - 1)
        )
        slots = expand_range(
            probes.join(self.groups, self._group), F.col("_from"), last_slot, "_slot"
        )
        entries = broadcast_if_small(self._slots.drop(self._group))
        return slots.join(entries, "_slot").drop("_from", "_to", "_slot")
