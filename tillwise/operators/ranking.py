"""Row numbering and top-N selection that never move a whole table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import long_array
from tillwise.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Assign consecutive row numbers starting at 1. ``order_by`` must have no ties.

    Each range partition is numbered locally, then offset by the row count of earlier partitions.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    local_row_number = F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    offset = _partition_offset(partitioned, F.count("*"))
    return partitioned.withColumn(output_col, offset + local_row_number).drop(
        "_range", "_row"
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add an inclusive running total of the integer ``value_col``, using range partitions."""
    partitioned = _range_partition_and_sort(df, order_by)
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy("_row"))
    offset = _partition_offset(partitioned, F.sum(value_col))
    return partitioned.withColumn(output_col, offset + local_total).drop(
        "_range", "_row"
    )


def top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Only those rows move to a single partition."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed group sends few rows per task.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across actions.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _partition_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Sum ``agg_expr`` over each row's preceding partitions. Collects one value per partition."""
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return long_array(accumulate(ordered_totals, initial=0))[F.col("_range")]
