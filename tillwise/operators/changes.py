"""Change data capture (CDC) merge for the sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.workspace import materialize


def sale_versions(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all rows from before and after the changes, flagged ``in_old`` and ``in_new``.

    Only the change with the highest ``change_id`` is applied to each sale. A 'delete' removes the
    sale, and any other change type upserts the full row.
    """
    value_cols = [name for name in sales.columns if name != "id"]
    last_change = F.max_by(F.struct("change_type", *value_cols), "change_id").alias(
        "change"
    )
    deduplicated = changes.groupBy(F.col("sales_master_id").alias("id")).agg(
        last_change
    )
    latest = materialize(deduplicated.select("id", "change.*"))

    existing = sales.join(
        latest.selectExpr("id", "true AS changed"), "id", "left"
    ).selectExpr("id", *value_cols, "true AS in_old", "changed IS NULL AS in_new")
    upserts = latest.where(~F.col("change_type").eqNullSafe("delete")).selectExpr(
        "id", *value_cols, "false AS in_old", "true AS in_new"
    )
    return existing.unionByName(upserts)


def apply_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the sales table with the changes applied. This operation is idempotent."""
    return sale_versions(sales, changes).where("in_new").select(*sales.columns)
