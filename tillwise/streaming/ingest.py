"""Streaming jobs upstream of rule mining: till file ingestion and line-to-sale reconciliation.

Each job stores its tables and checkpoint under the target folder. If no landing folder is given,
it replays the source data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.lines import exclude_category
from tillwise.operators.shuffles import filter_by_keys
from tillwise.plans.common import resolve_output_folder
from tillwise.sources.folder_table import FolderTable, KeyedTable
from tillwise.sources.schemas import to_ddl
from tillwise.sources.shop import Source
from tillwise.sources.till_files import TILL_LINE_SCHEMA, TillLines
from tillwise.streaming.feeds import (
    process_batches,
    read_table_stream,
    read_till_stream,
)

_MICROS_PER_HOUR = 3_600_000_000

_SALES_SCHEMA = "sale_id bigint, sale_date timestamp"
_LINES_SCHEMA = "sale_id bigint, created_at timestamp"
_MATCHES_SCHEMA = (
    "sale_id bigint, sale_found boolean, line_count bigint, late_lines bigint"
)


def stream_csv_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Ingest raw till files into a table of sale lines as they arrive, each file exactly once.

    Delivery charges are excluded, and invalid lines are quarantined in ``<target>/invalid``.
    """
    folder = resolve_output_folder(spark, target)
    lines_table = FolderTable(spark, f"{folder}/lines", schema=to_ddl(TILL_LINE_SCHEMA))
    invalid_table = FolderTable(spark, f"{folder}/invalid")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = TillLines(batch_df)
        invalid_table.append(lines.invalid, batch_id)
        lines_table.append(exclude_category(lines.valid), batch_id)

    process_batches(
        read_till_stream(spark, source, folder, landing),
        folder,
        load_batch,
        [lines_table, invalid_table],
    )
    return lines_table.read_or_empty()


def stream_line_sale_match(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    landing: str | None = None,
    late_hours: int = 24,
) -> DataFrame:
    """Reconcile the line and sale streams to report orphan lines, empty sales and late lines.

    A line that arrives before its sale is counted immediately and buffered in a table until the
    sale arrives and its lateness can be determined. Buffered lines never expire. Each batch only
    appends to the tables and looks up only the sale ids it contains.
    """
    folder = resolve_output_folder(spark, target)
    sales_table = FolderTable(
        spark, f"{folder}/sales", schema=_SALES_SCHEMA, sorted_by="sale_id"
    )
    pending_table = FolderTable(
        spark, f"{folder}/waiting_lines", schema=_LINES_SCHEMA, sorted_by="sale_id"
    )
    merge_aggs = {"sale_found": F.bool_or, "line_count": F.sum, "late_lines": F.sum}
    matches_table = KeyedTable(spark, f"{folder}/matches", _MATCHES_SCHEMA, merge_aggs)
    delay_micros = F.unix_micros("created_at") - F.unix_micros("sale_date")
    is_late = delay_micros > late_hours * _MICROS_PER_HOUR

    def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sales_df = batch_df.where("is_sale").select("sale_id", "sale_date")
        new_lines_df = batch_df.where("NOT is_sale").select("sale_id", "created_at")
        sales_table.append(new_sales_df, batch_id)
        known_sales_df = filter_by_keys(sales_table.read(), new_lines_df, "sale_id")
        resolved_df = filter_by_keys(
            pending_table.read_or_empty(as_of=batch_id - 1), new_sales_df, "sale_id"
        )
        pending_table.append(
            new_lines_df.join(known_sales_df, "sale_id", "left_anti"), batch_id
        )

        matched_df = new_lines_df.join(known_sales_df, "sale_id").unionByName(
            resolved_df.join(new_sales_df, "sale_id")
        )
        late_df = matched_df.where(is_late).selectExpr("sale_id", "true AS is_late")
        events_by_sale = batch_df.unionByName(
            late_df, allowMissingColumns=True
        ).groupBy("sale_id")
        counts_df = events_by_sale.agg(
            F.expr("count_if(is_sale) > 0 AS sale_found"),
            F.expr("count_if(NOT is_sale) AS line_count"),
            F.expr("count_if(is_late) AS late_lines"),
        )
        matches_table.upsert(counts_df, batch_id)

    line_stream = read_table_stream(
        spark, source, "sale_details", folder, landing
    ).selectExpr("sales_master_id AS sale_id", "false AS is_sale", "created_at")
    sale_stream = read_table_stream(
        spark, source, "sales_master", folder, landing
    ).selectExpr("id AS sale_id", "true AS is_sale", "sale_date")
    event_stream = line_stream.unionByName(sale_stream, allowMissingColumns=True)
    process_batches(
        event_stream.where("sale_id IS NOT NULL"),
        folder,
        reconcile_batch,
        [sales_table, pending_table, matches_table],
    )
    return matches_table.read_or_empty()
