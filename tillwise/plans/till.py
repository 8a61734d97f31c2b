"""Jobs that process raw till CSV files, in which customer ids are strings.

Files are read from ``raw_folder``. If it is not set, they are first restored from the
source's ``till_exports`` archive.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.baskets import Baskets
from tillwise.operators.lines import drop_incomplete_rows, facts, purchases
from tillwise.operators.mining import mine_pair_rules
from tillwise.plans.common import (
    RULE_COLUMNS,
    Target,
    open_table,
    resolve_output_folder,
)
from tillwise.sources.folder_table import FolderTable
from tillwise.sources.formats import CSV, PARQUET
from tillwise.sources.plain_folder import export
from tillwise.sources.shop import Source, read_table
from tillwise.sources.till_files import (
    HEADER,
    LINES_PER_FILE,
    RAW_FILE_FORMAT,
    TillLines,
    parse_header,
    is_valid_record,
    prepare_archive_for_write,
    numbered_lines,
    to_portable_name,
    get_rejected_lines,
)
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def csv_clean_to_facts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    raw_folder: str | None = None,
) -> DataFrame:
    """Convert raw till files to a CSV table of purchase facts and return the exported data.

    Incomplete lines are dropped. The facts overwrite ``<target>/processed``, and invalid lines are
    quarantined with their raw text in ``<target>/invalid``.
    """
    lines = _read_lines(spark, source, raw_folder)
    folder = resolve_output_folder(spark, target)
    export(lines.invalid, f"{folder}/invalid", PARQUET)
    return export(
        facts(purchases(drop_incomplete_rows(lines.valid))), f"{folder}/processed", CSV
    )


def csv_rule_mining(
    spark: SparkSession,
    source: Source,
    target: Target | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    raw_folder: str | None = None,
) -> DataFrame:
    """Mine and publish rules from raw till files instead of the sales tables."""
    lines = _read_lines(spark, source, raw_folder)
    log.info("Skipping %d invalid lines", lines.invalid.count())
    rules = mine_pair_rules(Baskets.of(purchases(lines.valid)), thresholds)
    table = open_table(spark, target)
    table.replace(rules.select(*RULE_COLUMNS))
    return table.read()


def csv_reject_report(
    spark: SparkSession,
    source: Source,
    target: Target | None = None,
    raw_folder: str | None = None,
) -> DataFrame:
    """Report each rejected line in the raw till files with its location and rejection reason.

    Overwrites the target with the report and returns its contents. Input files are not modified.
    """
    lines = (
        numbered_lines(spark, raw_folder)
        if raw_folder
        else _restore_archived_lines(spark, source)
    )
    report = open_table(spark, target)
    report.replace(get_rejected_lines(lines))
    return report.read()


def csv_header_check(
    spark: SparkSession, source: Source, raw_folder: str | None = None
) -> DataFrame:
    """Validate each till file's header and count its valid and invalid lines before loading."""
    if raw_folder:
        lines = numbered_lines(spark, raw_folder)
    else:
        lines = read_table(spark, source, "till_exports")
    is_header = F.col("line_no") == 1
    file_stats = lines.groupBy("file_name").agg(
        parse_header(F.max(F.when(is_header, F.col("line_text")))).alias(
            "column_names"
        ),
        F.count_if(~is_header & is_valid_record(F.col("line_text"))).alias(
            "valid_lines"
        ),
        F.count_if(~is_header).alias("lines"),
    )
    return file_stats.select(
        "file_name",
        "column_names",
        F.col("column_names").eqNullSafe(F.lit(list(HEADER))).alias("header_ok"),
        "valid_lines",
        (F.col("lines") - F.col("valid_lines")).alias("invalid_lines"),
    )


def _read_lines(
    spark: SparkSession, source: Source, raw_folder: str | None
) -> TillLines:
    if raw_folder is None:
        restored_table = FolderTable(
            spark, new_scratch_path(spark, "raw"), RAW_FILE_FORMAT
        )
        restored_table.replace(
            prepare_archive_for_write(read_table(spark, source, "till_exports"))
        )
        (raw_folder,) = restored_table.locations()
    return TillLines.read(spark, raw_folder)


def _restore_archived_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Restore archived files in chunks, then read back the lines, numbered per original file."""
    archive = read_table(spark, source, "till_exports").withColumnRenamed(
        "file_name", "original"
    )
    chunk_id = F.expr(f"line_no div {LINES_PER_FILE:d}")
    chunked_lines = archive.withColumns(
        {"file_name": to_portable_name(F.col("original")), "piece": chunk_id}
    )
    partition_keys = ["file_name", "piece"]
    sorted_lines = chunked_lines.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "line_no"
    )
    restored_table = FolderTable(spark, new_scratch_path(spark, "raw"), RAW_FILE_FORMAT)
    restored_table.replace(sorted_lines.select(*partition_keys, "line_text"))
    lines = numbered_lines(spark, *restored_table.locations()).withColumnRenamed(
        "file_name", "path"
    )
    partition_values = {
        "file_name": F.regexp_extract("path", "=([^/]*)", 1),
        "piece": F.regexp_extract("path", "/piece=([^/]*)", 1).try_cast("long"),
    }
    chunk_sizes = (
        lines.groupBy("path")
        .agg(F.count("*").alias("size"))
        .withColumns(partition_values)
    )
    # Archived line numbers may have gaps, so derive offsets from the line counts of earlier chunks.
    offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("piece")
    ) - F.col("size")
    file_names = chunked_lines.select("file_name", "original").distinct()
    chunk_offsets = chunk_sizes.withColumn("shift", offset).join(
        file_names, "file_name"
    )
    lines_with_offsets = lines.join(
        materialize(chunk_offsets.select("path", "original", "shift")), "path"
    )
    return lines_with_offsets.selectExpr(
        "original AS file_name", "line_no + shift AS line_no", "line_text"
    )
