"""Read and validate raw till CSV files, and restore them from the archive table.

Files are read as text lines, and only well-formed lines are passed to the CSV parser. This stops an
unbalanced quote from consuming later lines, preserves blank lines and keeps large files splittable.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillwise.sources import folders
from tillwise.sources.formats import CSV_DIALECT, FileFormat
from tillwise.sources.schemas import Schema, to_ddl
from tillwise.workspace import materialize

# The expected header and record schema of a till file. Fields are mapped by position.
HEADER = (
    "OrderID",
    "CustomerID",
    "QtyOrdered",
    "ProductID",
    "CategoryID",
    "ProductDesc",
)
TILL_LINE_SCHEMA: Schema = {
    "order_id": "string",
    "customerid": "string",
    "qty_ordered": "double",
    "product_id": "string",
    "category": "string",
    "product_desc": "string",
}

LINES_PER_FILE = 1_000_000
RAW_FILE_FORMAT = FileFormat(
    "text",
    {"partitionBy": ["file_name", "piece"], "lineSep": "\r\n", "maxRecordsPerFile": 0},
)

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_NUMBER_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"
_QUANTITY_PATTERN = f'(?:"{_NUMBER_PATTERN}"|{_NUMBER_PATTERN})'
_RECORD_PATTERN = ",".join(
    _QUANTITY_PATTERN if dtype == "double" else _FIELD_PATTERN
    for dtype in TILL_LINE_SCHEMA.values()
)


def is_valid_record(line: Column) -> Column:
    """Check that a line has exactly six fields and an empty or plain decimal quantity."""
    return line.rlike(rf"\A{_RECORD_PATTERN}\z")


def parse_header(line: Column) -> Column:
    """Split a header line into column names, trimming surrounding whitespace."""
    trim_pattern = r"(?U)\A\s+|\s+\z"
    return F.transform(
        F.split(line, ","), lambda name: F.regexp_replace(name, trim_pattern, "")
    )


def is_valid_header(line: Column) -> Column:
    """Check that a line matches the standard header, ignoring spaces and tabs around names."""
    return line.rlike(
        r"\A" + ",".join(rf"[ \t]*+{name}[ \t]*+" for name in HEADER) + r"\z"
    )


def rejection_reason(line: Column) -> Column:
    """Return the first validation failure for a data line, or null if it is valid."""
    return (
        F.when(is_valid_record(line), F.lit(None))
        .when(line.rlike(r"\A[ \t]*+\z"), "blank")
        .when(is_valid_header(line), "repeated_header")
        .when(
            ~line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), "bad_quoting"
        )
        .when(
            ~line.rlike(r"\A" + ",".join([_FIELD_PATTERN] * len(HEADER)) + r"\z"),
            "field_count",
        )
        .otherwise("bad_quantity")
    )


def to_portable_name(name: Column) -> Column:
    """Return the file name if it is portable across file systems, otherwise its SHA-256 hash."""
    return F.when(name.rlike(r"\A[\w.-]{1,100}\z"), name).otherwise(F.sha2(name, 256))


def prepare_archive_for_write(
    archive_df: DataFrame, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Prepare archived lines (``file_name``, ``line_no``, ``line_text``) for ``RAW_FILE_FORMAT``.

    Large files are split into chunks that are written in parallel. The standard header is prepended
    to any chunk that lacks the file's original header.
    """
    is_header = F.col("line_no") == 1
    chunk_id = F.expr(f"line_no div {lines_per_file:d}")
    chunked_df = archive_df.withColumns(
        {"file_name": to_portable_name(F.col("file_name")), "piece": chunk_id}
    )
    added_headers_df = (
        chunked_df.groupBy("file_name", "piece")
        .agg(F.bool_or(is_header).alias("has_header"))
        .where("NOT has_header")
        .withColumns({"line_no": F.lit(1), "line_text": F.lit(",".join(HEADER))})
    )
    return (
        chunked_df.unionByName(added_headers_df.drop("has_header"))
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", ~is_header, "line_no")
        .drop("line_no")
    )


def scan_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all files under ``folder`` as a batch or stream of text lines for ``TillLines``."""
    raw_df = reader.schema("value string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` as archive rows: relative ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in blocks. Lines are numbered within each block, then offset by the line
    count of the file's preceding blocks.
    """
    raw_df = scan_files(spark.read, folder).withColumn(
        "place", F.monotonically_increasing_id()
    )
    lines_df = materialize(raw_df)
    blocks_df = lines_df.groupBy("file_path", "block").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("size")
    depth = len(
        [
            segment
            for segment in folders.qualify_path(spark, folder).split("/")
            if segment
        ]
    )
    segments = F.split(F.replace("file_path", F.lit("+"), F.lit("%2B")), "/+")
    relative_path = F.url_decode(
        F.array_join(F.slice(segments, depth + 1, F.size(segments)), "/")
    )
    offsets_df = blocks_df.withColumns(
        {"file_name": relative_path, "shift": preceding_count + 1 - F.col("first")}
    )
    return lines_df.join(materialize(offsets_df), ["file_path", "block"]).selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    )


def get_rejected_lines(archive_df: DataFrame) -> DataFrame:
    """Return rejected lines with their ``reason``. An invalid header rejects the entire file."""
    is_header = F.col("line_no") == 1
    line = F.col("line_text")
    has_valid_header = is_valid_header(line).alias("is_sound")
    headers_df = archive_df.where(is_header).select("file_name", has_valid_header)
    reason = F.when(~F.col("is_sound"), "wrong_header").when(
        ~is_header, rejection_reason(line)
    )
    rejected_df = (
        archive_df.join(headers_df, "file_name")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    return rejected_df.selectExpr(
        "file_name", "line_no AS position", "reason", "line_text"
    )


class TillLines:
    """Till file lines split into ``valid`` and ``invalid``, skipping each file's first line."""

    def __init__(self, raw_df: DataFrame) -> None:
        derived_cols = {
            "place": F.monotonically_increasing_id(),
            "is_valid": is_valid_record(F.col("line_text")),
        }
        lines_df = materialize(raw_df.withColumns(derived_cols))
        first_blocks = lines_df.where("block = 0").groupBy("file_path")
        headers_df = first_blocks.agg(F.min("place").alias("place"))
        self._records = lines_df.join(
            materialize(headers_df.select("place")), "place", "left_anti"
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "TillLines":
        """Read the lines of all files under ``folder``."""
        return cls(scan_files(spark.read, folder))

    @property
    def valid(self) -> DataFrame:
        """Valid sale lines in the declared schema. Empty fields are null, quoted or not."""
        fields = F.from_csv("line_text", to_ddl(TILL_LINE_SCHEMA), CSV_DIALECT).alias(
            "fields"
        )
        return self._records.where("is_valid").select(F.inline(F.array(fields)))

    @property
    def invalid(self) -> DataFrame:
        """Lines that failed validation, as ``file_path`` and ``line_text``."""
        return self._records.where("NOT is_valid").select("file_path", "line_text")
