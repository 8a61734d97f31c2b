"""Streaming file sources and the micro-batch runner for streaming jobs.

Spark's checkpoint gives a retried batch the same id and the same files. Every job uses the batch id
as its table version, so reprocessing a batch after a restart is idempotent.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillwise.sources.folder_table import FolderTable
from tillwise.sources.formats import FileFormat
from tillwise.sources.schemas import SOURCE_SCHEMAS, to_ddl
from tillwise.sources.shop import Source, read_table
from tillwise.sources.till_files import (
    RAW_FILE_FORMAT,
    prepare_archive_for_write,
    scan_files,
)
from tillwise.workspace import scratch_scope

MAX_FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

_REPLAY_FORMAT = FileFormat("parquet", writing={"partitionBy": "wave"})


def read_table_stream(
    spark: SparkSession, source: Source, table: str, folder: str, landing: str | None
) -> DataFrame:
    """Stream the rows of ``table`` from Parquet files arriving in ``<landing>/<table>``.

    If ``landing`` is None, replay the source table in a few batches, in arbitrary order.
    """
    if landing is None:
        df = read_table(spark, source, table)
        replay_df = df.withColumn(
            "wave", F.pmod(F.xxhash64(*df.columns), REPLAY_BATCHES)
        )
        path, files_per_batch = _stage_replay(
            replay_df, f"{folder}/replay/{table}", _REPLAY_FORMAT
        )
    else:
        path = f"{landing}/{table}"
        files_per_batch = MAX_FILES_PER_BATCH
    reader = _create_stream_reader(spark, files_per_batch).schema(
        to_ddl(SOURCE_SCHEMAS[table])
    )
    return reader.parquet(path, recursiveFileLookup=True)


def read_till_stream(
    spark: SparkSession, source: Source, folder: str, landing: str | None
) -> DataFrame:
    """Stream text lines from the till files in ``landing``, or replay the archive if it is None."""
    if landing is None:
        archive_df = prepare_archive_for_write(
            read_table(spark, source, "till_exports")
        )
        path, files_per_batch = _stage_replay(
            archive_df, f"{folder}/replay/till_exports", RAW_FILE_FORMAT
        )
    else:
        path = landing
        files_per_batch = MAX_FILES_PER_BATCH
    return scan_files(_create_stream_reader(spark, files_per_batch), path)


def process_batches(
    stream_df: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], None],
    tables: Sequence[FolderTable],
) -> None:
    """Call ``batch_handler`` with each new batch and its id until all available files are processed.

    Versions this run writes to ``tables`` are retained only if needed to retry the latest batch.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)
        for table in tables:
            table.tidy(batch_id - 1)

    writer = stream_df.writeStream.foreachBatch(process_and_clean_up)
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{folder}/checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default, Spark skips late-arriving files that are over a week older than the newest file.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _stage_replay(df: DataFrame, path: str, file_format: FileFormat) -> tuple[str, int]:
    """Stage ``df`` for replay and return its folder and files per batch. Restarts reuse the files."""
    replay_table = FolderTable(df.sparkSession, path, file_format)
    replay_table.replace(df, version=0)
    (location,) = replay_table.locations()
    files_df = df.sparkSession.read.load(
        location, "binaryFile", recursiveFileLookup=True
    )
    files_per_batch = math.ceil(len(files_df.inputFiles()) / REPLAY_BATCHES)
    return location, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
