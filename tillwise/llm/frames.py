"""The Spark steps that the corpus operators share."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.columns import alias_columns
from tillwise.llm.arrays import run_starts
from tillwise.llm.texts import CHUNK_BYTES, text_chunk_slices
from tillwise.operators.ranking import number_rows
from tillwise.operators.shuffles import repartition_for_fanout
from tillwise.workspace import materialize

Columns = Mapping[str, object]
BatchTransform = Callable[[pa.RecordBatch], Iterable[Columns]]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"


def materialize_to_scratch(frame: DataFrame) -> DataFrame:
    """``frame`` as a table in the shared scratch folder, with its shuffle files freed at once."""
    settings = frame.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP)
    settings.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(frame)
    finally:
        settings.set(_SHUFFLE_CLEANUP, before)
        trim_native_memory(frame.sparkSession)


def trim_native_memory(spark: SparkSession) -> str | None:
    """Have the session's JVM give back what it freed outside its heap, and return its report.

    Compiling large plans takes much of that memory for a moment, and the C library would keep it
    for good. A JVM without this command is left as it is.
    """
    jvm = spark._jvm
    with suppress(Py4JError):
        methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        command = spark.sparkContext._gateway.new_array(jvm.Object, 4)
        command[0] = jvm.javax.management.ObjectName(_JVM_COMMANDS)
        command[1] = "systemTrimNativeHeap"
        commands = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        return invoke.invoke(commands, command)
    return None


@dataclass(frozen=True)
class SharedTable:
    """A stored table of bounded size that each task reads for itself, so no one has to send it."""

    files: list[str]
    fields: pa.Schema

    @cached_property
    def rows(self) -> pa.RecordBatch:
        """The whole table, read on first use."""
        parts = [pa.RecordBatch.from_pylist([], self.fields)]
        for file in self.files:
            batches = pq.ParquetFile(file).iter_batches(use_threads=False)
            parts += [batch.cast(self.fields) for batch in batches]
        return pa.concat_batches(parts)


def shared(frame: DataFrame) -> SharedTable:
    """Store ``frame`` in few files, for every task to read."""
    table = materialize_to_scratch(frame.hint("rebalance"))
    return SharedTable(sorted(table.inputFiles()), to_arrow_schema(table.schema))


def aggregate_for_skew_join(
    frame: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Aggregates by ``key``, fit to be joined back to rows among which one key is hot.

    Spark splits a hot key only if both sides of the join come straight from a shuffle. Passing
    the key through an aggregate function hides that the result is partitioned by it already.
    """
    groups = frame.groupBy(F.col(key).alias("_key"))
    return groups.agg(F.max(key).alias(key), *alias_columns(aggregates)).drop("_key")


def total(frame: DataFrame, amount: Column) -> int:
    """The sum of ``amount`` over all rows, 0 if there are none."""
    return frame.agg(F.sum(amount)).first()[0] or 0


def sample_by_hash(frame: DataFrame, content: str, size: int, seed: int) -> DataFrame:
    """The rows that have one of the ``size`` distinct contents with the least seeded hashes."""
    draw = F.xxhash64(F.lit(seed), content)
    ranked = number_rows(frame.select(draw.alias("draw")).distinct(), ["draw"], "rank")
    return frame.where(
        draw <= ranked.where(F.col("rank") <= size).agg(F.max("draw")).first()[0]
    )


def with_surrogate_key(frame: DataFrame, id_column: str, content: str) -> DataFrame:
    """Each whole ``row`` with its ``place``: a number of its own that follows the order of ids.

    Sound ids serve as they are. Otherwise rows that share an id are ordered by a hash of
    ``content``, and rows without an id come last. Inside ``row`` no column name can clash.
    """
    rows = frame.select(F.struct("*").alias("row"))
    identity = F.col("row")[id_column]
    uses = rows.groupBy(identity.alias("id")).count()
    if uses.where("id IS NULL OR count > 1").isEmpty():
        return rows.withColumn("place", identity.cast("long"))
    rows = materialize_to_scratch(
        rows.withColumn("tie", F.monotonically_increasing_id())
    )
    order = [identity.asc_nulls_last(), F.xxhash64(F.col("row")[content]), F.col("tie")]
    return number_rows(rows, order, "place").drop("tie")


def assign_tiles(rows: DataFrame) -> DataFrame:
    """Seat rows so that each one that ``asks`` shares one ``tile`` with each other of its ``key``.

    A key has a grid of ``down`` by ``across`` tiles. By the hash of its ``place``, an asking row
    gets one line of the grid and any other row one column, so a hot key fills many small tiles.
    """
    asks = F.col("asks")
    own = F.pmod(F.xxhash64("place"), F.expr("IF(asks, down, across)"))
    visit = F.col("_visit")
    visits = rows.withColumn(
        "_visit", F.expr("explode(sequence(0L, IF(asks, across, down) - 1))")
    )
    tile = F.when(asks, F.xxhash64("key", own, visit)).otherwise(
        F.xxhash64("key", visit, own)
    )
    return visits.withColumn("tile", tile).drop("_visit", "down", "across")


def map_batches(frame: DataFrame, step: BatchTransform, schema: str) -> DataFrame:
    """Apply ``step`` to each Arrow batch. It yields the columns of ``schema`` by name."""
    return map_partitions(frame, step, schema, iter)


def map_groups(
    frame: DataFrame, key: str, step: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``step`` to batches of whole groups, sorted by ``key``. Groups must be bounded."""
    ordered = repartition_for_fanout(frame, key).sortWithinPartitions(key)
    return map_partitions(ordered, step, schema, partial(_whole_groups, key))


def map_partitions(
    frame: DataFrame, step: Callable, schema: str, rebatch: Callable
) -> DataFrame:
    """Apply ``step`` to each item that ``rebatch`` makes of a partition's Arrow batches."""
    layout = StructType.fromDDL(schema)
    large = (
        frame.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    fields = to_arrow_schema(layout, prefers_large_types=large)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(filter(len, batches)):
            for columns in step(batch):
                yield _record_batch(columns, fields)
        _release_unused_memory()

    run.__name__ = getattr(step, "func", step).__name__
    return frame.mapInArrow(run, layout)


def apply_text_udf(
    step: Callable[[pa.Array], Columns],
    schema: str,
    text: Column | str,
    size: int = CHUNK_BYTES,
) -> Column:
    """A struct of ``schema`` for each text. ``step`` gets valid texts, ``size`` bytes at a time."""
    layout = StructType.fromDDL(schema)
    fields = to_arrow_schema(layout)

    def run(texts: pa.Array) -> pa.Array:
        parts = [
            _record_batch(step(texts[rows]), fields)
            for rows in text_chunk_slices(texts, size)
        ]
        _release_unused_memory()
        return pa.Table.from_batches(parts, fields).to_struct_array().combine_chunks()

    run.__name__ = step.__name__
    return F.arrow_udf(run, layout)(F.make_valid_utf8(text))


def numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list:
    """Columns without nulls as numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def split_groups(keys: pa.Array) -> list[np.ndarray]:
    """The row numbers of each group of a batch that is sorted by ``keys``."""
    return np.split(
        np.arange(len(keys)), np.flatnonzero(run_starts(keys.to_numpy()))[1:]
    )


def _release_unused_memory() -> None:
    """Python workers outlive their tasks, and Arrow and the C library keep what those freed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def _record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in fields]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


def _whole_groups(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Holds each batch's last group back, since the next batch may continue it."""
    waiting = []
    for batch in batches:
        last_group = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group or (waiting and waiting[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
    if waiting:
        yield pa.concat_batches(waiting)
