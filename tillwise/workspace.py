"""Per-run scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, partial
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import folders

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


@lru_cache(maxsize=8)
def _get_run_folder(spark: SparkSession, parent: str) -> str:
    return folders.create_temp_folder(spark, parent)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on application exit."""
    folder = _scratch_scope.get() or _get_run_folder(
        spark, get_checkpoint_folder(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, limiting storage use in loops."""
    with folders.temporary_folder(spark, get_checkpoint_folder(spark)) as path:
        token = _scratch_scope.set(path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(frame: DataFrame, releasing: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates lineage like a checkpoint, but also supports column pruning and gives Spark
    accurate size statistics for planning broadcast joins. ``releasing`` lists superseded scratch
    tables to delete after the write, such as the previous iteration's result.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _table_paths[materialized_df] = path
    release_materialized(*releasing)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        if df in _table_paths:
            folders.remove_temp_folder(df.sparkSession, _table_paths.pop(df))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` concurrently to a small number of items and return the results."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
