"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List the sorted names of direct children matching a glob; empty if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, in the form Spark reports for input files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def publish_file(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Move a staged file over ``target_path``, atomically where the store supports it."""
    fs, source_path = _resolve_hadoop_path(spark, staged_path)
    context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    context = context_class.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context.rename(source_path, _resolve_hadoop_path(spark, target_path)[1], options)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only for randomly named folders created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder under ``parent`` that is deleted when the application exits."""
    fs, temp_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(temp_path)
    return temp_path.toString()


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str = ""
) -> Iterator[str]:
    """Create a unique folder under ``parent`` and delete it when the context exits."""
    fs, temp_path = _create_unique_folder(spark, parent, prefix)
    try:
        yield temp_path.toString()
    finally:
        fs.delete(temp_path, True)


def _create_unique_folder(spark: SparkSession, parent: str, prefix: str = ""):
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/{prefix}tillwise-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
