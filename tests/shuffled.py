"""Helpers for reading shuffle metrics from the final plans of a query and its materialized steps."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def collect_with_plans(
    build_df: Callable[[], DataFrame], capsys
) -> tuple[list[tuple], str]:
    """Return the sorted rows of ``build_df()`` and the executed plans, including Parquet writes."""
    original_write = DataFrameWriter.parquet

    def collect_and_explain(df: DataFrame) -> list[tuple]:
        table = df.toArrow()
        df.explain("formatted")
        return list(zip(*table.to_pydict().values()))

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        collect_and_explain(writer._df.select("*"))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", explain_and_write)
        rows = collect_and_explain(build_df())
    return sorted(rows), capsys.readouterr().out


def max_exchange_rows(plans: str) -> float:
    """Return the row count of the largest exchange, to three significant digits."""
    return max(map(float, re.findall(r"rowCount=([\d.E+]+)", plans)))


def shuffle_row_counts(plans: str) -> list[float]:
    """Return the row count of each shuffle, to three significant digits.

    Within each plan, the last shuffle is listed first.
    """
    return list(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plans))
    )


def shuffled_bytes(plans: str) -> float:
    """Return the total uncompressed size of all shuffles in bytes."""
    sizes = re.findall(r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", plans)
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


def shuffled_columns(plans: str) -> set[str]:
    """Return the names of all shuffled columns."""
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput.*", plans)))
    )


def session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session without automatic broadcast joins, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
