"""Helpers for comparing a job's output with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.sources.schemas import SOURCE_SCHEMAS
from tillwise.specifications import with_shared_ctes


def run_sql(source: str, statement: str, **dataframes: DataFrame) -> pa.Table:
    """Run SQL over the tables in a source directory and any additional named DataFrames."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SOURCE_SCHEMAS:
            path = Path(source, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def query_rows(source: str, statement: str, **dataframes: DataFrame) -> list[tuple]:
    """Return the rows of a query that may reference the shared CTEs, such as ``holdings``."""
    return as_rows(run_sql(source, with_shared_ctes(statement), **dataframes))


def as_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        as_rows((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    with duckdb.connect() as connection:
        connection.register("actual", actual).register("expected", expected)
        actual_sorted, expected_sorted = (
            connection.sql(f"FROM {name} ORDER BY ALL").to_arrow_table()
            for name in ("actual", "expected")
        )
    for name in actual_sorted.column_names:
        if pa.types.is_floating(actual_sorted[name].type):
            assert (
                actual_sorted[name].is_null().equals(expected_sorted[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_sorted[name], expected_sorted[name], 1e-9, 1e-12, err_msg=name
            )
        elif not actual_sorted[name].equals(expected_sorted[name]):
            for row, expected_row in zip(
                as_rows(actual_sorted), as_rows(expected_sorted)
            ):
                assert row == expected_row


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)
