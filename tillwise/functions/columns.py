"""Small helpers for building column lists."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def as_column(column: Column | str) -> Column:
    """Return a Column for a column name or expression."""
    return F.col(column) if isinstance(column, str) else column


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single call, regardless of its length."""
    return F.expr(
        f"CAST(array({', '.join(f'{value:d}L' for value in values)}) AS array<bigint>)"
    )
