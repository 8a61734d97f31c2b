"""Read a shop's tables from a folder of Parquet tables or from a SQL database."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.database import Database
from tillwise.sources.folder_table import FolderTable
from tillwise.sources.schemas import SOURCE_SCHEMAS, conform_to_schema
from tillwise.workspace import map_concurrently

Source = str | Database


class Shop(NamedTuple):
    """The five sales tables that rules are mined from."""

    sale_details: DataFrame
    sales_master: DataFrame
    contacts_master: DataFrame
    inventory_master: DataFrame
    lookup_master: DataFrame


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table and conform it to its declared schema.

    For a folder source, ``<table>.parquet`` is plain Parquet or a ``FolderTable`` written by a job.
    """
    if isinstance(source, Database):
        partition_col = next(
            name for name, dtype in SOURCE_SCHEMAS[table].items() if dtype == "bigint"
        )
        return conform_to_schema(
            source.read(spark, table, split_by=partition_col), table
        )
    folder_table = FolderTable(spark, f"{source}/{table}.parquet")
    return conform_to_schema(
        spark.read.parquet(*folder_table.locations() or [folder_table.path]), table
    )


def read_shop(spark: SparkSession, source: Source, **overrides: DataFrame) -> Shop:
    """Read and validate the five sales tables up front, except those supplied in ``overrides``."""
    tables = [name for name in Shop._fields if name not in overrides]
    dfs = map_concurrently(
        spark, lambda table: read_table(spark, source, table), tables
    )
    return Shop(**dict(zip(tables, dfs)), **overrides)
