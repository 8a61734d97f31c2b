"""Read from and write to SQL databases using Spark's JDBC connector."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillwise.workspace import materialize

JDBC_FETCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3

_JDBC_OPTIONS_CLASS = "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"


@dataclass(frozen=True)
class Database:
    """A SQL database configured with JDBC options (``url``, ``user``, etc.).

    The options are passed to Spark and are never persisted, logged or displayed. ``connections``
    limits the number of tasks that connect concurrently. ``text_type`` is the SQL type of string
    columns in newly created tables; None uses Spark's default.
    """

    options: Mapping[str, str] = field(repr=False)
    connections: int = 8
    text_type: str | None = None

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery, range-partitioned on the integer column ``split_by``.

        String predicates are not pushed down. A database may ignore case or padding in string
        comparisons, so filtering out the category 'DELIVERY' would also drop 'delivery'.
        """
        df = self._scan(spark, table)
        partition_col = next(
            (name for name in df.columns if name.lower() == split_by), None
        )
        if partition_col and self.connections > 1:
            quoted_col = self.quote(spark, partition_col)
            lower, upper = self.aggregate(
                spark, table, f"MIN({quoted_col})", f"MAX({quoted_col})"
            )
            if lower is not None:
                bounds = {"lowerBound": int(lower), "upperBound": int(upper)}
                df = self._scan(
                    spark,
                    table,
                    partitionColumn=partition_col,
                    numPartitions=self.connections,
                    **bounds,
                )
        # Spark only pushes down predicates on bare columns, so a no-op concat prevents pushdown.
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return df.withColumns(
            {name: F.concat(df[name], F.lit("")) for name in string_cols}
        )

    def aggregate(self, spark: SparkSession, table: str, *aggregates: str) -> tuple:
        """Evaluate SQL aggregate expressions over a table in the database."""
        columns = ", ".join(
            f"{expr} AS value_{index}" for index, expr in enumerate(aggregates)
        )
        return tuple(
            self._scan(spark, f"(SELECT {columns} FROM {table}) totals").first()
        )

    def quote(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect(spark).quoteIdentifier(column)

    def transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements atomically in a single transaction."""
        scala_options = spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": "unused"}
        )
        options = getattr(spark._jvm, _JDBC_OPTIONS_CLASS)(scala_options)
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def table(self, spark: SparkSession, name: str) -> "DatabaseTable":
        """Return a handle to the named table for use as a job's target."""
        return DatabaseTable(spark, self, name)

    def _dialect(self, spark: SparkSession):
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"])

    def _scan(
        self, spark: SparkSession, table: str, **partition_options: object
    ) -> DataFrame:
        options = {"fetchsize": JDBC_FETCH_SIZE, **self.options, **partition_options}
        return spark.read.format("jdbc").options(**options, dbtable=table).load()


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the same interface as ``FolderTable``.

    Rows are fully materialized before the table is modified, so a failed computation leaves it
    unchanged. ``reload`` and ``append`` load a staging table in parallel and then copy it in a
    single transaction. They never drop the target table and are atomic even if interrupted.
    """

    spark: SparkSession = field(repr=False)
    database: Database
    name: str

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.database.read(self.spark, self.name, split_by="id")

    def replace(self, rows: DataFrame) -> None:
        """Drop the table if it exists and create it from ``rows``."""
        # If an executor is lost just after a commit, the retried task inserts duplicate rows.
        rows = materialize(rows)
        expected_count = rows.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._writer(rows).mode("overwrite").save()
            if self.database.aggregate(self.spark, self.name, "COUNT(*)") == (
                expected_count,
            ):
                return
        raise RuntimeError(
            f"Table {self.name} does not hold the {expected_count} rows loaded into it"
        )

    def reload(self, rows: DataFrame, ranked_by: str | None = None) -> None:
        """Delete all rows and insert ``rows``, preserving the table definition.

        Rows are inserted in descending ``ranked_by`` order so that auto-increment ids follow the
        ranking. The ``ranked_by`` column itself is not inserted.
        """
        with self._staged(rows, ranked_by) as insert_sql:
            self.database.transact(self.spark, f"DELETE FROM {self.name}", insert_sql)

    def append(self, rows: DataFrame) -> None:
        """Insert ``rows``, using the table's defaults for any missing columns."""
        with self._staged(rows) as insert_sql:
            self.database.transact(self.spark, insert_sql)

    @contextmanager
    def _staged(self, rows: DataFrame, ranked_by: str | None = None) -> Iterator[str]:
        """Load ``rows`` into a staging table, yield the INSERT that copies it, and drop it on exit."""
        quote = partial(self.database.quote, self.spark)
        name_map = {
            name.lower(): name
            for name in self.database.read(self.spark, self.name).columns
        }
        source_cols = [name for name in rows.columns if name != ranked_by]
        target_cols = ", ".join(
            quote(name_map.get(name.lower(), name)) for name in source_cols
        )
        staging_table = self.database.table(
            self.spark, f"tillwise_{uuid.uuid4().hex[:16]}"
        )
        select_sql = (
            f"SELECT {', '.join(map(quote, source_cols))} FROM {staging_table.name}"
        )
        order_clause = f" ORDER BY {quote(ranked_by)} DESC" if ranked_by else ""
        staging_table.replace(rows)
        try:
            yield f"INSERT INTO {self.name} ({target_cols}) {select_sql}{order_clause}"
        finally:
            self.database.transact(self.spark, f"DROP TABLE {staging_table.name}")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        options = {
            "batchsize": JDBC_FETCH_SIZE,
            "numPartitions": self.database.connections,
        }
        string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
        if string_cols and self.database.text_type:
            column_types = (f"{name} {self.database.text_type}" for name in string_cols)
            options["createTableColumnTypes"] = ", ".join(column_types)
        options.update(self.database.options, dbtable=self.name)
        return rows.write.format("jdbc").options(**options)
