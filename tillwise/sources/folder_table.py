"""Versioned, folder-backed tables with atomic writes.

Each write goes to a new numbered subfolder and is committed once Spark writes its ``_SUCCESS``
marker. A table consists of its latest ``full`` subfolder plus any later ``part`` subfolders, where
``part8`` covers the eight versions ending at its number. Writes never rename or delete existing
data, so an interrupted write leaves either the old or the new table, even on an object store.
Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.sources import folders
from tillwise.sources.formats import PARQUET, FileFormat

MergeAggregates = Mapping[str, Callable[[str], Column]]

# Number of similarly sized parts compacted into one. Tiering limits write amplification.
PARTS_PER_TIER = 8

_SUBFOLDER_PATTERN = re.compile(r"(\d{10})-(full|part)(\d*)-[0-9a-f]+")


class _Version(NamedTuple):
    number: int
    span: int
    path: str


class FolderTable:
    """A versioned table stored as files under ``path``.

    A write may specify a ``version``, such as a run or batch id. It is skipped if the table has
    already reached that version, which makes reruns idempotent. With ``sorted_by``, files are
    sorted by that column so that selective reads on it can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        schema: StructType | str | None = None,
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._format = file_format
        self._schema = schema
        self._sorted_by = sorted_by
        self._written_schemas: dict[str, StructType] = {}

    def version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        active_versions = self._current()
        return active_versions[-1].number if active_versions else None

    def has(self, version: int) -> bool:
        """Return whether the table is at ``version`` or later."""
        latest_version = self.version()
        return latest_version is not None and latest_version >= version

    def locations(self, as_of: int | None = None) -> list[str]:
        """List the table's active subfolders, for applications that read the files directly."""
        return [version.path for version in self._current(as_of)]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of`` if given."""
        versions = self._current(as_of)
        if not versions:
            raise FileNotFoundError(f"No completely written table at {self.path}")
        return self._combine([self._scan(version.path) for version in versions])

    def read_or_empty(self, as_of: int | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if unwritten. Requires a declared schema."""
        if self._current(as_of):
            return self.read(as_of)
        return self.spark.createDataFrame([], self._schema).limit(0)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, creating it if it does not exist."""
        if version is None or not self.has(version):
            self._write(rows, "full", version)

    def reload(self, rows: DataFrame, ranked_by: str | None = None) -> None:
        """Overwrite the table, preserving its schema and filling missing columns with null.

        Folder tables do not generate ids, so the ``ranked_by`` column is simply dropped.
        """
        self.replace(self._in_table_schema(rows.drop(ranked_by) if ranked_by else rows))

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows without rewriting the table, periodically compacting the latest parts."""
        active_versions = self._current()
        if not active_versions:
            self._write(rows, "full", version)
        elif version is None or version > active_versions[-1].number:
            next_version = (
                active_versions[-1].number + 1 if version is None else version
            )
            rows = self._in_table_schema(rows)
            if to_compact := _select_parts_to_compact(active_versions[1:]):
                rows = self._combine(
                    [*(self._scan(part.path) for part in to_compact), rows]
                )
                rows = (
                    rows.repartitionByRange(self._sorted_by)
                    if self._sorted_by
                    else rows
                )
            span = (
                next_version - to_compact[0].number + to_compact[0].span
                if to_compact
                else ""
            )
            self._write(rows, f"part{span}", next_version)

    def tidy(self, keep_from: int) -> None:
        """Delete this instance's subfolders that versions ``keep_from`` and later do not need.

        Subfolders written by other runs are left untouched; ``locations`` lists those in use.
        """
        retained_paths = self.locations(keep_from)
        for path in list(self._written_schemas):
            if (
                path not in retained_paths
                and int(_SUBFOLDER_PATTERN.match(path.rpartition("/")[2])[1])
                < keep_from
            ):
                folders.remove_temp_folder(self.spark, path)
                del self._written_schemas[path]

    def _combine(self, parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts)

    def _in_table_schema(self, rows: DataFrame) -> DataFrame:
        dtypes = dict(self.read().dtypes)
        if unknown_cols := set(rows.columns) - set(dtypes):
            raise ValueError(
                f"The table at {self.path} has no columns {sorted(unknown_cols)}"
            )
        exprs = {
            name: F.col(name) if name in rows.columns else F.lit(None)
            for name in dtypes
        }
        return rows.select(
            *(expr.cast(dtypes[name]).alias(name) for name, expr in exprs.items())
        )

    def _current(self, as_of: int | None = None) -> list[_Version]:
        active_versions: list[_Version] = []
        for name in reversed(
            folders.entries(self.spark, self.path, "[0-9]*-{full,part}*")
        ):
            match = _SUBFOLDER_PATTERN.fullmatch(name)
            if not match or (as_of is not None and int(match[1]) > as_of):
                continue
            if folders.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                number, span = int(match[1]), int(match[3] or 1)
                active_versions.insert(0, _Version(number, span, f"{self.path}/{name}"))
                if match[2] == "full":
                    break
                as_of = number - span
        return active_versions

    def _scan(self, path: str) -> DataFrame:
        schema = self._schema or self._written_schemas.get(path)
        return self.spark.read.load(
            path, self._format.name, schema, **self._format.reading
        )

    def _write(self, rows: DataFrame, kind: str, version: int | None) -> None:
        next_version = (self.version() or 0) + 1 if version is None else version
        path = f"{self.path}/{next_version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        rows = rows.sortWithinPartitions(self._sorted_by) if self._sorted_by else rows
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(path, self._format.name, **self._format.writing)
        self._written_schemas[path] = rows.schema


def _select_parts_to_compact(parts: list[_Version]) -> list[_Version]:
    """Return the latest parts whose tier the next write fills, cascading into higher tiers."""
    start, span_limit = len(parts), PARTS_PER_TIER
    while (
        start >= PARTS_PER_TIER - 1
        and parts[start - PARTS_PER_TIER + 1].span < span_limit
    ):
        start = start - PARTS_PER_TIER + 1
        span_limit = span_limit * PARTS_PER_TIER
    return parts[start:]


def newest(column: str) -> Column:
    """Return a ``KeyedTable`` merge aggregate that keeps the value from the latest upsert."""
    return F.max_by(column, "_part")


class KeyedTable(FolderTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    ``merge`` maps each value column to an aggregate, such as ``F.sum`` or ``newest``, that combines
    stored and incoming values. The remaining columns form the key. An upsert writes only the
    incoming rows, so its cost scales with the batch size rather than the table size. Values are
    merged on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeAggregates,
        sorted_by: str | None = None,
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        super().__init__(spark, path, schema=schema, sorted_by=sorted_by)
        self._keys = [name for name in schema.names if name not in merge]
        self._merge = merge

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert new keys and merge into existing ones. Keys must be unique within ``rows``."""
        self.append(rows.select(*self._schema.names), version)

    def upserts(self, as_of: int | None = None) -> DataFrame:
        """Return the stored rows unmerged, for callers that do their own aggregation."""
        parts = [self._scan(path) for path in self.locations(as_of)]
        return super()._combine(parts) if parts else self.read_or_empty(as_of)

    def _combine(self, parts: list[DataFrame]) -> DataFrame:
        if len(parts) == 1:
            return parts[0]
        indexed_parts = [
            part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
        ]
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self._merge.items()
        ]
        return super()._combine(indexed_parts).groupBy(*self._keys).agg(*agg_exprs)
