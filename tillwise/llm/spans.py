"""Interval operations on document offsets, and removal of spans from text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    LANE_STRIDE,
    Ragged,
    covered_intervals,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from tillwise.llm.frames import Columns, with_surrogate_key

RANGES_SCHEMA = "place long, start int, end int"
SPAN_REMOVAL_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class Lanes(NamedTuple):
    """Half-open ranges in a batch, with positions encoded as ``row * LANE_STRIDE + offset``."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "Lanes":
        """Build ranges from row indices and offsets within those rows."""
        return cls(rows * LANE_STRIDE + starts, rows * LANE_STRIDE + ends)

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Lanes":
        """Build ranges from a list of ``(start, end)`` per row. Null lists are treated as empty."""
        rows = np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0))
        return cls.of(
            rows, *(lists.flatten().field(name).to_numpy() for name in ("start", "end"))
        )

    @classmethod
    def from_points(cls, points: np.ndarray) -> "Lanes":
        """Build ranges from encoded positions, which must be strictly increasing."""
        is_start = run_starts(points - np.arange(len(points)))
        return cls(points[is_start], points[np.roll(is_start, -1)] + 1)

    def points(self) -> np.ndarray:
        """Expand the ranges into individual encoded positions."""
        return concat_ranges(self.starts, self.ends - self.starts)

    def merged(self, reach: int = 0) -> "Lanes":
        """Return the union of the ranges after extending each end by ``reach``."""
        return Lanes(*covered_intervals(self.starts, self.ends + reach))

    def without(self, other: "Lanes") -> "Lanes":
        """Subtract ``other`` from the union of these ranges."""
        merged = self.merged()
        weights = np.repeat([1, -1], [len(merged.starts), len(other.starts)])
        return Lanes(
            *covered_intervals(*map(np.concatenate, zip(merged, other)), weights)
        )

    def where(self, mask: np.ndarray) -> "Lanes":
        """Return the ranges selected by ``mask``."""
        return Lanes(self.starts[mask], self.ends[mask])

    @property
    def rows(self) -> np.ndarray:
        """The row index of each range."""
        return self.starts // LANE_STRIDE

    def columns(self, doc_keys: np.ndarray) -> dict[str, np.ndarray]:
        """Convert to ``RANGES_SCHEMA`` columns, given each row's surrogate key."""
        return {
            "place": doc_keys[self.rows],
            "start": self.starts % LANE_STRIDE,
            "end": self.ends % LANE_STRIDE,
        }


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Return the surrogate key ``place``, ``doc_id``, and ``text`` as UTF-8 bytes."""
    return with_surrogate_key(documents, "doc_id", "text").selectExpr(
        "place", "bigint(row.doc_id) AS doc_id", "binary(string(row.text)) AS text"
    )


def collect_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's ranges into one array, bounded in size by the document's length."""
    return ranges.groupBy("place").agg(
        F.collect_list(F.struct("start", "end")).alias(output_col)
    )


def remove_spans(documents: pa.RecordBatch, spans: Lanes) -> Columns:
    """Remove sorted, non-overlapping byte ranges and return ``SPAN_REMOVAL_SCHEMA`` columns."""
    texts = Ragged.from_binary(documents["text"])
    lengths = spans.ends - spans.starts
    starts = spans.starts % LANE_STRIDE
    span_offsets = np.searchsorted(spans.rows, np.arange(len(documents) + 1))
    kept_bytes = np.delete(
        texts.values, concat_ranges(texts.offsets[spans.rows] + starts, lengths)
    )
    span_structs = pa.StructArray.from_arrays(
        [starts, starts + lengths], ["start", "end"]
    )
    return {
        "doc_id": documents["doc_id"],
        "n_bytes": texts.lengths,
        "spans": pa.ListArray.from_arrays(span_offsets, span_structs),
        "kept": Ragged(
            kept_bytes, texts.offsets - lengths_to_offsets(lengths)[span_offsets]
        ).to_binary(),
    }
