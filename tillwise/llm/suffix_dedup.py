"""Exact substring deduplication using suffix arrays over collections of text segments.

A single suffix array cannot span a cluster, so text is partitioned to co-locate equal windows.
A window's *anchor* is its minimizer, the smallest hash among its shorter substrings, and a
*segment* is a run of windows that share an anchor. Equal windows have equal anchors, so grouping
by anchor keeps all duplicates together. Identical segments are deduplicated first. Suffix sorting
is then skipped for a segment that is the only occurrence of its anchor, and for a window whose
hash is unique in its collection. Hashes only route segments; equality is checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    LANE_STRIDE,
    Ragged,
    mix,
    chunk_slices,
    concat_ranges,
    run_starts,
)
from tillwise.llm.collection_bwt import MAX_COMMON_PREFIX, suffix_array
from tillwise.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    numpy_columns,
    aggregate_for_skew_join,
    materialize_to_scratch,
    total,
)
from tillwise.llm.recurrence import recurring
from tillwise.llm.spans import (
    SPAN_REMOVAL_SCHEMA,
    RANGES_SCHEMA,
    Lanes,
    remove_spans,
    collect_ranges,
    to_keyed_bytes,
)
from tillwise.llm.texts import sliding_uint64, text_chunk_slices
from tillwise.sources import folders
from tillwise.workspace import release_materialized, new_scratch_path

MIN_WINDOW = 8

_COLLECTION_BYTES = 1 << 20


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share the same anchor position."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def remove_repeated_bytes(
    documents: DataFrame, window: int = 100, crowd: int = 2_000
) -> DataFrame:
    """Remove duplicate substrings of at least ``window`` bytes.

    Returns each document's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a ``window``-byte substring that also starts earlier, either in
    a document with a smaller id or in the same document, overlaps included. Substrings are matched
    against the original input and never cross documents. A span may split a multi-byte character.

    Null text is treated as empty, duplicate rows are deduplicated like any other text, and null
    ids sort last. Identical segments are indexed once, at their first occurrence. A hot anchor
    with more than ``crowd`` distinct segments is split using longer anchors, up to the full window.
    """
    if not MIN_WINDOW <= window <= MAX_COMMON_PREFIX:
        raise ValueError(
            f"The window must be from {MIN_WINDOW} to {MAX_COMMON_PREFIX} bytes"
        )
    anchor_sizes = sorted(
        {max(window * tenths // 10, MIN_WINDOW) for tenths in (4, 8, 10)}
    )
    texts = to_keyed_bytes(documents)
    candidates = materialize_to_scratch(
        collect_ranges(
            _find_candidate_ranges(texts, window, anchor_sizes[0]), "suspects"
        )
    )
    candidate_texts = texts.join(candidates, "place").selectExpr(
        "place",
        f"""inline(transform(suspects, s -> struct(
                s.start, substring(text, s.start + 1, s.end - s.start + {window - 1}) AS text)))""",
    )
    spark = documents.sparkSession
    scratch = folders.qualify_path(spark, new_scratch_path(spark, "transforms"))
    first_occurrences = []
    for size in anchor_sizes:
        segments = _deduplicate_segments(candidate_texts, window, size)
        is_hot_anchor = (F.col("variants") > crowd) & F.lit(size < window)
        singletons = segments.where("sightings = 1")
        to_index = (
            segments.where(~is_hot_anchor)
            .where("sightings > 1")
            .drop("variants", "sightings")
        )
        first_ranges = map_groups(
            to_index,
            "anchor",
            partial(_find_first_occurrences, window, scratch),
            RANGES_SCHEMA,
        )
        end = F.col("start") + F.length("text") - (window - 1)
        first_occurrences.append(
            materialize_to_scratch(
                first_ranges.union(singletons.select("place", "start", end))
            )
        )
        candidate_texts = segments.where(is_hot_anchor).select("place", "start", "text")
        if candidate_texts.isEmpty():
            break
    doc_ranges = candidates.join(
        collect_ranges(reduce(DataFrame.union, first_occurrences), "firsts"),
        "place",
        "left",
    )
    return map_batches(
        texts.join(doc_ranges, "place", "left"),
        partial(_remove_repeats, window),
        SPAN_REMOVAL_SCHEMA,
    )


def _find_candidate_ranges(texts: DataFrame, window: int, size: int) -> DataFrame:
    """Return the ranges of window start offsets whose anchor occurs more than once."""

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in text_chunk_slices(batch["text"]):
            runs = _find_anchor_runs(
                Ragged.from_binary(batch["text"][rows]), window, size
            )
            doc_keys = batch["place"][rows].to_numpy()[runs.rows]
            yield {
                "key": runs.anchors,
                "place": doc_keys,
                "start": runs.starts,
                "count": runs.counts,
            }

    def merge_adjacent_ranges(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_keys, starts, counts = numpy_columns(batch, "place", "start", "count")
        doc_keys, rows = np.unique(doc_keys, return_inverse=True)
        yield Lanes.of(rows, starts, starts + counts).merged().columns(doc_keys)

    expected_count = 2 * total(texts, F.length("text")) // (window - size + 2)
    duplicate_anchors = recurring(
        texts,
        extract_anchors,
        "key long, place long, start int, count short",
        expected_count,
    )
    return map_groups(
        duplicate_anchors.drop("key"), "place", merge_adjacent_ranges, RANGES_SCHEMA
    )


def _deduplicate_segments(
    candidate_texts: DataFrame, window: int, size: int
) -> DataFrame:
    """Return the first occurrence of each segment, with per-anchor counts.

    ``variants`` counts the anchor's distinct segments, and ``sightings`` its occurrences in them.
    """
    schema = "anchor long, text binary, place long, start int, seen long"
    segments = map_batches(
        candidate_texts, partial(_extract_segments, window, size), schema
    )
    merged = segments.groupBy("anchor", "text").agg(
        F.min(F.struct("place", "start")).alias("first"), F.max("seen").alias("seen")
    )
    distinct = materialize_to_scratch(
        merged.select("anchor", "text", "first.*", "seen")
    )
    anchor_counts = aggregate_for_skew_join(
        distinct, "anchor", variants=F.count("*"), sightings=F.sum("seen")
    )
    with_counts = materialize_to_scratch(
        distinct.join(anchor_counts, "anchor").drop("seen")
    )
    release_materialized(distinct)
    return with_counts


def _extract_segments(
    window: int, size: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Split texts into segments, merging nearby runs that share an anchor, as in periodic text."""
    for rows in text_chunk_slices(batch["text"]):
        texts = Ragged.from_binary(batch["text"][rows])
        doc_keys, base_offsets = numpy_columns(batch[rows], "place", "start")
        runs = _find_anchor_runs(texts, window, size)
        first_runs = np.flatnonzero(
            run_starts(runs.rows, runs.anchors, runs.starts // window)
        )
        row_indices = runs.rows[first_runs]
        starts = runs.starts[first_runs]
        lengths = np.add.reduceat(runs.counts, first_runs) + window - 1
        yield {
            "anchor": runs.anchors[first_runs],
            "text": texts.cut(texts.offsets[row_indices] + starts, lengths).to_binary(),
            "place": doc_keys[row_indices],
            "start": base_offsets[row_indices] + starts,
            "seen": np.diff(first_runs, append=len(runs.rows)),
        }


def _find_anchor_runs(texts: Ragged, window: int, size: int) -> _AnchorRuns:
    """Group windows into runs by anchor position. Hash ties go to the leftmost substring."""
    hashes = _aggregate_by_doubling(mix(sliding_uint64(texts.values)), 8, size, _chain)
    sort_keys = (hashes & np.uint64(-LANE_STRIDE % (1 << 64))) | np.arange(
        len(hashes), dtype=np.uint64
    )
    min_keys = _aggregate_by_doubling(
        sort_keys, 1, window - size + 1, lambda left, right, _: np.minimum(left, right)
    )
    is_run_start = run_starts(min_keys)
    is_run_start[texts.offsets[:-1][texts.lengths >= window]] = True
    run_offsets = np.flatnonzero(is_run_start)
    rows, starts = texts.locate(run_offsets)
    windows_left = texts.lengths[rows] - window + 1 - starts
    counts = np.minimum(np.diff(run_offsets, append=len(min_keys)), windows_left)
    in_bounds = counts > 0
    anchors = hashes[min_keys[run_offsets[in_bounds]] % np.uint64(LANE_STRIDE)].view(
        np.int64
    )
    return _AnchorRuns(rows[in_bounds], starts[in_bounds], counts[in_bounds], anchors)


def _aggregate_by_doubling(
    values: np.ndarray, reach: int, target_width: int, combine
) -> np.ndarray:
    """Widen a sliding-window aggregate from ``reach`` to ``target_width`` positions by doubling."""
    while reach < target_width:
        step = min(reach, target_width - reach)
        values = combine(values[:-step], values[step:], reach)
        reach = reach + step
    return values


def _chain(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    combined = left * (mix(np.array([reach], np.uint64)) | np.uint64(1))
    combined += right
    return combined


def _find_first_occurrences(
    window: int, scratch: str, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the ranges of window start offsets at which a substring first occurs."""
    bounds = np.append(
        np.flatnonzero(run_starts(batch["anchor"].to_numpy())), len(batch)
    )
    sizes = np.diff(Ragged.from_binary(batch["text"]).offsets[bounds])
    for anchor_slice in chunk_slices(sizes, _COLLECTION_BYTES):
        collection = batch[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        doc_keys, base_offsets = numpy_columns(collection, "place", "start")
        doc_keys, doc_indices = np.unique(doc_keys, return_inverse=True)
        segments = Ragged.from_binary(collection["text"])
        first_positions, segments, base_offsets = _split_unique_windows(
            segments, doc_indices * LANE_STRIDE + base_offsets, window
        )
        if len(base_offsets):
            suffixes = suffix_array(segments, scratch)
            # Suffixes starting with the same window are adjacent, with no short suffix between them.
            positions = concat_ranges(base_offsets, segments.lengths)[
                suffixes.positions
            ]
            has_full_window = (
                concat_ranges(-segments.lengths, segments.lengths)[suffixes.positions]
                <= -window
            )
            group_starts = np.flatnonzero(suffixes.common[has_full_window] < window)
            first_positions = np.concatenate(
                [
                    first_positions,
                    np.minimum.reduceat(positions[has_full_window], group_starts),
                ]
            )
        yield Lanes.from_points(np.sort(first_positions)).columns(doc_keys)


def _split_unique_windows(
    segments: Ragged, base_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return unique window positions, the remaining distinct segments and their earliest offsets.

    Segments that differed only at their edges are identical once trimmed, and are deduplicated too.
    """
    counts = segments.lengths - window + 1
    starts = concat_ranges(segments.offsets[:-1], counts)
    positions = concat_ranges(base_offsets, counts)
    hashes = _aggregate_by_doubling(
        mix(sliding_uint64(segments.values)), 8, window, _chain
    )[starts]
    hash_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    has_duplicate_hash = np.bincount(hash_ids)[hash_ids] > 1
    runs = Lanes.from_points(starts[has_duplicate_hash])
    trimmed = segments.cut(runs.starts, runs.ends - runs.starts + window - 1)
    distinct = trimmed.to_binary().dictionary_encode()
    rows, offsets = segments.locate(runs.starts)
    earliest = np.full(len(distinct.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(earliest, distinct.indices.to_numpy(), base_offsets[rows] + offsets)
    return (
        positions[~has_duplicate_hash],
        Ragged.from_binary(distinct.dictionary),
        earliest,
    )


def _remove_repeats(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    for rows in text_chunk_slices(batch["text"]):
        chunk = batch[rows]
        duplicates = Lanes.from_lists(chunk["suspects"]).without(
            Lanes.from_lists(chunk["firsts"])
        )
        yield remove_spans(chunk, duplicates.merged(reach=window - 1))
