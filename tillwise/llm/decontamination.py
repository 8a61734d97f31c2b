"""Detect benchmark contamination using SimHash (Charikar, 2012) over item-sized sliding windows.

Window fingerprints are looked up with multi-index hashing (Norouzi, Punjani and Fleet, 2012). Any
fingerprint within the Hamming radius has at least one block within the radius divided by the number
of blocks, so all such block values are probed. Each candidate item is then verified against the
window with an exact similarity check.

Windows that overlap too little with the union of all items of their size cannot pass verification,
so they are pruned before fingerprinting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    LANE_STRIDE,
    Ragged,
    covered_intervals,
    factorize_rows,
    mix,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from tillwise.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    with_surrogate_key,
    split_groups,
    materialize_to_scratch,
)
from tillwise.llm.texts import (
    Words,
    tokenize_on_punctuation,
    shingles,
    text_chunk_slices,
)
from tillwise.operators.ranking import with_running_total
from tillwise.workspace import release_materialized

FINGERPRINT_BITS = 128

_BLOCKS = FINGERPRINT_BITS // 16
_WINDOW_BATCH_SIZE = 64
_VOTE_BATCH_SIZE = 20_000
_PARTS = 1_000_000
_INDEX_CHUNK_BYTES = 1 << 18
_SCAN_BYTES = 1 << 23
_MATCH_SCHEMA = "place long, item_id long, similarity double"


@dataclass(frozen=True)
class SimHash:
    """Match thresholds and index sizing for contamination detection.

    A window at similarity 0.8 differs from its item by 19 bits on average; the default radius is
    three standard deviations above that. Each index partition covers about ``index_bytes`` of
    benchmark text. Tasks build the partitions and load one at a time when searching.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 31
    index_bytes: int = 4_000_000


class WeightedShingles(NamedTuple):
    """Ordered shingle hashes for each text, weighted by the byte length of their words."""

    hashes: Ragged
    weights: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "WeightedShingles":
        """Build weighted shingles of ``width`` words."""
        hashes = shingles(words.hashes, width)
        offsets = words.hashes.offsets
        starts = concat_ranges(offsets[:-1], hashes.lengths)
        ends = np.minimum(starts + width, offsets[1:].repeat(hashes.lengths))
        cumulative_bytes = lengths_to_offsets(words.ends - words.starts)
        return cls(hashes, cumulative_bytes[ends] - cumulative_bytes[starts])

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each shingle range's SimHash (a weighted vote per bit) as 16-bit blocks."""
        merged_starts, merged_ends = covered_intervals(starts, ends)
        positions = concat_ranges(merged_starts, merged_ends - merged_starts)
        hashes = self.hashes.values[positions]
        bits = np.unpackbits(
            np.column_stack([hashes, mix(hashes)]).view(np.uint8), axis=1
        )
        prefix_sums = np.zeros((len(positions) + 1, FINGERPRINT_BITS), np.int64)
        np.cumsum(
            (2 * bits.view(np.int8) - 1) * self.weights[positions, None],
            axis=0,
            out=prefix_sums[1:],
        )
        votes = (
            prefix_sums[np.searchsorted(positions, ends)]
            - prefix_sums[np.searchsorted(positions, starts)]
        )
        return np.packbits(votes > 0, axis=1).view(np.uint16)


class _KeyTable:
    """Lookup table of well-mixed 64-bit keys, with a bitmap prefilter that rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.occupied = np.zeros(1 << max(len(keys).bit_length() + 3, 18), bool)
        self.occupied[self._slots(keys)] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and entry indices of all pairs with equal keys."""
        candidates = np.flatnonzero(self.occupied.take(self._slots(probes)))
        starts = np.searchsorted(self.keys, probes[candidates])
        counts = np.searchsorted(self.keys, probes[candidates], "right") - starts
        return candidates.repeat(counts), self.order[concat_ranges(starts, counts)]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.occupied) - 1)


class HammingIndex:
    """Fingerprint index supporting Hamming radius searches within a group."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.blocks = _KeyTable(self._keys(fingerprints, groups))
        masks = np.arange(1 << 16, dtype=np.uint64)
        self.flips = masks[np.bitwise_count(masks) <= radius // _BLOCKS]

    def within(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all distinct pairs within the radius."""
        probes = self._keys(fingerprints, groups)[:, None] ^ self.flips
        probe_idx, entries = self.blocks.find(probes.ravel())
        queries = probe_idx // (_BLOCKS * len(self.flips))
        entries = entries // _BLOCKS
        distances = np.bitwise_count(
            fingerprints[queries] ^ self.fingerprints[entries]
        ).sum(axis=1)
        queries = queries[distances <= self.radius]
        entries = entries[distances <= self.radius]
        unique_idx = factorize_rows(queries, entries)[1]
        return queries[unique_idx], entries[unique_idx]

    @staticmethod
    def _keys(fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        table_ids = (groups[:, None] * _BLOCKS + np.arange(_BLOCKS)).astype(np.uint64)
        return (mix(table_ids) ^ fingerprints).ravel()


class _ItemIndex:
    """Search index over benchmark items with the same shingle ``width``."""

    def __init__(self, ids: pa.Array, texts: pa.Array, width: int, settings: SimHash):
        self.ids = ids
        self.width = width
        self.threshold = settings.min_similarity
        self.items = items = WeightedShingles.of(tokenize_on_punctuation(texts), width)
        offsets = items.hashes.offsets
        sizes = items.hashes.lengths
        fingerprints = np.concatenate(
            [
                items.fingerprints(offsets[:-1][chunk], offsets[1:][chunk])
                for chunk in chunk_slices(sizes, _VOTE_BATCH_SIZE)
            ]
        )
        self.near = HammingIndex(fingerprints, sizes, settings.radius)
        # For each (shingle, item size), store the shingle's maximum share of an item's weight.
        total_weights = Ragged(items.weights, offsets).sums().repeat(sizes)
        group_ids, unique_idx = factorize_rows(items.hashes.values, sizes.repeat(sizes))
        self.known = _KeyTable(items.hashes.values[unique_idx])
        self.known_sizes = sizes.repeat(sizes)[unique_idx]
        self.known_parts = np.zeros_like(unique_idx)
        np.maximum.at(
            self.known_parts, group_ids, items.weights * _PARTS // total_weights + 1
        )

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield the document row indices, item ids and similarities of matching windows."""
        documents = WeightedShingles.of(words, self.width)
        windows = self._windows(documents.hashes)
        for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
            sizes, starts = np.divmod(
                windows[offset : offset + _WINDOW_BATCH_SIZE], LANE_STRIDE
            )
            rows = documents.hashes.locate(starts)[0]
            ends = np.minimum(starts + sizes, documents.hashes.offsets[rows + 1])
            window_idx, item_idx = self.near.within(
                documents.fingerprints(starts, ends), sizes
            )
            similarity = self._similarity(
                documents, starts[window_idx], ends[window_idx], item_idx
            )
            is_match = similarity >= self.threshold
            yield rows[window_idx[is_match]], self.ids.take(
                item_idx[is_match]
            ), similarity[is_match]

    def _windows(self, hashes: Ragged) -> np.ndarray:
        """Return candidate windows as ``size * LANE_STRIDE + start``. A short text is one window."""
        positions, entries = self.known.find(hashes.values)
        sizes = self.known_sizes[entries]
        rows = hashes.locate(positions)[0]
        min_start = hashes.offsets[rows]
        max_start = np.maximum(hashes.offsets[rows + 1] - sizes, min_start)
        range_starts, range_ends = covered_intervals(
            sizes * LANE_STRIDE + np.maximum(positions - sizes + 1, min_start),
            sizes * LANE_STRIDE + np.minimum(positions, max_start) + 1,
            self.known_parts[entries],
            max(int(self.threshold * _PARTS), 1),
        )
        return concat_ranges(range_starts, range_ends - range_starts)

    def _similarity(
        self,
        documents: WeightedShingles,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute weighted Jaccard similarity: sum(min) / sum(max) over the shingle weights."""
        sizes = self.items.hashes.lengths[item_idx]
        window_pos = concat_ranges(starts, ends - starts)
        item_pos = concat_ranges(self.items.hashes.offsets[item_idx], sizes)
        pair_ids = np.tile(np.arange(len(item_idx)), 2).repeat(
            np.concatenate([ends - starts, sizes])
        )
        hashes = np.concatenate(
            [documents.hashes.values[window_pos], self.items.hashes.values[item_pos]]
        )
        weights = np.concatenate(
            [documents.weights[window_pos], -self.items.weights[item_pos]]
        )
        group_ids, unique_idx = factorize_rows(pair_ids, hashes)
        l1_distance = np.bincount(
            pair_ids[unique_idx], np.abs(np.bincount(group_ids, weights))
        )
        total_weight = np.bincount(pair_ids, np.abs(weights))
        return (total_weight - l1_distance) / (total_weight + l1_distance)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each input ``row`` with ``leaks``: each matched ``item_id`` and its max ``similarity``.

    An item matches if any window with the same word count reaches the similarity threshold, with
    shingles weighted by length and frequency. Case and ASCII punctuation are ignored. A document
    shorter than the item is a single window, and an item shorter than a shingle must occur word
    for word.

    Null texts and texts without words never match, in either input. Each row is evaluated
    independently, even if its id is null or duplicated. Items that share an id are reported once.
    """
    keyed_df = with_surrogate_key(documents, "doc_id", "text")
    texts_df = keyed_df.select("place", F.make_valid_utf8("row.text").alias("text"))
    items_df = _partition_benchmark(benchmark, settings.index_bytes)
    index_df = materialize_to_scratch(
        map_groups(
            items_df,
            "part",
            partial(_build_serialised_indexes, settings),
            "part long, piece binary",
        )
    )
    matches_df = materialize_to_scratch(
        map_batches(
            texts_df, partial(_scan, sorted(index_df.inputFiles())), _MATCH_SCHEMA
        )
    )
    release_materialized(index_df)
    grouped_matches = matches_df.groupBy("place", "item_id")
    best_by_doc = grouped_matches.agg(F.max("similarity").alias("similarity")).groupBy(
        "place"
    )
    leaks_df = best_by_doc.agg(
        F.sort_array(F.collect_list(F.struct("item_id", "similarity"))).alias("leaks")
    )
    joined_df = keyed_df.join(materialize_to_scratch(leaks_df), "place", "left")
    return joined_df.select("row", F.coalesce("leaks", F.array()).alias("leaks"))


def _partition_benchmark(benchmark: DataFrame, partition_bytes: int) -> DataFrame:
    """Assign each distinct item to a ``part`` of at most ``partition_bytes`` plus one item."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items_df = (
        items_df.where("text != ''")
        .distinct()
        .withColumn("size", F.octet_length("text"))
    )
    items_df = with_running_total(items_df, ["item_id", "text"], "size", "filled")
    return items_df.select(
        "item_id", "text", F.floor(F.col("filled") / partition_bytes).alias("part")
    )


def _build_serialised_indexes(
    settings: SimHash, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Build and serialise each partition's indexes, split into chunks to keep rows small."""
    for rows in split_groups(batch["part"]):
        items = batch.take(rows)
        payload = cloudpickle.dumps(
            _build_indexes(items["item_id"], items["text"], settings)
        )
        for start in range(0, len(payload), _INDEX_CHUNK_BYTES):
            yield {
                "part": items["part"][:1],
                "piece": [payload[start : start + _INDEX_CHUNK_BYTES]],
            }


def _load_indexes(files: list[str]) -> Iterator[_ItemIndex]:
    """Deserialise the output of ``_build_serialised_indexes``, one partition at a time."""
    readers = (pq.ParquetFile(file, buffer_size=_INDEX_CHUNK_BYTES) for file in files)
    batches = (
        batch
        for reader in readers
        for batch in reader.iter_batches(16, use_threads=False)
    )
    chunks = (row for batch in batches for row in batch.to_pylist())
    for _, partition in groupby(chunks, lambda row: row["part"]):
        yield from cloudpickle.loads(b"".join(row["piece"] for row in partition))


def _build_indexes(
    ids: pa.Array, texts: pa.Array, settings: SimHash
) -> list[_ItemIndex]:
    widths = np.minimum(
        tokenize_on_punctuation(texts).hashes.lengths, settings.shingle_words
    )
    return [
        _ItemIndex(
            ids.filter(widths == width), texts.filter(widths == width), width, settings
        )
        for width in np.unique(widths[widths > 0]).tolist()
    ]


def _scan(files: list[str], batch: pa.RecordBatch) -> Iterator[Columns]:
    """Search a batch for matches, tokenising many texts at once to amortise index loading."""
    for scan_slice in text_chunk_slices(batch["text"], _SCAN_BYTES):
        texts, row_keys = batch["text"][scan_slice], batch["place"][scan_slice]
        tokenised = [
            (tokenize_on_punctuation(texts[chunk]), row_keys[chunk])
            for chunk in text_chunk_slices(texts)
        ]
        for index in _load_indexes(files):
            for words, chunk_keys in tokenised:
                for rows, ids, similarity in index.search(words):
                    yield {
                        "place": chunk_keys.take(rows),
                        "item_id": ids,
                        "similarity": similarity,
                    }
