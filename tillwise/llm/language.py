"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language is modelled as a tree of byte contexts. A byte is encoded in the longest context in
which it was observed, after an escape from each longer context. Escapes use method C, and shorter
contexts exclude bytes that the longer context would have encoded. The language with the shortest
code length is selected.

Byte n-grams are packed into little-endian integers, so the earliest byte is the least significant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import Ragged
from tillwise.llm.frames import (
    Columns,
    SharedTable,
    map_batches,
    numpy_columns,
    shared,
    materialize_to_scratch,
    apply_text_udf,
)
from tillwise.llm.texts import CHUNK_BYTES, sliding_uint64
from tillwise.workspace import release_materialized, new_scratch_path

UNDETERMINED = "und"
MAX_ORDER = 6

_CHUNK_BYTES = 1 << 21
_SHARD_BUFFER_BYTES = 1 << 20


class _CostTable(NamedTuple):
    """Lookup table of n-gram keys in ascending order and their costs in bits."""

    keys: np.ndarray
    bits: np.ndarray

    def look_up(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and their costs in bits (0 for missing keys)."""
        positions = np.minimum(
            np.searchsorted(self.keys, query_keys), len(self.keys) - 1
        )
        found = self.keys[positions] == query_keys
        return found, np.where(found, self.bits[positions], 0.0)


class _ShardedCostTable(NamedTuple):
    """Cost table backed by sorted files. A task loads one shard of ``shard_size`` rows at a time."""

    files: list[str]
    shard_size: int

    def look_up(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and their costs in bits (0 for missing keys)."""
        found = np.zeros(len(query_keys), bool)
        bits = np.zeros(len(query_keys))
        columns = ["key", "bits"]
        for file in self.files if len(query_keys) else ():
            with pq.ParquetFile(file, buffer_size=_SHARD_BUFFER_BYTES) as reader:
                for batch in reader.iter_batches(
                    self.shard_size, columns=columns, use_threads=False
                ):
                    shard = _CostTable(*numpy_columns(batch, *columns))
                    in_range = np.flatnonzero(
                        (shard.keys[0] <= query_keys) & (query_keys <= shard.keys[-1])
                    )
                    found_in_shard, cost = shard.look_up(query_keys[in_range])
                    found[in_range] |= found_in_shard
                    bits[in_range] += cost
        return found, bits


class _TreeLevel(NamedTuple):
    """The n-gram and escape cost tables for one depth of a context tree."""

    grams: _CostTable | _ShardedCostTable
    escapes: _CostTable | _ShardedCostTable


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model of one language, with levels from the empty context to the longest."""

    depths: list[_TreeLevel]

    @classmethod
    def from_counts(
        cls, leaf_grams: np.ndarray, leaf_counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from counts of n-grams, each ``order`` context bytes plus the next byte."""
        levels, lower_order_probs = [], None
        for depth in range(order + 1):
            grams, inverse = np.unique(
                leaf_grams >> 8 * (order - depth), return_inverse=True
            )
            counts = np.bincount(inverse, leaf_counts)
            contexts, context_idx = np.unique(
                grams & _byte_mask(depth), return_inverse=True
            )
            escape_counts = np.bincount(context_idx)
            totals = np.bincount(context_idx, counts) + escape_counts
            gram_probs = counts / totals[context_idx]
            escape_probs = escape_counts / totals
            if depth:
                # Fold the shorter context's renormalisation after exclusion into the escape.
                excluded_probs = lower_order_probs[
                    np.searchsorted(levels[-1].grams.keys, grams >> 8)
                ]
                escape_probs /= 1 - np.bincount(context_idx, excluded_probs)
            else:
                escape_probs *= 256 / max(256 - len(grams), 1)
            gram_costs = _CostTable(grams, -np.log2(gram_probs))
            levels.append(
                _TreeLevel(gram_costs, _CostTable(contexts, -np.log2(escape_probs)))
            )
            lower_order_probs = gram_probs
        return cls(levels)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.depths))):
            found, cost = level.grams.look_up(grams)
            bits[pending] += cost
            pending, grams = pending[~found], grams[~found]
            bits[pending] += level.escapes.look_up(grams & _byte_mask(depth))[1]
            grams = grams >> 8
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one context tree per language.

    For a small model, ``source`` is a table of leaf n-gram counts: ``lang``, ``gram`` and ``count``.
    For a large model, it holds prebuilt trees whose cost tables stay in the shared scratch directory.
    """

    source: SharedTable | dict[str, ContextTree]
    order: int
    is_empty: bool

    @cached_property
    def trees(self) -> dict[str, ContextTree]:
        """The context trees keyed by language. For small models, each task builds them lazily."""
        if isinstance(self.source, dict):
            return self.source
        leaf_counts, trees = self.source.rows, {}
        for lang in sorted(leaf_counts["lang"].unique().to_pylist()):
            lang_counts = leaf_counts.filter(pc.equal(leaf_counts["lang"], lang))
            trees[lang] = ContextTree.from_counts(
                *numpy_columns(lang_counts, "gram", "count"), self.order
            )
        return trees

    def identify(self, text: Column | str) -> Column:
        """Classify the full text into a struct of ``language``, ``score`` and ``bits_per_byte``.

        The score is the language's posterior probability under a uniform prior. Ties go to the
        language that sorts first. Null texts and texts without letters return ``und`` with score 0
        and null ``bits_per_byte``, as do all texts if the model is empty.
        """
        schema = "language string, score double, bits_per_byte double"
        # File-backed trees are reread for every chunk, so use larger chunks to amortise the I/O.
        chunk_bytes = _CHUNK_BYTES if isinstance(self.source, dict) else CHUNK_BYTES
        return apply_text_udf(self._identify, schema, text, chunk_bytes)

    def accepts(
        self, text: Column | str, min_score: float = 0.5, max_bits: float = 8.0
    ) -> Column:
        """Check that the text has letters, reaches ``min_score`` and encodes in under ``max_bits``
        per byte, which rejects unseen scripts. An empty model only checks for letters.
        """
        if self.is_empty:
            return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
        prediction = self.identify(text)
        is_confident = (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] < max_bits
        )
        return F.coalesce(is_confident, F.lit(False))

    def code_lengths(self, texts: Ragged) -> np.ndarray:
        """Return the exact code length in bits of each text, with one column per language."""
        bits = np.zeros((len(texts.lengths), len(self.trees)))
        for start, grams in _iter_ngrams(texts, self.order):
            encoded = pc.dictionary_encode(grams)
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            sort_idx = np.argsort(unique_grams)
            costs = np.empty(len(unique_grams))
            offsets = np.clip(texts.offsets - start, 0, len(grams))
            rows = np.flatnonzero(np.diff(offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                costs[sort_idx] = tree.code_lengths(unique_grams[sort_idx])
                bits[rows, lang_idx] += np.add.reduceat(
                    costs.take(indices), offsets[rows]
                )
        return bits

    def _identify(self, texts: pa.Array) -> Columns:
        text_bytes = Ragged.from_binary(texts)
        bits = (
            self.code_lengths(text_bytes) if self.trees else np.zeros((len(texts), 1))
        )
        has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        is_identifiable = has_letters.to_numpy(zero_copy_only=False) & bool(self.trees)
        min_bits = bits.min(axis=1)
        languages = pa.array([*self.trees, UNDETERMINED])
        return {
            "language": languages.take(
                np.where(is_identifiable, bits.argmin(axis=1), len(self.trees))
            ),
            "score": is_identifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(text_bytes.lengths, 1), mask=~is_identifiable
            ),
        }


def train_language_model(
    documents: DataFrame, order: int = 4, max_grams: int = 1_000_000
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on rows with ``text`` and ``lang`` set.

    Every byte of those rows is counted, with no sampling, deduplication or pruning. Each task loads
    a model of up to ``max_grams`` leaves in full. Larger models are built by Spark and read in
    shards of that many n-grams, which affects performance but not results.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    labelled_df = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts_df = map_batches(
        labelled_df, partial(_count_grams, order), "lang string, gram long, count long"
    )
    counts_df = materialize_to_scratch(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    num_grams = counts_df.count()
    if num_grams > max_grams:
        return LanguageModel(
            _build_stored_trees(counts_df, order, max_grams), order, False
        )
    return LanguageModel(
        shared(counts_df.select("lang", "gram", "count")), order, num_grams == 0
    )


def _build_stored_trees(
    leaf_counts_df: DataFrame, order: int, shard_size: int
) -> dict[str, ContextTree]:
    """Build the same trees as ``ContextTree.from_counts``, storing cost tables as sorted files."""
    spark = leaf_counts_df.sparkSession
    grams_df = materialize_to_scratch(_count_all_depths(leaf_counts_df, order))
    path = new_scratch_path(spark, "trees")
    partition_columns = ["tree", "depth", "kind"]
    costs_df = _compute_costs(grams_df).withColumn(
        "tree", F.concat(F.lit("t"), F.sha2("lang", 256))
    )
    writer = costs_df.orderBy(*partition_columns, "key").write.option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(path, partitionBy=partition_columns)
    release_materialized(leaf_counts_df, grams_df)
    manifest = spark.read.parquet(path).select(
        "lang", "depth", "kind", "_metadata.file_path"
    )
    manifest = (
        manifest.groupBy("lang", "depth", "kind")
        .agg(F.collect_set("file_path"))
        .collect()
    )
    cost_tables = {
        tuple(key): _ShardedCostTable(sorted(files), shard_size)
        for *key, files in manifest
    }

    def build_level(lang: str, depth: int) -> _TreeLevel:
        return _TreeLevel(
            cost_tables[lang, depth, "gram"], cost_tables[lang, depth, "escape"]
        )

    return {
        lang: ContextTree([build_level(lang, depth) for depth in range(order + 1)])
        for lang in sorted({row.lang for row in manifest})
    }


def _count_all_depths(leaf_counts_df: DataFrame, order: int) -> DataFrame:
    """Roll up n-gram counts to every ``depth``, adding each context's ``escapes`` and ``total``."""
    suffixes_df = leaf_counts_df.withColumn(
        "depth", F.expr(f"explode(sequence(0, {order:d}))")
    )
    suffixes_df = suffixes_df.withColumn(
        "gram", F.expr(f"shiftright(gram, 8 * ({order:d} - depth))")
    )
    grams_df = suffixes_df.groupBy("lang", "depth", "gram").agg(
        F.sum("count").alias("count")
    )
    grams_df = grams_df.withColumn(
        "context", F.expr("gram & (shiftleft(1L, 8 * depth) - 1)")
    )
    # At most 256 distinct bytes can follow a context, so window partitions stay small.
    context_window = Window.partitionBy("lang", "depth", "context")
    escape_count = F.count("*").over(context_window)
    observed_count = F.sum("count").over(context_window)
    return grams_df.withColumns(
        {"escapes": escape_count, "total": observed_count + escape_count}
    )


def _compute_costs(grams_df: DataFrame) -> DataFrame:
    """Compute the cost in ``bits`` of each ``key``: an n-gram or an escape context, per ``kind``."""
    lower_order_df = grams_df.selectExpr(
        "lang",
        "depth + 1 AS depth",
        "gram AS suffix",
        "count AS excluded",
        "total AS whole",
    )
    joined_df = grams_df.withColumn("suffix", F.shiftright("gram", 8))
    joined_df = joined_df.join(lower_order_df, ["lang", "depth", "suffix"], "left")
    remaining_mass = "IF(depth = 0, greatest(256 - max(escapes), 1) / 256, 1 - sum(excluded) / max(whole))"
    escape_prob = F.expr(f"max(escapes) / max(total) / {remaining_mass}").alias("share")
    escape_probs_df = joined_df.groupBy(
        "lang", "depth", F.col("context").alias("key")
    ).agg(escape_prob)
    gram_probs_df = grams_df.selectExpr(
        "lang", "depth", "gram AS key", "count / total AS share"
    )
    probs_df = gram_probs_df.withColumn("kind", F.lit("gram")).union(
        escape_probs_df.selectExpr("*", "'escape'")
    )
    return probs_df.selectExpr("lang", "depth", "kind", "key", "-log2(share) AS bits")


def _count_grams(order: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    for lang in batch["lang"].unique():
        texts = Ragged.from_binary(batch["text"].filter(pc.equal(batch["lang"], lang)))
        chunk_counts = [
            np.unique(grams, return_counts=True)
            for _, grams in _iter_ngrams(texts, order)
        ]
        if chunk_counts:
            grams, counts = map(np.concatenate, zip(*chunk_counts))
            grams, inverse = np.unique(grams, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
            yield {"lang": pa.repeat(lang, len(grams)), "gram": grams, "count": counts}


def _iter_ngrams(texts: Ragged, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and the n-gram ending at each of its bytes.

    Context before the start of a text is padded with 0xFF, which never occurs in UTF-8.
    """
    for start in range(0, len(texts.values), _CHUNK_BYTES):
        size = min(_CHUNK_BYTES, len(texts.values) - start)
        chunk = texts.values[max(start - order, 0) : start + size]
        chunk = np.pad(chunk, (order + size - len(chunk), 0))
        grams = sliding_uint64(chunk)[:size].view(np.int64) & _byte_mask(order + 1)
        for offset in range(order):
            positions = texts.offsets - start + offset
            grams[positions[(positions >= 0) & (positions < size)]] |= _byte_mask(
                order - offset
            )
        yield start, grams


def _byte_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1
