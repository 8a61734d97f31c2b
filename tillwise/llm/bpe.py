"""Byte-level byte-pair encoding (BPE) and decoding, with merges applied by native Spark functions.

Merging is the expensive step, so it runs on distinct words: once per corpus for frequent words,
and once per document for the rest. Document text is never shuffled.
"""

import base64
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import Ragged, factorize_rows
from tillwise.llm.frames import (
    Columns,
    SharedTable,
    map_batches,
    shared,
    materialize_to_scratch,
)
from tillwise.llm.pretokens import WordSplitter
from tillwise.llm.texts import text_chunk_slices
from tillwise.operators.ranking import with_running_total
from tillwise.operators.shuffles import repartition_for_fanout

_MAP_BUCKETS = 16_381
_SHORT_WORD = 32
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class BytePairVocabulary:
    """Token bytes indexed by rank. A token's rank is its ID, and lower ranks merge first."""

    pieces: tuple[bytes, ...]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "BytePairVocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        pieces = tuple(by_rank.get(rank, b"") for rank in range(max(by_rank) + 1))
        if sum(len(piece) == 1 for piece in set(pieces)) < 256:
            raise ValueError(f"{path} lacks a token for some single byte")
        return cls(pieces)

    def encode(self, words: Column | str) -> Column:
        """Encode each word in an array as an array of token IDs."""
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        byte_ids = _literal(
            [ranks[bytes([value])] for value in range(256)], "array<int>"
        )

        def to_byte_ids(word: Column) -> Column:
            characters = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
            return F.transform(characters, lambda byte: byte_ids[F.ascii(byte)])

        def encode_words(rank_map: Column) -> Column:
            apply_merges = partial(self._fold, rank_map)
            return F.transform(
                words, lambda word: _let(to_byte_ids(word), apply_merges)
            )

        return _let(self._rank_map(ranks), encode_words)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to bytes, skipping unknown IDs."""
        tokens = [base64.b64encode(piece).decode() for piece in self.pieces]
        # Binary/string casts preserve the bytes, and only strings can be joined in one pass.
        pieces = _literal(tokens, "array<binary>")
        texts = F.transform(ids, lambda token: F.get(pieces, token).cast("string"))
        return F.array_join(texts, "").cast("binary")

    def _rank_map(self, ranks: dict[bytes, int]) -> Column:
        """Build a lookup from token ID pairs to merge ranks.

        Spark map lookups are linear scans, so the entries are bucketed into many small maps.
        """
        buckets = [{} for _ in range(_MAP_BUCKETS)]
        for piece, rank in ranks.items():
            if pair_ids := _last_merge(piece, ranks):
                pair_key = pair_ids[0] * len(self.pieces) + pair_ids[1]
                buckets[pair_key % _MAP_BUCKETS][pair_key] = rank
        return _literal(buckets, "array<map<string, int>>").cast(
            "array<map<bigint, int>>"
        )

    def _fold(self, rank_map: Column, byte_ids: Column) -> Column:
        """Repeatedly apply the lowest-ranked merge until no mergeable pair remains.

        The state holds the token ``ids``, the merge ``ranks`` of adjacent pairs, and the lowest
        rank (``best``). A null sentinel is prepended so that every token has a left neighbour.
        """

        def get_rank(left: Column, right: Column) -> Column:
            pair_key = left.cast("long") * len(self.pieces) + right
            return rank_map[(pair_key % _MAP_BUCKETS).cast("int")][pair_key]

        def get_pair_ranks(ids: Column) -> Column:
            return F.transform(ids, lambda token, i: get_rank(token, F.get(ids, i + 1)))

        def init_state(tokens: Column) -> Column:
            return _let(
                F.array_prepend(tokens, None),
                lambda ids: _build_merge_state(ids, get_pair_ranks(ids)),
            )

        def merge_pair(state: Column, index: Column) -> Column:
            """Merge the token at ``index`` into the previous token. Only two ranks change."""
            ids, best = state["ids"], state["best"]
            updated = F.array(
                get_rank(ids[index - 2], best), get_rank(best, F.get(ids, index + 1))
            )
            return _build_merge_state(
                _splice_array(ids, index - 1, index + 1, F.array(best)),
                _splice_array(state["ranks"], index - 2, index + 1, updated),
            )

        def merge_step(state: Column, _: Column) -> Column:
            best_position = F.array_position(state["ranks"], state["best"]).cast("int")
            return (
                F.when(state["best"].isNull(), state)
                .when(
                    F.size(state["ids"]) > _SHORT_WORD,
                    init_state(_apply_best_merge(state)),
                )
                .otherwise(_let(best_position, partial(merge_pair, state)))
            )

        return F.array_compact(
            F.aggregate(byte_ids, init_state(byte_ids), merge_step)["ids"]
        )


def encode_documents(
    documents: DataFrame, vocabulary: BytePairVocabulary, lexicon_bytes: int = 6_000_000
) -> DataFrame:
    """Tokenize each document into ``(doc_id, ids)``. Null or empty text yields no token IDs.

    Rows are encoded independently, even if ``doc_id`` is null or duplicated. The most frequent
    words, up to ``lexicon_bytes`` in total, are encoded once and shared with every task. This
    limit affects performance only, not the result.
    """
    splitter = WordSplitter(vocabulary.pieces)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    counts = map_batches(
        texts.select("text"), partial(_count_words, splitter), "word string, count long"
    )
    repeated = materialize_to_scratch(
        counts.groupBy("word").agg(F.sum("count").alias("count")).where("count > 1")
    )
    repeated = repeated.withColumn("size", F.octet_length("word"))
    ranked = with_running_total(repeated, [F.desc("count"), "word"], "size", "filled")
    frequent = repartition_for_fanout(
        ranked.where(F.col("filled") <= lexicon_bytes).select("word")
    )
    lexicon = shared(frequent.withColumn("ids", vocabulary.encode(F.array("word"))[0]))

    partially_encoded = map_batches(
        texts,
        partial(_encode_known_words, splitter, lexicon),
        "doc_id long, runs array<array<int>>, gaps array<int>, rare array<string>",
    )

    def fill_gaps(rare_ids: Column) -> Column:
        def append_rare_ids(run: Column, gap: Column) -> Column:
            return F.when(gap.isNull(), run).otherwise(F.concat(run, rare_ids[gap]))

        return F.flatten(F.zip_with("runs", "gaps", append_rare_ids))

    return partially_encoded.select(
        "doc_id", _let(vocabulary.encode("rare"), fill_gaps).alias("ids")
    )


def _count_words(splitter: WordSplitter, batch: pa.RecordBatch) -> Iterator[Columns]:
    parts = [
        splitter.split(batch["text"][rows]).values
        for rows in text_chunk_slices(batch["text"])
    ]
    yield dict(
        zip(("word", "count"), pc.value_counts(pa.chunked_array(parts)).flatten())
    )


def _lookup_indices(words: pa.Array, known_words: pa.Array) -> pa.Array:
    """Return each word's index in ``known_words``, or null if it is missing.

    The hash table is built only over the small set of distinct values in ``words``.
    """
    words = words.dictionary_encode()
    matches = pc.index_in(known_words, words.dictionary)
    indices = np.full(len(words.dictionary), -1, np.int32)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return pa.array(indices, mask=indices < 0).take(words.indices)


def _encode_known_words(
    splitter: WordSplitter, lexicon: SharedTable, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Encode the words found in the lexicon, leaving gaps for the rest.

    For each document, ``runs`` holds the token IDs between gaps, ``rare`` holds the distinct
    words missing from the lexicon, and ``gaps`` holds each gap's index into ``rare``.
    """
    for rows in text_chunk_slices(batch["text"], _CHUNK_BYTES):
        word_lists = splitter.split(batch["text"][rows])
        words = word_lists.values
        bounds = word_lists.offsets.to_numpy()
        ids = lexicon.rows["ids"].take(_lookup_indices(words, lexicon.rows["word"]))
        gaps = np.flatnonzero(ids.is_null())
        gaps = Ragged(gaps, np.searchsorted(gaps, bounds))
        word_codes = words.take(gaps.values).dictionary_encode().indices.to_numpy()
        rare_codes, unique_indices = factorize_rows(gaps.owners, word_codes)
        rare_offsets = np.searchsorted(
            gaps.owners[unique_indices], np.arange(len(bounds))
        )
        run_starts = np.sort(np.concatenate([bounds, gaps.values]))
        runs = pa.ListArray.from_arrays(ids.offsets.take(run_starts), ids.values)
        yield {
            "doc_id": batch["doc_id"][rows],
            "runs": pa.ListArray.from_arrays(
                gaps.offsets + np.arange(len(bounds)), runs
            ),
            "gaps": pa.ListArray.from_arrays(
                gaps.offsets, rare_codes - rare_offsets[gaps.owners]
            ),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.take(gaps.values[unique_indices])
            ),
        }


def _last_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int] | None:
    """Return the two token IDs in the final merge that forms ``piece``, or None if none exists."""
    parts = [bytes([value]) for value in piece]
    while len(parts) > 2:
        merges = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not merges:
            return None
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts] if len(parts) == 2 else None


def _build_merge_state(ids: Column, ranks: Column) -> Column:
    def to_struct(values: Column) -> Column:
        return F.struct(
            ids.alias("ids"), values.alias("ranks"), F.array_min(values).alias("best")
        )

    return _let(ranks, to_struct)


def _splice_array(items: Column, start: Column, end: Column, new: Column) -> Column:
    return F.flatten(
        F.array(F.slice(items, 1, start), new, F.slice(items, end + 1, F.size(items)))
    )


def _apply_best_merge(state: Column) -> Column:
    """Return the IDs after merging every occurrence of the lowest-ranked pair.

    Merging all occurrences at once reduces the number of steps for very long words.
    """
    best = state["best"]
    matches = F.transform(
        state["ranks"], lambda rank: F.when(rank == best, "m").otherwise(".")
    )
    # Resolve overlaps left to right: each merge position ("m") consumes the next token ("x").
    markers = F.replace(F.array_join(matches, ""), F.lit("mm"), F.lit("mx"))
    markers = F.replace(markers, F.lit("m."), F.lit("mx"))

    def apply_marker(token: Column, marker: Column) -> Column:
        return F.when(marker == ".", token).when(marker == "m", best)

    tokens = F.zip_with(state["ids"], F.split(markers, ""), apply_marker)
    return F.filter(tokens, lambda token: token.isNotNull())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _literal(value: list, data_type: str) -> Column:
    """Build a large literal from one JSON string, which Spark constant-folds during planning."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
