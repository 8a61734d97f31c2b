"""Remove passages that are near-duplicates of a passage in an earlier document.

For each hash function, a compact window represents an interval of passages with the same min-hash.
Each window is paired with the first window in the corpus that has that min-hash. Where enough
intervals with the same partner overlap, the passages are compared exactly, shingle by shingle.

This covers every pair unless three or more windows share a min-hash. In these *crowded* buckets,
an unresolved passage could match any member. Enumerating all pairs would be quadratic, so prefix
filtering is used instead: the passage is only compared with passages that contain one of its
rarest shingles, as any match must.

MinHash ignores multiplicity, so it is unreliable for a *looping* passage, one that contains a
repeated shingle. Looping passages always use prefix filtering. Of equal ones within a text, only
the first is checked and its later copies (*echoes*) reuse the result, so a periodic run costs one
period regardless of its length. A match must repeat any shingle that is frequent in the passage,
so postings without a nearby repeat of it are pruned before any words are fetched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays
from tillwise.llm.arrays import (
    LANE_STRIDE,
    Ragged,
    covered_intervals,
    factorize_rows,
    concat_ranges,
)
from tillwise.llm.compact_windows import (
    compact_windows,
    find_windows_with_repeats,
    marks,
    nearby_repeat_masks,
    sliding_overlap,
)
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
from tillwise.llm.texts import shingles, tokenize_on_whitespace, text_chunk_slices
from tillwise.workspace import release_materialized

_CANDIDATES_SCHEMA = f"{RANGES_SCHEMA}, partner long, shift int"
_WINDOW_RANGE = ("place", "at - lead AS start", "at - lead + count AS end")
_FIRST_REACH, _REACH_GROWTH = 4, 32

# Passage range kinds: a min-hash shared by two windows or by more, a near or an exact match, and
# looping passages that are unique in their text, the first of several copies, or a later copy.
_PAIRED, _CROWDED, _SIMILAR, _IDENTICAL, _LOOPING, _ECHOED, _ECHO = range(7)


@dataclass(frozen=True)
class PassageSettings:
    """Deduplication settings for passages of ``words`` words, compared as shingle multisets.

    With the defaults, a pair at similarity 0.8 agrees on at least ``min_agreeing`` of the
    ``hashes`` with probability 0.999. Exact duplicates always do.
    """

    words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 8
    min_agreeing: int = 3
    seed: int = 0

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def min_common(self) -> int:
        """The minimum number of shingles two passages must share to match."""
        return math.ceil(2 * self.width * self.min_percent / (100 + self.min_percent))

    def windows(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each compact window's min-hash and range: ``count`` passages from ``at - lead``."""
        multipliers = arrays.hash_multipliers(self.hashes, self.seed)
        for chunk in text_chunk_slices(batch["words"]):
            tokens = self._tokens(batch["words"][chunk])
            doc_keys = np.tile(batch["place"][chunk].to_numpy(), self.hashes)
            offsets = arrays.lengths_to_offsets(np.tile(tokens.lengths, self.hashes))
            hashes = Ragged(np.outer(multipliers, tokens.values).ravel(), offsets)
            left, centre, right = compact_windows(hashes, self.width)
            first_start = np.maximum(left, centre - self.width + 1)
            rows, positions = hashes.locate(centre)
            yield {
                "key": hashes.values[centre],
                "place": doc_keys[rows],
                "at": positions,
                "lead": centre - first_start,
                "count": np.minimum(centre, right - self.width) - first_start + 1,
            }

    def word_hashes(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield 32-bit word hashes, padded at both ends for passages that overrun the text."""
        for chunk in text_chunk_slices(batch["text"]):
            words = tokenize_on_whitespace(batch["text"][chunk]).hashes
            sizes = words.lengths + 2 * self.words
            padded = Ragged(
                concat_ranges(0, sizes).astype(np.uint32),
                arrays.lengths_to_offsets(sizes),
            )
            padded.values[
                concat_ranges(padded.offsets[:-1] + self.words, words.lengths)
            ] = words.values
            doc_keys = batch["place"][chunk]
            yield {
                "place": doc_keys,
                "words": padded.to_binary(),
                "size": words.lengths,
            }

    def join_intervals(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield ranges, by partner and shift, that overlap a region where enough hashes agree."""
        doc_keys, partners, shifts, starts, ends = numpy_columns(
            batch, "place", "partner", "shift", "start", "end"
        )
        pair_ids = factorize_rows(doc_keys, partners)[0]
        agreeing = Lanes(
            *covered_intervals(
                *Lanes.of(pair_ids, starts, ends), depth=self.min_agreeing
            )
        )
        alignment_ids, unique_idx = factorize_rows(pair_ids, shifts)
        aligned = Lanes.of(alignment_ids, starts, ends).merged()
        by_pair = Lanes.of(
            pair_ids[unique_idx[aligned.rows]],
            aligned.starts % LANE_STRIDE,
            aligned.ends % LANE_STRIDE,
        )
        n_started = np.searchsorted(agreeing.starts, by_pair.ends)
        aligned = aligned.where(
            n_started > np.searchsorted(agreeing.ends, by_pair.starts, "right")
        )
        selected = unique_idx[aligned.rows]
        alignment_columns = {"partner": partners[selected], "shift": shifts[selected]}
        yield aligned.columns(doc_keys[unique_idx]) | alignment_columns

    def compare(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield all matching passage ranges, then the exact matches again as ``identical``."""
        for chunk in text_chunk_slices(batch["ours"]):
            doc_keys, range_starts = numpy_columns(batch[chunk], "place", "start")
            query, partner = (
                shingles(
                    Ragged.from_binary(batch[side][chunk], np.uint32),
                    self.shingle_words,
                )
                for side in ("ours", "theirs")
            )
            overlap = sliding_overlap(query, partner, self.width)
            starts = concat_ranges(
                np.arange(len(doc_keys)) * LANE_STRIDE + range_starts, overlap.lengths
            )
            mismatch_cumsum = arrays.lengths_to_offsets(query.values != partner.values)
            token_starts = concat_ranges(query.offsets[:-1], overlap.lengths)
            is_equal = (
                mismatch_cumsum[token_starts]
                == mismatch_cumsum[token_starts + self.width]
            )
            for identical, mask in (
                (False, overlap.values >= self.min_common),
                (True, is_equal),
            ):
                ranges = Lanes.from_points(starts[mask])
                yield ranges.columns(doc_keys) | {
                    "identical": np.full(len(ranges.rows), identical)
                }

    def loops(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the ranges of passages that contain a repeated shingle, by ``kind``."""
        for chunk in text_chunk_slices(batch["words"]):
            tokens = self._tokens(batch["words"][chunk])
            doc_keys = batch["place"][chunk]
            starts, first_idx = find_windows_with_repeats(tokens, self.width)
            rows, positions = tokens.locate(starts)
            kinds = np.where(first_idx == np.arange(len(first_idx)), _LOOPING, _ECHO)
            kinds[first_idx[kinds == _ECHO]] = _ECHOED
            for kind in (_LOOPING, _ECHOED, _ECHO):
                ranges = Lanes.from_points(
                    (rows * LANE_STRIDE + positions)[kinds == kind]
                )
                yield ranges.columns(doc_keys.to_numpy()) | {
                    "kind": np.full(len(ranges.rows), kind)
                }

    def unsettled(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the crowded and looping passages to index and to query.

        Rows with ``open`` false exclude exact duplicates. Rows with ``open`` true are unresolved.
        """
        doc_keys, starts, ends, kinds = numpy_columns(
            batch, "place", "start", "end", "kind"
        )
        doc_keys, rows = np.unique(doc_keys, return_inverse=True)
        ranges = Lanes.of(rows, starts, ends)
        crowded = ranges.where(kinds == _CROWDED).merged()
        agreeing = Lanes(
            *covered_intervals(
                *ranges.where(kinds <= _CROWDED), depth=self.min_agreeing
            )
        )
        looping = ranges.where(np.isin(kinds, (_LOOPING, _ECHOED)))
        candidates = zip(crowded.without(crowded.without(agreeing)), looping)
        candidates = Lanes(*map(np.concatenate, candidates)).without(
            ranges.where(kinds == _ECHO)
        )
        removed = self._gone(
            ranges.where(kinds == _SIMILAR), ranges.where(kinds == _ECHOED)
        )
        exclusions = ranges.where(kinds == _IDENTICAL), removed
        for is_open in (False, True):
            remaining = candidates.without(exclusions[is_open])
            yield remaining.columns(doc_keys) | {
                "open": np.full(len(remaining.rows), is_open)
            }

    def postings(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield a posting per token of the ``pool`` passages, with its ``nearby`` repeat mask."""
        for chunk in text_chunk_slices(batch["words"]):
            tokens = self._tokens(batch["words"][chunk])
            pool = Lanes.from_lists(batch["pool"][chunk]).merged(reach=self.width - 1)
            rows, positions = np.divmod(pool.points(), LANE_STRIDE)
            token_idx = tokens.offsets[rows] + positions
            yield {
                "key": tokens.values[token_idx],
                "place": batch["place"][chunk].to_numpy()[rows],
                "at": positions,
                "nearby": nearby_repeat_masks(tokens, self.width - 1)[token_idx],
            }

    def probes(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield enough of each unresolved passage's rarest tokens that any match must contain one.

        Each input row is either a token seen in an earlier document or, if ``holders`` is 0, an
        unresolved range. ``required`` is a bitmask of tokens any match must contain at least twice.
        """
        doc_keys, starts, ends, frequencies, token_keys = numpy_columns(
            batch, "place", "start", "end", "holders", "key"
        )
        ranges = Lanes.of(np.unique(doc_keys, return_inverse=True)[1], starts, ends)
        token_rows = np.flatnonzero(frequencies)
        token_rows = token_rows[np.argsort(ranges.starts[token_rows])]
        passages = ranges.where(frequencies == 0).points()
        token_starts = np.searchsorted(ranges.starts[token_rows], passages)
        counts = (
            np.searchsorted(ranges.starts[token_rows], passages + self.width)
            - token_starts
        )
        can_match = counts >= self.min_common
        passages = passages[can_match]
        token_starts = token_starts[can_match]
        counts = counts[can_match]
        required = _required_repeat_masks(
            token_keys[token_rows], token_starts, counts, counts - self.min_common
        )
        for chunk in arrays.chunk_slices(counts, 1 << 20):
            tokens = Ragged(token_rows, token_starts).cut(
                token_starts[chunk], counts[chunk]
            )
            by_rarity = tokens.values[
                np.lexsort((frequencies[tokens.values], tokens.owners))
            ]
            prefix_lengths = counts[chunk] - self.min_common + 1
            prefix_rows = by_rarity[concat_ranges(tokens.offsets[:-1], prefix_lengths)]
            probe_masks = required[chunk].repeat(prefix_lengths)
            probe_ids, unique_idx = factorize_rows(prefix_rows, probe_masks)
            points = (
                probe_ids * LANE_STRIDE
                + passages[chunk].repeat(prefix_lengths) % LANE_STRIDE
            )
            probe_ranges = Lanes.from_points(np.sort(points))
            source = batch.take(prefix_rows[unique_idx][probe_ranges.rows])
            yield probe_ranges.columns(doc_keys[prefix_rows[unique_idx]]) | {
                "key": source["key"],
                "at": source["start"],
                "required": probe_masks[unique_idx][probe_ranges.rows],
                "holders": source["holders"],
            }

    def remaining(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the probes that still cover an unresolved passage.

        ``holders`` uses sentinel values: 0 for a match, -1 for passages that have later copies.
        """
        doc_keys, starts, ends, frequencies = numpy_columns(
            batch, "place", "start", "end", "holders"
        )
        ranges = Lanes.of(np.unique(doc_keys, return_inverse=True)[1], starts, ends)
        removed = self._gone(
            ranges.where(frequencies == 0), ranges.where(frequencies < 0)
        )
        probe_rows = np.flatnonzero(frequencies > 0)
        passages = ranges.where(probe_rows).points()
        n_started, n_ended = (
            np.searchsorted(bounds, passages, "right") for bounds in removed
        )
        by_probe = (
            probe_rows.repeat((ends - starts)[probe_rows]) * LANE_STRIDE
            + passages % LANE_STRIDE
        )
        unresolved = Lanes.from_points(by_probe[n_started == n_ended])
        source = batch.take(unresolved.rows)
        passthrough_columns = ("key", "at", "required", "holders")
        yield unresolved.columns(doc_keys) | {
            name: source[name] for name in passthrough_columns
        }

    def cut(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Remove the passages in ``repeats``, and equal looping passages, from each text."""
        for chunk in text_chunk_slices(batch["text"]):
            sub_batch = batch[chunk]
            repeats = Lanes.from_lists(sub_batch["repeats"]).merged()
            affected_rows, rows = np.unique(repeats.rows, return_inverse=True)
            texts = sub_batch["text"].take(affected_rows)
            words = tokenize_on_whitespace(texts)
            repeats = Lanes.of(
                rows, repeats.starts % LANE_STRIDE, repeats.ends % LANE_STRIDE
            )
            spans = self._with_echoes(repeats, words.hashes).merged(
                reach=self.words - 1
            )
            word_offsets = words.hashes.offsets[spans.rows]
            byte_offsets = Ragged.from_binary(texts).offsets[spans.rows]
            starts = (
                words.starts[word_offsets + spans.starts % LANE_STRIDE] - byte_offsets
            )
            ends = (
                words.ends[word_offsets + spans.ends % LANE_STRIDE - 1] - byte_offsets
            )
            yield remove_spans(
                sub_batch, Lanes.of(affected_rows[spans.rows], starts, ends)
            )

    def _with_echoes(self, matched: Lanes, words: Ragged) -> Lanes:
        """Extend the merged ``matched`` ranges with equal looping passages from the same text."""
        tokens = shingles(
            Ragged(words.values.astype(np.uint32), words.offsets), self.shingle_words
        )
        starts, first_idx = find_windows_with_repeats(tokens, self.width)
        rows, positions = tokens.locate(starts)
        passages = rows * LANE_STRIDE + positions
        n_started, n_ended = (
            np.searchsorted(bounds, passages, "right") for bounds in matched
        )
        copies = Lanes.from_points(
            passages[np.isin(first_idx, first_idx[n_started > n_ended])]
        )
        return Lanes(*map(np.concatenate, zip(matched, copies)))

    def _gone(self, matched: Lanes, originals: Lanes) -> Lanes:
        """Return passages that can be skipped because all their words are already being removed.

        Passages in ``originals`` also determine the result for their later copies, so they are
        only resolved by a direct match.
        """
        word_ranges = matched.merged(reach=self.words - 1)
        return Lanes(word_ranges.starts, word_ranges.ends - (self.words - 1)).without(
            originals.without(matched)
        )

    def _tokens(self, packed: pa.Array) -> Ragged:
        padded = Ragged.from_binary(packed, np.uint32)
        words = padded.cut(
            padded.offsets[:-1] + self.words, padded.lengths - 2 * self.words
        )
        return shingles(words, self.shingle_words)


def remove_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return each text's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    A passage is removed if its Jaccard similarity to a passage in an earlier document, aligned on
    a shared shingle, meets the threshold. Text is tokenized on ASCII whitespace, and only A to Z
    are lowercased.

    Null text is treated as empty, and text shorter than a passage is left unchanged. Duplicate
    rows are treated like any other duplicate, and rows with a null id sort last.
    """
    texts = to_keyed_bytes(documents)
    words = materialize_to_scratch(
        map_batches(texts, settings.word_hashes, "place long, words binary, size long")
    )
    expected_rows = 2 * settings.hashes * total(words, F.col("size")) // settings.width
    schema = "key long, place long, at int, lead short, count short"
    windows = _with_first_occurrence(
        recurring(words, settings.windows, schema, expected_rows)
    )
    later_windows = windows.where("place > partner").selectExpr(
        *_WINDOW_RANGE, "partner", "shift"
    )
    candidates = map_groups(
        later_windows, "place", settings.join_intervals, _CANDIDATES_SCHEMA
    )
    matches = _verified(candidates, words, settings)
    extra_matches = _match_unresolved_passages(windows, matches, words, settings)
    repeats = (
        reduce(DataFrame.union, extra_matches, matches)
        .where("NOT identical")
        .distinct()
    )
    with_repeats = texts.join(collect_ranges(repeats, "repeats"), "place", "left")
    return map_batches(with_repeats, settings.cut, SPAN_REMOVAL_SCHEMA)


def _required_repeat_masks(
    tokens: np.ndarray, starts: np.ndarray, counts: np.ndarray, max_misses: np.ndarray
) -> np.ndarray:
    """Return a bitmask per range of the tokens that occur at least ``max_misses + 2`` times."""
    order = np.argsort(tokens, kind="stable")
    repeat_idx = np.flatnonzero(np.diff(tokens[order]) == 0)
    next_occurrence = np.full(len(tokens) + 1, len(tokens))
    next_occurrence[order[repeat_idx]] = order[repeat_idx + 1]
    required = np.zeros(len(starts), np.int64)
    token_masks = marks(tokens)
    nth_occurrence = next_occurrence
    for n_misses in range(max_misses.max(initial=0) + 1):
        range_idx = np.flatnonzero(max_misses == n_misses)
        for chunk in arrays.chunk_slices(counts[range_idx], 1 << 20):
            rows = range_idx[chunk]
            token_idx = concat_ranges(starts[rows], counts[rows])
            is_required = nth_occurrence[token_idx] < (starts + counts)[rows].repeat(
                counts[rows]
            )
            offsets = arrays.lengths_to_offsets(counts[rows])[:-1]
            required[rows] = np.bitwise_or.reduceat(
                token_masks[token_idx] * is_required, offsets
            )
        nth_occurrence = next_occurrence[nth_occurrence]
    return required


def _with_first_occurrence(records: DataFrame) -> DataFrame:
    """Keep records whose key occurs in multiple documents and join them to its first occurrence.

    Adds the key's occurrence count (``holders``), the first document that contains it
    (``partner``) and the position offset to that occurrence (``shift``).
    """
    records = materialize_to_scratch(records)
    key_stats = aggregate_for_skew_join(
        records,
        "key",
        first=F.min(F.struct("place", "at")),
        last=F.max("place"),
        holders=F.count("*"),
    ).where("first.place < last")
    alignment_columns = {
        "partner": F.col("first.place"),
        "shift": F.col("first.at") - F.col("at"),
    }
    joined = materialize_to_scratch(
        records.join(key_stats, "key")
        .withColumns(alignment_columns)
        .drop("first", "last")
    )
    release_materialized(records)
    return joined


def _verified(
    candidates: DataFrame, words: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Verify each candidate range against the partner's passages, offset by ``shift`` words."""
    n_bytes = f"4 * (end - start + {settings.words - 1})"
    query_words = F.expr(
        f"substring(words, 4 * (start + {settings.words}) + 1, {n_bytes})"
    )
    partner_words = F.expr(
        f"substring(words, 4 * (start + shift + {settings.words}) + 1, {n_bytes})"
    )
    words = words.select("place", "words").hint("merge")
    queries = candidates.join(words, "place").select(
        F.col("place").alias("asking"),
        "partner",
        "start",
        "end",
        "shift",
        query_words.alias("ours"),
    )
    # Keep the words table's column names unchanged so that both joins reuse one shuffle.
    pairs = queries.join(words, F.col("partner") == F.col("place"))
    pairs = pairs.select(
        F.col("asking").alias("place"), "start", "ours", partner_words.alias("theirs")
    )
    return materialize_to_scratch(
        map_batches(pairs, settings.compare, f"{RANGES_SCHEMA}, identical boolean")
    )


def _match_unresolved_passages(
    windows: DataFrame, matches: DataFrame, words: DataFrame, settings: PassageSettings
) -> Iterator[DataFrame]:
    """Yield matches for the crowded and looping passages that first-window pairing left unresolved.

    Exact duplicates are excluded as partners because their first occurrence is sufficient. Each
    iteration samples more of a token's postings, eventually all of them. A passage stops being
    probed once all its words are marked for removal.
    """
    shared_windows = windows.withColumn(
        "kind", F.when(F.col("holders") > 2, _CROWDED).otherwise(_PAIRED)
    )
    matched = matches.withColumn(
        "kind", F.when(F.col("identical"), _IDENTICAL).otherwise(_SIMILAR)
    )
    loops = materialize_to_scratch(
        map_batches(words, settings.loops, f"{RANGES_SCHEMA}, kind int")
    )
    originals = loops.where(F.col("kind") == _ECHOED)
    originals = originals.selectExpr("place", "start", "end", "0L", "0", "0L", "-1L")
    tagged_ranges = (
        shared_windows.selectExpr(*_WINDOW_RANGE, "kind")
        .union(matched.drop("identical"))
        .union(loops)
    )
    unresolved = materialize_to_scratch(
        map_groups(
            tagged_ranges, "place", settings.unsettled, f"{RANGES_SCHEMA}, open boolean"
        )
    )
    release_materialized(windows)
    pool = unresolved.where("NOT open")
    expected_rows = total(pool, F.col("end") - F.col("start") + settings.width)
    pool_words = materialize_to_scratch(
        words.join(collect_ranges(pool, "pool"), "place")
    )
    release_materialized(words)
    posting_schema = "key long, place long, at int, nearby long"
    index = _with_first_occurrence(
        recurring(pool_words, settings.postings, posting_schema, expected_rows)
    )
    seen_tokens = index.where("place > partner")
    probe_inputs = seen_tokens.selectExpr(
        "place", "at AS start", "at + 1 AS end", "key", "holders"
    ).union(unresolved.where("open").selectExpr("place", "start", "end", "0L", "0L"))
    probe_schema = f"{RANGES_SCHEMA}, key long, at int, required long, holders long"
    probes = materialize_to_scratch(
        map_groups(probe_inputs, "place", settings.probes, probe_schema)
    )
    sample_size = _FIRST_REACH
    while not probes.isEmpty():
        sampled = index.where(
            f"place = partner OR pmod(xxhash64(place, at), holders) < {sample_size}"
        )
        postings = sampled.selectExpr(
            "key", "place AS partner", "at AS partner_at", "nearby"
        )
        hits = probes.join(postings, "key").where(
            "partner < place AND (required & ~nearby) = 0"
        )
        candidates = hits.selectExpr(
            "place", "start", "end", "partner", "partner_at - at AS shift"
        )
        new_matches = _verified(candidates.distinct(), pool_words, settings)
        yield new_matches
        matched = matched.unionByName(new_matches, allowMissingColumns=True)
        next_inputs = matched.selectExpr("place", "start", "end", "0L", "0", "0L", "0L")
        next_inputs = (
            probes.where(F.col("holders") > sample_size)
            .union(next_inputs)
            .union(originals)
        )
        probes = materialize_to_scratch(
            map_groups(next_inputs, "place", settings.remaining, probe_schema)
        )
        sample_size *= _REACH_GROWTH
