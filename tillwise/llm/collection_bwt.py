"""External-memory suffix array construction for a collection of strings.

Implements the BCR algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). Working right to left, each round inserts
one symbol per string into the collection's Burrows-Wheeler transform (BWT). The BWT and LCP values
are stored in a file that each round reads and writes once, sequentially and page by page.
"""

import uuid
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from tillwise.llm.arrays import Ragged, lengths_to_offsets, range_minima

MAX_COMMON_PREFIX = 255

_PAGE = 1 << 18
_ALPHABET = np.arange(256, dtype=np.uint8)
_ENTRY = np.dtype([("symbol", np.uint8), ("common", np.uint8)])


class SuffixArray(NamedTuple):
    """Sorted non-empty suffixes, stored as byte offsets into the collection.

    ``common`` is the LCP length with the previous suffix, capped at ``MAX_COMMON_PREFIX`` bytes.
    """

    positions: np.ndarray
    common: np.ndarray


class _RoundEdits(NamedTuple):
    """One round's edits: the sorted insertion ``rows`` of new suffixes, and the LCP updates."""

    rows: np.ndarray
    changed_rows: np.ndarray
    changed_common: np.ndarray


def suffix_array(strings: Ragged, scratch_uri: str) -> SuffixArray:
    """Build the suffix array of non-empty strings, using temporary files under ``scratch_uri``."""
    fs, parent = FileSystem.from_uri(scratch_uri)
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        return _build_suffix_array(strings, fs, temp_dir)
    finally:
        fs.delete_dir(temp_dir)


def _build_suffix_array(strings: Ragged, fs: FileSystem, temp_dir: str) -> SuffixArray:
    """Build the BWT column by column and convert it to a suffix array.

    A string becomes active only when its last column is reached, which delays file growth.
    """
    lengths = strings.lengths
    empty = np.zeros(0, np.int64)
    max_length = int(lengths.max())
    edits = _RoundEdits(empty, empty, empty)
    active = empty
    counts = np.zeros(256, np.int64)
    fs.open_output_stream(f"{temp_dir}/{max_length + 1}").close()
    for column in range(max_length, -1, -1):
        # Edit rows exclude the empty suffixes, which sort first, so offset them by that count.
        newly_active = np.flatnonzero(lengths == column)
        empty_suffix_rows = np.arange(len(active), len(active) + len(newly_active))
        active = np.concatenate([newly_active, active])
        edits = edits._replace(
            rows=np.concatenate([empty_suffix_rows, edits.rows + len(active)]),
            changed_rows=edits.changed_rows + len(active),
        )
        symbols = strings.values[strings.offsets[active] + column - 1]
        counts += np.bincount(symbols, minlength=256)
        with (
            fs.open_input_stream(f"{temp_dir}/{column + 1}") as source,
            fs.open_output_stream(f"{temp_dir}/{column}") as target,
        ):
            edits = _apply_edits(source, target, edits, symbols, counts)
        fs.delete_file(f"{temp_dir}/{column + 1}")
        if column == 1:
            full_string_rows = edits.rows + len(lengths)
        active = active[np.argsort(symbols, kind="stable")]
    with fs.open_input_stream(f"{temp_dir}/0") as source:
        entries = np.frombuffer(source.read(), _ENTRY)
    return _bwt_to_suffix_array(
        strings, entries, np.concatenate([empty_suffix_rows, full_string_rows])
    )


def _apply_edits(
    source, target, edits: _RoundEdits, symbols: np.ndarray, counts: np.ndarray
) -> _RoundEdits:
    """Copy ``source`` to ``target`` with ``edits`` applied, and return the next round's edits."""
    scanner = _BwtScanner(counts)
    size = int(counts.sum())
    for start in range(0, size, _PAGE):
        stop = min(start + _PAGE, size)
        inserts = slice(*np.searchsorted(edits.rows, [start, stop]))
        changed = (edits.changed_rows >= start) & (edits.changed_rows < stop)
        is_existing = np.ones(stop - start, bool)
        is_existing[edits.rows[inserts] - start] = False
        page = np.zeros(stop - start, _ENTRY)
        existing_bytes = source.read_buffer(
            np.count_nonzero(is_existing) * _ENTRY.itemsize
        )
        page.view(np.uint16)[is_existing] = np.frombuffer(existing_bytes, np.uint16)
        page["symbol"][edits.rows[inserts] - start] = symbols[inserts]
        page["common"][edits.changed_rows[changed] - start] = edits.changed_common[
            changed
        ]
        target.write(page.view(np.uint8))
        scanner.add(page, ~is_existing)
    return scanner.edits()


class _BwtScanner:
    """Scans a BWT page by page to compute the rows and LCPs of suffixes extended by one symbol.

    By LF-mapping, the n-th occurrence of a symbol maps to the n-th suffix starting with it. That
    suffix's LCP is one plus the minimum LCP since the previous occurrence. Only the next row and
    that running minimum are carried between pages for each symbol.
    """

    def __init__(self, counts: np.ndarray):
        self.next_row = lengths_to_offsets(counts)[:-1]
        self.least_since = np.full(256, -1)
        self.parts = []

    def add(self, page: np.ndarray, is_new: np.ndarray) -> None:
        """Process the next page. ``is_new`` marks the entries inserted in this round."""
        symbols = page["symbol"].copy()
        lcp = np.concatenate([page["common"], np.full(2, MAX_COMMON_PREFIX, np.uint8)])
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(np.searchsorted(symbols, _ALPHABET, sorter=order), len(page))
        present = np.flatnonzero(np.diff(bounds))
        shift = self.next_row - bounds[:-1]

        inserted = np.flatnonzero(is_new.take(order))
        ranks = np.concatenate([inserted, inserted + 1, bounds[present]])
        ranks = np.sort(ranks[ranks < len(page)])
        buckets = symbols[order[ranks]]
        is_first = ranks == bounds[buckets]
        min_lcp = range_minima(
            lcp, np.where(is_first, 0, order[ranks - 1] + 1), order[ranks] + 1
        )
        min_lcp = np.where(
            is_first, np.minimum(min_lcp, self.least_since[buckets]), min_lcp
        )
        new_lcp = np.minimum(min_lcp + 1, MAX_COMMON_PREFIX)
        self.parts.append(
            (
                inserted + shift[symbols[order[inserted]]],
                ranks + shift[buckets],
                new_lcp,
            )
        )

        after_last = order[bounds[present + 1] - 1] + 1
        page_end = np.full(len(present), len(page) + 1)
        self.least_since = np.minimum(self.least_since, lcp.min())
        self.least_since[present] = range_minima(lcp, after_last, page_end)
        self.next_row += np.diff(bounds)

    def edits(self) -> _RoundEdits:
        """Return the next round's edits, with rows relative to the first non-empty suffix."""
        rows, changed_rows, changed_lcp = map(np.concatenate, zip(*self.parts))
        return _RoundEdits(np.sort(rows), changed_rows, changed_lcp)


def _bwt_to_suffix_array(
    strings: Ragged, entries: np.ndarray, full_string_rows: np.ndarray
) -> SuffixArray:
    """Recover suffix positions by LF-mapping from each string's empty suffix to the full string."""
    symbols = entries["symbol"].astype(np.int16)
    symbols[full_string_rows] = -1
    lf_mapping = np.empty(len(entries), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(entries))
    by_length = np.argsort(-strings.lengths, kind="stable")
    rows = np.arange(len(by_length))
    offsets = strings.offsets[by_length + 1]
    positions = np.empty(len(entries), np.int64)
    while len(rows):
        positions[rows] = offsets
        is_active = symbols[rows] >= 0
        rows = lf_mapping[rows[is_active]]
        offsets = offsets[is_active] - 1
    return SuffixArray(positions[len(by_length) :], entries["common"][len(by_length) :])
