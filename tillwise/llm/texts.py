"""Tokenization of text batches into 64-bit word and shingle hashes.

Each task processes text in chunks that fit the CPU cache. A longer text is processed whole.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    Ragged,
    mix,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)

CHUNK_BYTES = 1 << 18

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


_WHITESPACE_TABLE = _make_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _make_translation_table(string.whitespace + string.punctuation)


class Words(NamedTuple):
    """Word hashes per text, with each word's offsets into the normalised bytes in ``data``."""

    hashes: Ragged
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``chunk_bytes`` bytes of text."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _tokenize(Ragged.from_binary(texts), _WHITESPACE_TABLE)


def tokenize_on_punctuation(texts: pa.Array) -> Words:
    """Lowercase and split on ASCII whitespace and punctuation. Input must be valid UTF-8."""
    return _tokenize(Ragged.from_binary(pc.utf8_lower(texts)), _PUNCTUATION_TABLE)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each ``width``-word shingle in order. Shorter texts yield one, or none without words."""
    lengths = words.lengths
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded_words = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
    padded_words[concat_ranges(padded_offsets[:-1], lengths)] = words.values
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        hashes *= _GOLDEN_RATIO
        hashes += padded_words[step : step + len(hashes)]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return Ragged(mix(hashes), padded_offsets).cut(padded_offsets[:-1], counts)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _tokenize(texts: Ragged, translation_table: bytes) -> Words:
    data = np.frombuffer(texts.values.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_substrings(data, starts, ends - starts)
    return Words(
        Ragged(hashes, np.searchsorted(starts, texts.offsets)), data, starts, ends
    )


def _hash_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each 8-byte block with its distance from the substring's end, then sum per substring."""
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - block_offsets
    values = (
        sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return Ragged(
        mix(mix(values) + remaining.view(np.uint64)), lengths_to_offsets(block_counts)
    ).sums()
