r"""Vectorized pre-tokenization: split batches of text into the words that bound BPE merges.

The words are the matches of the regex used by the public 50,000-token vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Match boundaries depend only on a few adjacent characters, so no sequential regex scan is needed.
"""

import sys
import unicodedata
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import Ragged, run_starts
from tillwise.llm.texts import text_chunk_slices

# Suffixes that form a separate word together with a leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Control characters that Unicode treats as whitespace, in addition to the separator categories.
_SPACE_CONTROLS = "\t\n\v\f\r\x85"
_WHITE_SPACE = ord("Z")


class WordSplitter:
    """Pre-tokenizer that classifies each code point as a letter, number, whitespace or other.

    Given a vocabulary's ``pieces``, it also splits between characters whose boundary byte pair
    occurs in no piece. No merge can cross such a boundary, so this shortens long words without
    changing the token ids.
    """

    def __init__(self, pieces: Iterable[bytes] | None = None) -> None:
        self._never_joined = np.full((256, 256), pieces is not None)
        for pair in {pair for piece in pieces or () for pair in pairwise(piece)}:
            self._never_joined[pair] = False
        major_categories = (
            ord(unicodedata.category(chr(cp))[0]) for cp in range(sys.maxunicode + 1)
        )
        char_classes = bytes(major_categories).translate(
            bytes.maketrans(b"MPS", b"CCC")
        )
        self._kinds = np.frombuffer(char_classes, np.uint8).copy()
        self._kinds[list(map(ord, _SPACE_CONTROLS))] = _WHITE_SPACE

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words. Texts must be valid UTF-8; nulls produce an empty list."""
        return pa.concat_arrays(
            [self._split(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    def _split(self, texts: pa.Array) -> pa.ListArray:
        data = Ragged.from_binary(texts)
        code_points = np.frombuffer(
            data.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_lead_byte = (data.values & 0xC0) != 0x80
        char_offsets = np.append(np.flatnonzero(is_lead_byte), len(data.values))
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[np.searchsorted(char_offsets, data.offsets)] = True
        is_start = self._starts(code_points, is_text_boundary)
        byte_pairs = data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        is_start[1:-1] |= self._never_joined.take(byte_pairs[is_lead_byte[1:]])
        word_offsets = char_offsets[is_start]
        words = Ragged(data.values, word_offsets).to_binary().view(pa.string())
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, data.offsets), words
        )

    def _starts(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word, given a mask of text boundaries."""
        char_classes = self._kinds.take(code_points)
        is_start = np.append(run_starts(char_classes), True) | is_text_boundary
        # Split off the last whitespace character before a word; a plain space prefixes that word.
        is_whitespace = char_classes == _WHITE_SPACE
        last_ws = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_start[last_ws], is_start[last_ws + 1] = True, code_points[last_ws] != ord(
            " "
        )
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start
