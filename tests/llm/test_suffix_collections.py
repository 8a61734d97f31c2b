"""Tests for which spans of a collection are included in the suffix array."""

import random

import pyarrow as pa

from tillwise.llm import suffix_dedup
from tillwise.llm.collection_bwt import suffix_array


def test_suffix_array_is_built_only_for_repeated_spans(tmp_path, monkeypatch):
    rng, captured_inputs = random.Random(0), []
    shared_bytes = rng.randbytes(110)
    anchor = rng.randbytes(40)
    texts = [
        bytes([pad_byte]) * 5 + shared_bytes + bytes([pad_byte]) * 5
        for pad_byte in range(3)
    ]
    texts += [rng.randbytes(30) + anchor + rng.randbytes(30) for _ in range(2)]
    segments = {
        "anchor": [1, 1, 1, 2, 2],
        "text": texts,
        "place": [9, 7, 8, 3, 4],
        "start": [0] * 5,
    }

    def suffix_array_spy(strings, scratch_dir):
        captured_inputs.append(strings.to_binary().to_pylist())
        return suffix_array(strings, scratch_dir)

    monkeypatch.setattr(suffix_dedup, "suffix_array", suffix_array_spy)
    (result,) = suffix_dedup._find_first_occurrences(
        100, str(tmp_path), pa.record_batch(segments)
    )
    boundary_spans = [
        (position, *span) for position in (8, 9) for span in ((0, 5), (16, 21))
    ]
    assert list(zip(*result.values())) == [
        (3, 0, 1),
        (4, 0, 1),
        (7, 0, 21),
        *boundary_spans,
    ]
    assert captured_inputs == [[shared_bytes]]
