"""Tests for byte-level and passage-level deduplication against brute-force references."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)
from tillwise.llm import collection_bwt
from tillwise.llm.arrays import Ragged
from tillwise.llm.compact_windows import compact_windows, sliding_overlap
from tillwise.llm.passage_dedup import remove_repeated_passages
from tillwise.llm.suffix_dedup import remove_repeated_bytes


@pytest.mark.parametrize("page", [5, 1000])
def test_column_wise_construction_sorts_all_suffixes(tmp_path, monkeypatch, page):
    monkeypatch.setattr(collection_bwt, "_PAGE", page)
    rng = random.Random(page)
    for count in range(1, 25):
        strings = [
            bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 12)))
            for _ in range(count)
        ]
        collection = Ragged.from_binary(pa.array(strings))
        result = collection_bwt.suffix_array(collection, str(tmp_path))
        suffixes = [
            strings[row][start:]
            for row, start in zip(*collection.locate(result.positions))
        ]
        assert sorted(result.positions) == list(range(len(collection.values)))
        assert suffixes == sorted(suffixes)
        common_prefixes = map(os.path.commonprefix, zip([b"", *suffixes], suffixes))
        assert list(result.common) == list(map(len, common_prefixes))
    assert not list(tmp_path.iterdir())


def _repetitive_texts() -> list:
    rng = random.Random(4)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 70, "xb")
    line = generate_text(rng, 25, "xc")
    texts = [replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(12)]
    for shared_text in (passage, line) * 15:
        prefix, suffix = (generate_text(rng, rng.randint(0, 40)) for _ in range(2))
        texts.append(f"{prefix} {shared_text} {suffix}")
    texts += [
        *texts[-6:],
        *EDGE_CASE_TEXTS,
        "a" * 700,
        "a" * 100,
        "ab " * 200,
        f"{generate_text(rng, 20)} " * 6,
    ]
    texts += [generate_text(rng, 150) for _ in range(10)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("window", "crowd"), [(100, 2000), (100, 2), (13, 5)])
def test_byte_dedup_matches_brute_force(spark, window, crowd):
    texts = _repetitive_texts()
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, texts), window, crowd), "spans", "kept"
    )
    assert actual == brute_force.without_repeated_bytes(texts, window)


def test_windows_do_not_cross_documents(spark):
    text = generate_text(random.Random(5), 40)[:199]
    result_df = remove_repeated_bytes(documents(spark, [text[:99], text[99:], text]))
    assert collect_by_id(result_df, "spans") == [[], [], [(99, 199)]]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_duplicate_rows_and_null_ids_count_as_later_occurrences(spark, remove):
    first = generate_text(random.Random(6), 60)
    second = generate_text(random.Random(7), 60)
    rows = remove(
        documents(spark, [first, first, first, second], [None, 4, 4, 4])
    ).collect()
    assert len(rows) == 4
    assert sorted(
        (row.doc_id, row.kept.decode()) for row in rows if row.kept
    ) == sorted([(4, first), (4, second)])


def test_compact_windows_give_the_min_hash_of_every_long_span():
    hashes = Ragged(np.random.PCG64(0).random_raw(130), np.array([0, 70, 70, 75, 130]))
    windows = list(zip(*compact_windows(hashes, 8)))
    for doc_start, doc_end in ((0, 70), (75, 130)):
        for start in range(doc_start, doc_end):
            for end in range(start + 8, doc_end + 1):
                min_positions = [
                    pos
                    for left, pos, right in windows
                    if left <= start <= pos < end <= right
                ]
                assert min_positions == [start + hashes.values[start:end].argmin()]


def test_sliding_overlap_counts_multiset_intersections():
    values = np.random.default_rng(0).integers(0, 9, (2, 60), np.uint64)
    left_tokens, right_tokens = (
        Ragged(side, np.array([0, 6, 40, 60])) for side in values
    )
    overlaps = sliding_overlap(left_tokens, right_tokens, 6)
    starts = [0, *range(6, 35), *range(40, 55)]
    multisets = [
        [Counter(side[start : start + 6]) for side in values] for start in starts
    ]
    assert list(overlaps.values) == [
        (left & right).total() for left, right in multisets
    ]


def _removed_words(spark, texts: list) -> list[set[int]]:
    spans_by_doc = collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "spans"
    )
    return [
        {
            word.start()
            for span in spans
            for word in brute_force.WORD.finditer(text.encode(), *span)
        }
        for text, spans in zip(texts, spans_by_doc)
    ]


def test_passage_dedup_removes_all_exact_duplicates_without_false_positives(spark):
    texts = _repetitive_texts()
    removed = _removed_words(spark, texts)
    exact, near = (
        brute_force.repeated_words(texts, 50, exact_match)
        for exact_match in (True, False)
    )
    assert all(
        required <= actual <= allowed
        for required, actual, allowed in zip(exact, removed, near)
    )
    assert sum(map(len, removed)) >= 0.99 * sum(map(len, near)) > sum(map(len, exact))


def test_detects_duplicate_when_each_shingle_first_occurs_elsewhere(spark):
    words = generate_text(random.Random(8), 80).split()
    fragment_texts = [
        " ".join(
            [
                generate_text(random.Random(copy_index * 100 + start), 100, "xb"),
                *words[start : start + 12],
            ]
            * 2
        )
        for copy_index in range(20)
        for start in range(0, 76, 4)
    ]
    removed = _removed_words(spark, [*fragment_texts, *[" ".join(words)] * 3])
    assert list(map(len, removed)) == [0] * (len(fragment_texts) + 1) + [80, 80]


def test_long_periodic_run_is_fully_removed_after_a_shorter_run(spark):
    line = generate_text(random.Random(9), 17) + " "
    texts = [
        "la " * 60,
        "la " * 500,
        line * 4,
        line * 30,
        "la " * 25 + "di " + "la " * 24,
    ]
    assert list(map(len, _removed_words(spark, texts))) == [0, 500, 0, 510, 50]


def test_removes_exact_duplicates_at_any_offset_in_repetitive_text(spark):
    rng, texts = random.Random(10), []
    for _ in range(25):
        lines = [
            generate_text(rng, rng.choice([1, 2, 3, 7, 23, 45])).split()
            for _ in range(3)
        ]
        repetitive_words = [
            word for _ in range(30) for word in rng.choice(lines) * rng.randint(1, 9)
        ][:400]
        for _ in range(6):
            start = rng.randrange(len(repetitive_words) - 50)
            excerpt = repetitive_words[start : start + rng.randint(50, 200)]
            texts.append(
                " ".join([generate_text(rng, rng.randint(0, 9), "xb"), *excerpt])
            )
    exact = brute_force.repeated_words(texts, 50, True)
    removed = _removed_words(spark, texts)
    assert sum(map(bool, exact)) > 50
    assert [required - actual for required, actual in zip(exact, removed)] == [
        set()
    ] * len(texts)
    assert not any(removed[::6])


def test_recall_is_high_for_isolated_passages_at_the_threshold(spark):
    texts = []
    for pair_index in range(3000):
        words = [f"p{pair_index}w{pos}" for pos in range(50)]
        texts.append(" ".join(words))
        words[5 + pair_index % 40] = "other"
        texts.append(" ".join(words))
    removed = _removed_words(spark, texts)
    assert not any(removed[::2])
    assert sum(len(offsets) == 50 for offsets in removed[1::2]) >= 0.997 * 3000
