"""Benchmark leaks against a comparison of every window with every item."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)
from tillwise.llm.decontamination import HammingIndex, SimHash, find_contamination


def _best_similarity(text: str | None, item: str | None) -> float:
    word = re.compile(r"[^\s!-/:-@\[-`{-~]+", re.ASCII)
    ours, theirs = (word.findall((side or "").lower()) for side in (text, item))
    width = min(len(theirs), 5)

    def weighed(words: list[str]) -> Counter:
        runs = (
            tuple(words[at : at + width])
            for at in range(max(len(words) - width + 1, 1))
        )
        counted = Counter(runs).items()
        return Counter(
            {run: count * len("".join(run).encode()) for run, count in counted}
        )

    wanted = weighed(theirs)
    starts = range(max(len(ours) - len(theirs) + 1, 1))
    windows = (weighed(ours[at : at + len(theirs)]) for at in starts)
    return max(
        (window & wanted).total() / max((window | wanted).total(), 1)
        for window in windows
    )


@pytest.mark.parametrize("index_bytes", [8_000_000, 700])
def test_leaks_equal_all_windows_against_all_items(spark, index_bytes):
    draw = random.Random(0)
    items = [generate_text(draw, count, "xb") for count in (14, 30, 60, 60, 90)]
    texts = [
        f"{generate_text(draw, draw.randint(0, 30))} {replace_random_words(draw, item, edits)}.%% {generate_text(draw, 9)}"
        for item in items
        for edits in (0, 1, 4)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        items[0].upper().replace(" ", "!! "),
        items[1] + "\n" + items[2],
    ]
    texts += [
        items[4][60:],
        items[4][400:],
        "say open sesame now",
        "open the sesame",
        "no " * 40,
    ]
    items += [None, "", "?!", "Open, sesame", "no " * 20, items[0]]
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    found = find_contamination(
        documents(spark, texts), benchmark, SimHash(index_bytes=index_bytes)
    )
    expected = [
        [
            (number, pytest.approx(similarity))
            for number, item in enumerate(items)
            if (similarity := _best_similarity(text, item)) >= 0.8
        ]
        for text in texts
    ]
    assert collect_by_id(found, "leaks", key="row.doc_id") == expected
    assert 10 < sum(map(bool, expected)) < len(texts) - 10


def test_a_benchmark_of_many_parts_is_indexed_by_tasks_and_searched_in_one_scan(
    spark, monkeypatch
):
    draw = random.Random(1)
    items = [generate_text(draw, 20, "xb") for _ in range(12)]
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    steps = []
    map_in_arrow = type(benchmark).mapInArrow

    def recorded(frame, step, *layout):
        steps.append(step.__name__)
        return map_in_arrow(frame, step, *layout)

    monkeypatch.setattr(type(benchmark), "mapInArrow", recorded)
    monkeypatch.setattr(
        type(benchmark), "toArrow", lambda _: pytest.fail("Items were collected")
    )
    texts = documents(spark, [f"{generate_text(draw, 9)} {item}" for item in items])
    found = find_contamination(texts, benchmark, SimHash(index_bytes=300))
    assert collect_by_id(found, "leaks", key="row.doc_id") == [
        [(number, 1.0)] for number in range(12)
    ]
    assert steps.count("_scan") == 1


@pytest.mark.parametrize("radius", [0, 7, 20, 31])
def test_blocks_find_every_fingerprint_within_the_radius(radius):
    draw = np.random.default_rng(radius)
    bits = (draw.random((300, 128)) < draw.random((300, 1)) ** 2 / 3) ^ (
        draw.random(128) < 0.5
    )
    fingerprints = np.packbits(bits, axis=1).view(np.uint16)
    groups = draw.integers(1, 3, 300)
    close = ((bits[:60, None] != bits).sum(axis=2) <= radius) & (
        groups[:60, None] == groups
    )
    found = HammingIndex(fingerprints, groups, radius).within(
        fingerprints[:60], groups[:60]
    )
    assert np.array_equal(found, close.nonzero())
