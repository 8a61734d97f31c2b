"""Test candidate generation for passage deduplication."""

from itertools import combinations

import numpy as np

from tests.llm.corpora import collect_by_id, documents
from tillwise.llm import compact_windows, passage_dedup
from tillwise.llm.arrays import Ragged, mix


def test_texts_sharing_only_one_repeated_word_are_not_compared(spark, monkeypatch):
    # Each synthetic text repeats two words, and no two texts share both.
    texts = [
        f"w{first} " * 30 + f"w{second} " * 30
        for first, second in combinations(range(8), 2)
    ]
    original_verified = passage_dedup._verified
    candidate_counts = []

    def spy_verified(candidates, words, settings):
        candidate_counts.append(candidates.count())
        return original_verified(candidates, words, settings)

    monkeypatch.setattr(passage_dedup, "_verified", spy_verified)
    result_df = passage_dedup.remove_repeated_passages(documents(spark, texts))
    assert collect_by_id(result_df, "spans") == [[]] * len(texts)
    assert sum(candidate_counts[1:]) < 10 * len(texts)


def test_nearby_repeat_masks_cover_exact_radius():
    values = mix(np.random.default_rng(0).integers(1, 15, 60, np.uint64))
    tokens = Ragged(values, np.array([0, 25, 25, 28, 60]))
    masks = compact_windows.marks(values)
    distances = abs(np.arange(60) - np.arange(60)[:, None])
    for radius in (0, 1, 5, 45):
        in_window = (distances <= radius) & (tokens.owners == tokens.owners[:, None])
        is_repeated = (in_window & (values == values[:, None])).sum(axis=1) > 1
        expected = np.bitwise_or.reduce(masks * (in_window & is_repeated), axis=1)
        assert list(compact_windows.nearby_repeat_masks(tokens, radius)) == list(
            expected
        )
