"""Tests for description matching by Jaccard similarity against a brute-force reference."""

import random

import pytest

from tests.comparison import sorted_rows
from tests.shops import create_df
from tests.shuffled import collect_with_plans, max_exchange_rows
from tillwise.operators.lookalikes import find_best_matches


def descriptions(seed: int, count: int, word_counts: list[int]) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.sample("abcdefghijklmnop", rng.choice(word_counts)))
        for _ in range(count)
    ]


def run_similarity_match(
    spark, queries: list[str], candidates: list[str], min_similarity: float
):
    return find_best_matches(
        create_df(spark, list(enumerate(queries)), id="bigint", text="string"),
        create_df(spark, list(enumerate(candidates)), name="bigint", text="string"),
        min_similarity,
    ).select("id", "name", "similarity")


def brute_force_best_matches(
    queries: list[str], candidates: list[str], min_similarity: float
) -> list[tuple]:
    matches = []
    candidate_tokens = [set(text.split()) for text in candidates]
    for query_id, text in enumerate(queries):
        query_tokens = set(text.split())
        scores = [
            len(query_tokens & tokens) / max(len(query_tokens | tokens), 1)
            for tokens in candidate_tokens
        ]
        if max(scores) >= min_similarity:
            matches.append((query_id, scores.index(max(scores)), max(scores)))
    return matches


def test_common_words_do_not_cause_an_all_pairs_join(spark, capsys, monkeypatch):
    monkeypatch.setattr("tillwise.operators.shuffles.MAX_BROADCAST_ROWS", 0)
    args = descriptions(0, 400, [3]), descriptions(1, 400, [3]), 0.5
    actual, plans = collect_with_plans(
        lambda: run_similarity_match(spark, *args), capsys
    )
    assert actual == brute_force_best_matches(*args)
    assert max_exchange_rows(plans) <= 4 * 400


@pytest.mark.parametrize("min_similarity", [0.25, 0.5])
def test_matches_descriptions_of_different_lengths(spark, min_similarity):
    word_counts = list(range(13))
    args = (
        descriptions(2, 80, word_counts),
        descriptions(3, 60, word_counts),
        min_similarity,
    )
    assert sorted_rows(run_similarity_match(spark, *args)) == brute_force_best_matches(
        *args
    )
