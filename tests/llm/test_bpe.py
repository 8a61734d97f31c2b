"""Test that BPE token ids match tiktoken and decode back to the original bytes."""

import random

import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tillwise.llm.bpe import encode_documents
from tillwise.llm.pretokens import WordSplitter
from tillwise.llm.queries import read_vocabulary

# The pre-tokenization regex published with the vocabulary.
PUBLIC_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def test_word_splitter_matches_reference_regex():
    rng = random.Random(1)
    characters = [
        *"'''   stmdSx1!\n\t\x1c\x85\xa0\u2028\u200b\u0301é中😀½",
        "re",
        "ve",
        "ll",
        "l",
    ]
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 9))) for _ in range(30_000)
    ]
    actual = WordSplitter().split(pa.array([*texts, None])).to_pylist()
    assert actual == [*(regex.findall(PUBLIC_PATTERN, text) for text in texts), []]


@pytest.mark.parametrize("lexicon_bytes", [0, 300, 6_000_000])
def test_token_ids_match_tiktoken_and_round_trip(spark, lexicon_bytes):
    rng = random.Random(0)
    vocabulary = read_vocabulary()
    characters = "aaeeinsst'''  \n\n\t\r.=-0123é中😀\x1c\x85  ́½"
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 1234567 o'clock, we'll  see\n\n 'd 'S",
        "a" * 30_001,
        "ab" * 9_000,
    ]
    texts += ["=" * 777, " " * 500 + "x", generate_text(rng, 4000, "xb")]
    texts.append(generate_text(rng, 300).replace(" ", ""))
    texts += ["".join(rng.choices(characters, k=200)) for _ in range(60)]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz中文", k=200_000)))
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    reference = tiktoken.Encoding(
        "", pat_str=PUBLIC_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = encode_documents(documents(spark, texts), vocabulary, lexicon_bytes)
    actual = collect_by_id(
        encoded_df.withColumn("decoded", vocabulary.decode("ids")), "ids", "decoded"
    )
    assert actual == [
        (reference.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
