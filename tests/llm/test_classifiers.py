"""Test the language and toxicity models for exact code lengths and held-out accuracy."""

import math
import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.corpora import SYLLABLES, collect_by_id, documents, generate_text, words
from tillwise.llm import queries
from tillwise.llm.arrays import Ragged
from tillwise.llm.language import train_language_model
from tillwise.llm.toxicity import PULearningSettings, train_toxicity_model


def _code_length(train_texts: list[str], text: str, order: int) -> float:
    """Compute the reference code length in bits, byte by byte, using PPM-C with exclusion."""
    samples = [b"\xff" * order + sample.encode() for sample in train_texts]
    data, bits = b"\xff" * order + text.encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            byte_counts = Counter(
                sample[j]
                for sample in samples
                for j in range(order, len(sample))
                if sample[j - depth : j] == data[i - depth : i]
            )
            total = sum(
                byte_counts[byte] for byte in byte_counts.keys() - excluded
            ) + len(byte_counts)
            if byte_counts:
                bits -= math.log2((byte_counts[data[i]] or len(byte_counts)) / total)
            if data[i] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4])
def test_code_lengths_match_reference_implementation(spark, order):
    train_texts = ["abracadabra", "cadabra é abra", "bar"]
    model = train_language_model(documents(spark, train_texts, lang=["xa"] * 3), order)
    texts = ["abracadabra", "", "rabé zebra", "a", "\x00bra"]
    bits = model.code_lengths(Ragged.from_binary(pa.array(texts)))[:, 0]
    assert bits == pytest.approx(
        [_code_length(train_texts, text, order) for text in texts]
    )
    ngrams = int.from_bytes(b"abra"[:order], "little") + (np.arange(256) << 8 * order)
    assert np.exp2(-model.trees["xa"].code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [1_000_000, 300])
def test_language_identification_uses_full_text(spark, max_grams):
    rng = random.Random(0)
    labels = [*SYLLABLES] * 10
    texts = [generate_text(rng, 50, label) for label in labels]
    train_df = documents(
        spark, [*texts, None, "", "zzz"], lang=[*labels, "xd", "xe", None]
    )
    model = train_language_model(train_df, max_grams=max_grams)
    mostly_xb_text = (
        f"{generate_text(rng, 3000, 'xa')} {generate_text(rng, 300, 'xb') * 1000}"
    )
    test_df = documents(
        spark,
        [mostly_xb_text, generate_text(rng, 3, "xc"), None, "", "12 !? 😀", "Привет"],
    )
    predictions_df = test_df.withColumns(
        {"a": model.identify("text"), "b": model.accepts("text")}
    )
    actual = collect_by_id(predictions_df, "a.language", "a.score", "b")
    assert list(model.trees) == [*SYLLABLES]
    assert actual[:5] == [
        ("xb", 1, True),
        ("xc", pytest.approx(1), True),
        *[("und", 0, False)] * 3,
    ]
    assert actual[5][0] in SYLLABLES and not actual[5][2]


@pytest.mark.parametrize("order", [0, 4])
def test_model_exceeding_max_grams_preserves_all_counts(spark, order):
    train_data = {
        "01": ["abracadabra", "cadabra é abra", "bar"],
        "x/b %": ["zebra barbara"],
    }
    labels, samples = zip(
        *((lang, text) for lang, corpus in train_data.items() for text in corpus)
    )
    model = train_language_model(
        documents(spark, samples, lang=list(labels)), order, max_grams=5
    )
    texts = ["abracadabra", "rabé zebra", "a", "\x00bra", "zebra bar"]
    bits = np.array(
        [
            [_code_length(corpus, x, order) for corpus in train_data.values()]
            for x in texts
        ]
    )
    assert model.code_lengths(Ragged.from_binary(pa.array(texts))) == pytest.approx(
        bits
    )
    predictions_df = documents(spark, texts).withColumn("found", model.identify("text"))
    assert collect_by_id(predictions_df, "found.language", "found.bits_per_byte") == [
        ([*train_data][row.argmin()], pytest.approx(row.min() / len(text.encode())))
        for row, text in zip(bits, texts)
    ]


def test_tied_languages_split_score_evenly(spark):
    docs = documents(spark, ["same", "same"], lang=["xb", "xa"])
    prediction = docs.select(train_language_model(docs).identify("text")).first()[0]
    assert (prediction.language, prediction.score) == ("xa", 0.5)


def test_model_unpickles_without_package_installed(spark):
    model = train_language_model(documents(spark, ["some text"], lang=["xa"]))
    script = (
        "import pickle, sys; assert list(pickle.load(sys.stdin.buffer).trees) == ['xa']"
    )
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=cloudpickle.dumps(model), check=True
    )


def test_language_accuracy_on_held_out_documents(spark, larger_shop):
    labelled_df = queries.read_table(spark, larger_shop, "documents")
    held_out_df = labelled_df.join(
        queries.document_languages(spark, larger_shop), "doc_id"
    )
    held_out_df = held_out_df.where("held_out")
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_toxicity_model_learns_without_negative_labels(spark):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        # The insults are made up for the test.
        insults = rng.choices(["Grobnak", "grobnaks", "zlurpy!"], k=2 * is_toxic)
        return " ".join(words(rng, 60) + insults)

    docs = documents(spark, [make_text(i % 3 == 0) for i in range(900)] + [None, ""])
    positives_df = docs.where("doc_id % 6 = 0").select("doc_id")
    model = train_toxicity_model(
        docs, positives_df, 1 / 3, PULearningSettings(100, 800)
    )
    texts = [make_text(i < 50) for i in range(100)] + [None, ""]
    scored_df = documents(spark, texts).withColumn("score", model.score("text"))
    assert [score >= 0.7 for score in collect_by_id(scored_df, "score")] == [
        True
    ] * 50 + [False] * 52


def test_toxicity_score_equals_prior_without_positive_labels(spark):
    docs = documents(spark, ["some text", None])
    model = train_toxicity_model(docs, docs.limit(0), 0.2)
    scored_df = docs.withColumn("score", model.score("text"))
    assert collect_by_id(scored_df, "score") == pytest.approx([0.2, 0.2])


def test_toxicity_precision_and_recall_on_held_out_documents(spark, larger_shop):
    labels_df = queries.read_table(spark, larger_shop, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, larger_shop)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    counts = Counter(collect_by_id(held_out_df, "toxic", "predicted"))
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts[0, 1])
    assert counts[1, 1] >= 0.5 * (counts[1, 1] + counts[1, 0])
