"""Test regex PII detection, identifier bootstrapping and redaction. All values are synthetic."""

import random

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from tillwise.llm.pii import find_personal_data, redact


def _collect_identifiers(pii_df) -> set[str]:
    return {
        row.row.text[span.start : span.end]
        for row in pii_df.collect()
        for span in row.spans
        if span.kind == "identifier"
    }


def test_validated_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = ["4111 1111 1111 1111", "+1 (555) 010-9999", "a@b.example"]
    parts += ["10.0.0.1", "0255.1", ".256"]
    parts += [*"0123.-+ @_%(é😀\n\x01x", " and "]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    pii_df = find_personal_data(documents(spark, texts), rounds=0)
    assert collect_by_id(pii_df, "spans", key="row.doc_id") == list(
        map(brute_force.personal_data, texts)
    )


def test_long_repetitive_input_does_not_overflow_stack_or_hang(spark):
    prefixes = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000,
        "+1" + " " * 100_000,
        "a." * 100_000,
    ]
    pii_df = find_personal_data(
        documents(spark, [f"{prefix}; me@mail.example" for prefix in prefixes])
    )
    expected = [[("email", len(prefix) + 2, len(prefix) + 17)] for prefix in prefixes]
    assert collect_by_id(pii_df, "spans", key="row.doc_id") == expected


def test_bootstrap_iteratively_finds_identifiers_from_seed_contexts(spark):
    handles = [f"KX-{i}00771" for i in range(6)]
    texts = [f"You can reach me via user{i}@mail.example today" for i in range(30)]
    contexts = ("Reach me via", "Badge holder")
    texts += [f"{context} {handle}." for handle in handles for context in contexts]
    texts += ["Badge holder ZZ9_plural", "so ZZ9_plural said", *["reach me via v2"] * 3]
    texts += [f"Fixed in release 2024.{i}.1" for i in range(20)]
    texts += ["Fixed in release 10.0.0.1"] * 200
    docs = documents(spark, texts)
    assert _collect_identifiers(find_personal_data(docs, rounds=1)) == set(handles)
    assert _collect_identifiers(find_personal_data(docs)) == {*handles, "ZZ9_plural"}


def test_bootstrap_uses_provided_seeds(spark):
    patient_ids = [f"PAT{i}4410" for i in range(6)]
    docs = documents(
        spark, [f"patient record {patient_id}" for patient_id in patient_ids]
    )
    seeds_df = spark.createDataFrame(
        [(patient_id,) for patient_id in patient_ids[:5]], "value string"
    )
    assert _collect_identifiers(find_personal_data(docs, seeds_df)) == set(patient_ids)


def test_redaction_replaces_overlapping_spans_once(spark):
    cases = {
        "😀 a@b.example, 10.0.0.1": "😀 [EMAIL], [IP]",
        "x10.0.0.1y@10.0.0.2.example é": "[EMAIL] é",
        "+1 555 010 9999 or 4111-1111-1111-1111.": "[PHONE] or [CARD].",
        "nothing in 2024": "nothing in 2024",
        "": "",
        None: None,
    }
    redacted_df = redact(find_personal_data(documents(spark, list(cases))))
    assert collect_by_id(redacted_df, "text") == list(cases.values())
