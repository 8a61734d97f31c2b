"""Test all queries and the pipeline on empty and edge-case tables, and each stage's effect."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    generate_text,
)
from tillwise.llm import queries

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "int64",
    },
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "str"},
}
CONFLICTING_COLUMNS = [
    "row",
    "place",
    "kept",
    "score",
    "spans",
    "key",
    "shard",
    "size",
    "toxic",
    "ids",
    "a.b",
]
QUERIES = [
    queries.document_shards,
    queries.document_languages,
    queries.duplicate_embeddings,
    queries.duplicate_documents,
    queries.toxicity_scores,
    queries.token_digests,
    queries.repeated_bytes,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.repeated_passages,
]


def _write(directory: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(schema.items()))
        for column in CONFLICTING_COLUMNS:
            if column not in schema:
                table = table.append_column(column, pa.repeat("extra", len(rows)))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 150_000),
        "word " * 40_000,
        "write to me@mail.example",
    ]
    rows = [(doc_id, text, "xa", "a", None) for doc_id, text in enumerate(texts)]
    rows += [
        (None,) * 5,
        (None, generate_text(rng, 70)),
        rows[-1],
        (0, generate_text(rng, 70), None, None, 1),
    ]
    vectors = [(vec_id, [1.0, vec_id % 3], 1) for vec_id in range(11)]
    return _write(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        embeddings=[
            *vectors,
            vectors[0],
            (None, [1.0, 0.0], 1),
            (3, None, 1),
            (None,) * 3,
        ],
        labels=[(8, 1), (8, 1), (9, 1), (9, 0), (10, None), (None, 1), (5, 0), (0, 0)],
        benchmark=[(None, texts[8][-300:]), (1, None), (1, "")],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_input(spark, tmp_path, query):
    assert query(spark, _write(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_edge_case_row(spark, awkward_corpus, query):
    table = "embeddings" if query is queries.duplicate_embeddings else "documents"
    expected_ids = pq.read_table(f"{awkward_corpus}/{table}.parquet")[0].to_pylist()
    actual_ids = [row[0] for row in query(spark, awkward_corpus).collect()]
    assert sorted(actual_ids, key=str) == sorted(expected_ids, key=str)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [("language_id", 8), ("near_dedup", 14), ("decontamination", 14), ("pii", 15)],
)
def test_stages_preserve_columns_of_edge_case_documents(
    spark, awkward_corpus, stage, kept
):
    docs = queries.read_table(spark, awkward_corpus, "documents")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, awkward_corpus)
    assert result_df.dtypes == docs.dtypes
    assert [row[5:] for row in result_df.collect()] == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ] * kept


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean = generate_text(rng, 200)
    item = generate_text(rng, 30)
    message = generate_text(rng, 40)
    texts = [
        clean,
        "12345",
        replace_random_words(rng, clean, 1),
        f"{generate_text(rng, 50)} {item}",
        clean,
    ]
    texts.append(f"{message} me@mail.example")
    rows = [(doc_id, text, "xa", "a", len(text)) for doc_id, text in enumerate(texts)]
    result_df = corpus_pipeline.run(
        spark, _write(tmp_path, documents=rows, benchmark=[(0, item)])
    )
    assert collect_by_id(result_df, "doc_id", "text") == [
        (0, clean),
        (5, f"{message} [EMAIL]"),
    ]
