"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "xa": "th on er in ed ing the and wh".split(),
    "xb": "é ou ai eau ment que è le".split(),
    "xc": "sch ung ei ß ver ach keit ü".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "1234 !!",
    "a",
    "\x00\x01",
    "É É 𝒳 😀  z",
]


def words(rng: random.Random, count: int, language: str = "xa") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "xa") -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(rng, count, language))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for i, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(rng, n_edits, "xc")
    ):
        tokens[i] = word
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns
) -> DataFrame:
    """Create a multi-partition documents DataFrame. Ids count from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect rows ordered by ``key``, as values for one column or tuples for several."""
    rows = df.orderBy(key).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
