"""Corpus pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage receives the full output of the previous one. Every stage except the last preserves the
input columns, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.bpe import encode_documents
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.frames import materialize_to_scratch
from tillwise.llm.language import train_language_model
from tillwise.llm.minhash import find_near_duplicates
from tillwise.llm.pii import find_personal_data, redact
from tillwise.llm.queries import read_table, read_vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in ``docs``."""
    return docs.where(train_language_model(docs).accepts("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and deduplicate identical rows."""
    return find_near_duplicates(docs).where("kept").select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return contamination_df.where(F.size("leaks") == 0).select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact(find_personal_data(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, token ``ids`` and decoded ``text``."""
    vocabulary = read_vocabulary()
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        vocabulary.decode("ids").cast("string").alias("text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
