"""Queries that run each corpus operator on a folder's full tables and return compact summaries."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.bpe import BytePairVocabulary, encode_documents
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.embedding_dedup import find_embedding_duplicates
from tillwise.llm.language import train_language_model
from tillwise.llm.minhash import MinHashSettings, find_near_duplicates
from tillwise.llm.passage_dedup import remove_repeated_passages
from tillwise.llm.pii import VALIDATED_KINDS, find_personal_data
from tillwise.llm.sharding import assign_stratified_shards
from tillwise.llm.suffix_dedup import remove_repeated_bytes
from tillwise.llm.toxicity import train_toxicity_model

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_vocabulary(folder: str | None = None) -> BytePairVocabulary:
    """Load the 50,000-token BPE vocabulary from ``folder``, which defaults to $TOKENIZER_DIR."""
    return BytePairVocabulary.from_rank_file(
        Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Flag the third of document ids held out from training. A null id is not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of equal row count, stratified by source."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
    )
    return assign_stratified_shards(
        documents, identity=("doc_id", "text_crc32")
    ).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row.source",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~is_held_out()))
    predictions = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "language", "lang_pred"
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine similarity 0.98."""
    components = find_embedding_duplicates(read_table(spark, folder, "embeddings"))
    return components.select("row.vec_id", "n_links", "component_id", "kept")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into components, at Jaccard similarity 0.8 on four-word shingles."""
    components = find_near_duplicates(
        read_table(spark, folder, "documents"), MinHashSettings(shingle_words=4)
    )
    return components.select("row.doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Training labels supply the positives and the class prior."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").dropna()
    labels = (
        labels.where(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    positive_ids = labels.where("toxic = 1").select("doc_id")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity_model(documents.where(~is_held_out()), positive_ids, prior)
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = read_vocabulary(tokenizer_dir)
    return encode_documents(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise exact substring deduplication per document, using a 100-byte window."""
    return _summarise_removals(
        remove_repeated_bytes(read_table(spark, folder, "documents"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and top similarity."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).selectExpr(
        "row.doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "row.doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in VALIDATED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*VALIDATED_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the removal of 50-word passages that nearly duplicate an earlier document's."""
    return _summarise_removals(
        remove_repeated_passages(read_table(spark, folder, "documents"))
    )


def _summarise_removals(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
