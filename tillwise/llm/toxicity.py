"""A toxicity classifier trained by non-negative positive-unlabelled (nnPU) learning.

No negative labels are needed. The negative-class risk is estimated as the risk on unlabelled text
minus the positive-class contribution, and is constrained to be non-negative (Kiryo, Niu,
du Plessis and Sugiyama, 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import Ragged, mix
from tillwise.llm.frames import (
    Columns,
    map_batches,
    numpy_columns,
    sample_by_hash,
    materialize_to_scratch,
    apply_text_udf,
)
from tillwise.llm.texts import (
    tokenize_on_punctuation,
    sliding_uint64,
    text_chunk_slices,
)

_STEM_BYTES = (4, 5, 6, 7)
_MIN_PRIOR = 1e-4


@dataclass(frozen=True)
class PULearningSettings:
    """Hyperparameters for sampling, feature selection and training.

    Training samples up to ``max_toxic`` positives and ``max_unlabelled`` texts from the full
    corpus, taking the distinct texts with the smallest seeded hashes. The features are the
    ``max_features`` words and stems most significantly overrepresented among the positives. Each
    needs a log-likelihood ratio of at least ``min_evidence`` nats, and texts containing it must be
    at least as likely toxic as not, given the class prior.
    """

    max_toxic: int = 8_000
    max_unlabelled: int = 24_000
    max_features: int = 2_048
    min_evidence: float = 4.0
    sparsity: float = 0.02
    steps: int = 300
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over binary features for hashed words and stems."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score each text's toxicity from 0 to 1. Null and empty texts get the lowest score."""
        return apply_text_udf(self._score, "score double", text)["score"]

    def _score(self, texts: pa.Array) -> Columns:
        active_features = _feature_indices(self.features, texts)
        weight_sums = np.bincount(
            active_features.owners, self.weights[active_features.values], len(texts)
        )
        return {"score": _sigmoid(weight_sums + self.bias)}


def train_toxicity_model(
    documents: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    settings: PULearningSettings = PULearningSettings(),
) -> ToxicityModel:
    """Train from the ``doc_id`` of known positives and ``prior``, the fraction of toxic documents.

    Null texts are dropped, duplicate texts count once, and null ids never match a positive.
    Without any positives, the model scores every text with the prior.
    """
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    sample = _sample_training_data(documents, positive_ids, settings)
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), np.log(prior / (1 - prior))
        )
    features = _select_features(
        sample, class_counts[True], class_counts[False], prior, settings
    )
    vectors = map_batches(
        sample, partial(_vectorise, features), "toxic boolean, present binary"
    )
    table = vectors.toArrow().sort_by(
        [("toxic", "ascending"), ("present", "ascending")]
    )
    active_features = Ragged.from_binary(table["present"], np.int32)
    weights, bias = minimise_risk(
        active_features, *numpy_columns(table, "toxic"), prior, settings
    )
    return ToxicityModel(features, weights, bias)


def minimise_risk(
    active_features: Ragged,
    is_positive: np.ndarray,
    prior: float,
    settings: PULearningSettings,
) -> tuple[np.ndarray, float]:
    """Minimise the nnPU risk under sigmoid loss with Adam, returning the weights and bias.

    When the estimated negative-class risk falls below zero, which indicates overfitting, the step
    performs gradient ascent on it instead. Weights are sparse and non-negative, so adding benign
    text cannot lower a toxic text's score.
    """
    row_indices = active_features.owners
    num_rows = len(is_positive)
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    l1_penalty = settings.sparsity * prior / is_positive.sum()
    parameters, first_moment, second_moment = np.zeros((3, settings.max_features + 1))
    parameters[-1] = np.log(prior / (1 - prior))
    for step in range(settings.steps):
        scores = _sigmoid(
            np.bincount(row_indices, parameters[active_features.values], num_rows)
            + parameters[-1]
        )
        sample_weights = (
            negative_weights - positive_weights
            if negative_weights @ scores > 0
            else -negative_weights
        )
        logit_grads = sample_weights * scores * (1 - scores)
        weight_grads = (
            np.bincount(
                active_features.values, logit_grads[row_indices], settings.max_features
            )
            + l1_penalty
        )
        gradient = np.append(weight_grads, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.01, 1 / (step + 1)) * (gradient**2 - second_moment)
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sample_training_data(
    documents: DataFrame, positive_ids: DataFrame, settings: PULearningSettings
) -> DataFrame:
    """Sample ``(text, toxic)`` rows. Sampling uses hashes, so only selected texts are shuffled."""
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    texts = texts.dropna(subset="text").withColumn("hash", F.xxhash64("text"))
    hashes = materialize_to_scratch(texts.drop("text"))

    def sample_with_label(df: DataFrame, size: int, toxic: bool) -> DataFrame:
        sampled = sample_by_hash(df, "hash", size, settings.seed + toxic)
        return sampled.select("hash", F.lit(toxic).alias("toxic")).distinct()

    positives = sample_with_label(
        hashes.join(positive_ids, "doc_id", "left_semi"), settings.max_toxic, True
    )
    sampled_hashes = F.broadcast(
        positives.union(sample_with_label(hashes, settings.max_unlabelled, False))
    )
    return materialize_to_scratch(
        texts.join(sampled_hashes, "hash").select("text", "toxic").distinct()
    )


def _select_features(
    sample: DataFrame,
    num_positive: int,
    num_unlabelled: int,
    prior: float,
    settings: PULearningSettings,
) -> np.ndarray:
    """Select the top features by log-likelihood ratio of per-class to pooled occurrence rates."""
    counts = map_batches(
        sample, _count_features, "feature long, hits long, others long"
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(c).alias(c) for c in ("hits", "others"))
    )
    positive_hits = F.col("hits")
    unlabelled_hits = F.col("others")
    pooled_rate = (positive_hits + unlabelled_hits) / (num_positive + num_unlabelled)
    llr = positive_hits * F.log(
        positive_hits / num_positive / pooled_rate
    ) + F.coalesce(
        unlabelled_hits * F.log(unlabelled_hits / num_unlabelled / pooled_rate),
        F.lit(0.0),
    )
    candidates = counts.where(
        (positive_hits / num_positive > pooled_rate) & (llr >= settings.min_evidence)
    )
    candidates = candidates.where(
        2 * prior * positive_hits / num_positive >= unlabelled_hits / num_unlabelled
    )
    top_features = candidates.orderBy(llr.desc(), "feature").limit(
        settings.max_features
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
    for toxic in (True, False):
        texts = batch["text"].filter(pc.equal(batch["toxic"], toxic))
        chunks = [
            _extract_features(texts[rows]).distinct().values
            for rows in text_chunk_slices(texts)
        ]
        value_counts = pc.value_counts(pa.chunked_array(chunks, pa.int64()))
        features, counts = (field.to_numpy() for field in value_counts.flatten())
        yield {
            "feature": features,
            "hits": counts * toxic,
            "others": counts * (not toxic),
        }


def _vectorise(features: np.ndarray, batch: pa.RecordBatch) -> Iterator[Columns]:
    for rows in text_chunk_slices(batch["text"]):
        active_features = _feature_indices(features, batch["text"][rows])
        yield {"toxic": batch["toxic"][rows], "present": active_features.to_binary()}


def _extract_features(texts: pa.Array) -> Ragged:
    """Hash every word and its fixed-length byte prefixes, which serve as stems."""
    words = tokenize_on_punctuation(texts)
    prefixes = sliding_uint64(words.data)[words.starts]
    lengths = words.ends - words.starts
    stems = [
        np.where(
            lengths >= size,
            mix(prefixes << np.uint64(64 - 8 * size)),
            words.hashes.values,
        )
        for size in _STEM_BYTES
    ]
    hashes = np.column_stack([words.hashes.values, *stems]).view(np.int64)
    return Ragged(hashes.ravel(), words.hashes.offsets * hashes.shape[1])


def _feature_indices(features: np.ndarray, texts: pa.Array) -> Ragged:
    """Return the distinct indices of the features present in each text."""
    hashes = _extract_features(texts)
    indices = pc.index_in(hashes.values, pa.array(features)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(indices >= 0)
    return Ragged(indices[matches], np.searchsorted(matches, hashes.offsets)).distinct()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
