"""A toxicity classifier: logistic regression over hashed word n-grams, trained with FTRL-proximal.

Each coordinate has its own learning rate, and the L1 term keeps nearly all weights at exactly zero
(McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). The algorithm is sequential, so
a single task trains the model on a size-bounded sample; all documents are then scored in parallel.
Only nonzero weights are stored, so features can keep their full 64-bit hashes, and hash collisions
do not inflate the scores of long, non-toxic texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tractloom.errors import InputError
from tractloom.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64_view,
    sizes_to_offsets,
    is_run_start,
    pieces,
    concat_ranges,
    mix64,
)
from tractloom.llm.bit_filter import BloomFilter
from tractloom.llm.documents import map_texts, readable
from tractloom.llm.words import TokenizedTexts, alphanumeric
from tractloom.operators.skew import broadcast_if_small

# Distances between paired words: 1 is a bigram, and anything larger is a skip-gram.
_PAIR_DISTANCES = (1, 2)
# Word prefixes of these byte lengths approximate stems, so the model generalizes across suffixes.
_STEM_BYTES = (4, 5, 6, 7)
_INTERCEPT = 0
_HASH_RANGES = 64
# A feature gets the maximum value of 1 if it occurs in at most this fraction of the examples.
_RARE_FRACTION = 0.05
# A larger value lets the intercept, rather than common words, learn the base rate of toxic texts.
_INTERCEPT_VALUE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Whole labelled documents are sampled by hash, up to ``max_examples`` documents or until their total
    size reaches ``max_sample_bytes``. A feature is used if it occurs in at least ``min_documents`` of
    them. Training fails if the model has more than ``max_weights`` weights, which bounds the broadcast
    size. The last four fields are the FTRL-proximal hyperparameters.
    """

    max_examples: int = 20_000
    max_sample_bytes: int = 64 << 20
    max_weights: int = 1_000_000
    min_documents: int = 2
    epochs: int = 8
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes in ascending order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents' ``text``, joined to the ``toxic`` labels on ``doc_id``.

    Labels other than 0 and 1, or with a null id, are ignored. An id or text with conflicting labels is
    treated as toxic. Texts are deduplicated, and null is treated as empty. Other columns are ignored.
    With no training examples, the model scores every text 0.5.
    """
    parsed_labels = labels.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "try_cast(toxic AS int) AS toxic"
    )
    deduplicated_labels = (
        parsed_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    texts = documents.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, config.max_examples), "doc_id"
    )
    examples = texts.groupBy(readable("text").alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    with_sizes = examples.selectExpr(
        "*", "xxhash64(text) AS draw", "octet_length(text) AS n_bytes"
    )
    sample = with_sizes.selectExpr(
        "*", "sum(n_bytes) OVER (ORDER BY draw) - n_bytes AS bytes_before"
    ).filter(col("bytes_before") < config.max_sample_bytes)
    weights_df = sample.groupBy().applyInArrow(
        lambda table: _fit(table, config), "feature long, weight double"
    )
    features, weights = (
        column.to_numpy()
        for column in weights_df.limit(config.max_weights + 2).toArrow().columns
    )
    if len(features) > config.max_weights + 1:
        raise InputError(
            f"the model has more than {config.max_weights} weights; raise l1 or max_weights"
        )
    return ToxicityModel(
        features[:-1].view(np.uint64), weights[:-1], float(weights[-1:].sum())
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, into: str = "toxicity"
) -> DataFrame:
    """Add each full text's toxicity probability as column ``into``, replacing it if it exists.

    A text that is null or has no words is scored by the intercept alone. All rows and other columns are preserved.
    """
    arrays = (model.features, model.weights, BloomFilter.of(model.features).words)
    intercept = model.intercept
    model_broadcast = documents.sparkSession.sparkContext.broadcast(arrays)

    def score_batch(texts: pa.Array) -> pa.Array:
        vocabulary, weights, filter_words = model_broadcast.value
        text_indices, feature_indices = _find_known_features(
            texts, vocabulary, BloomFilter(filter_words)
        )
        return pa.array(
            _logistic(
                intercept
                + np.bincount(text_indices, weights[feature_indices], len(texts))
            )
        )

    return documents.withColumn(into, map_texts("text", score_batch, "double"))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash and text index of every feature occurrence, one feature type at a time."""
    words = TokenizedTexts(pc.utf8_lower(texts), alphanumeric)
    text_indices = words.owners()
    yield words.hashes, text_indices
    for distance in _PAIR_DISTANCES:
        same_text = text_indices[distance:] == text_indices[:-distance]
        pair_hashes = (
            words.hashes[:-distance] + np.uint64(distance)
        ) * HASH_MULTIPLIER + words.hashes[distance:]
        yield pair_hashes[same_text], text_indices[distance:][same_text]
    prefixes = sliding_uint64_view(words.content)[words.starts]
    for n_bytes in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > n_bytes)
        yield mix64(
            (prefixes[long_words] << np.uint64(64 - 8 * n_bytes)) + np.uint64(n_bytes)
        ), text_indices[long_words]


def _find_known_features(
    texts: pa.Array, vocabulary: np.ndarray, bloom_filter: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and ``vocabulary`` indices of all matches, as sorted, deduplicated pairs."""
    pairs = []
    for hashes, text_indices in _hash_features(texts):
        candidates = bloom_filter.find(hashes)
        feature_indices = np.minimum(
            np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
        )
        pairs.append(
            (text_indices[candidates] << 32 | feature_indices)[
                vocabulary[feature_indices] == hashes[candidates]
            ]
        )
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[is_run_start(pairs)], 1 << 32)


def _find_frequent_features(texts: pa.Array, min_documents: int) -> np.ndarray:
    """Return the sorted features found in at least ``min_documents`` texts, merging one hash range at a time."""
    bounds = np.arange(1, _HASH_RANGES, dtype=np.uint64) * np.uint64(
        2**64 // _HASH_RANGES
    )
    buckets_by_chunk, frequent = [], []
    for chunk in pieces(texts):
        hashes, text_indices = map(np.concatenate, zip(*_hash_features(texts[chunk])))
        order = np.argsort(hashes + text_indices.view(np.uint64))
        distinct_per_text = np.sort(
            hashes[order[is_run_start(hashes[order], text_indices[order])]]
        )
        capped_hashes = distinct_per_text[
            _occurrence_numbers(distinct_per_text) <= min_documents
        ]
        buckets_by_chunk.append(
            np.split(capped_hashes, np.searchsorted(capped_hashes, bounds))
        )
    for bucket_parts in zip(*buckets_by_chunk):
        hashes = np.sort(np.concatenate(bucket_parts))
        frequent.append(hashes[_occurrence_numbers(hashes) == min_documents])
    return np.concatenate(frequent)


def _occurrence_numbers(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its run of equal values."""
    return concat_ranges(
        1,
        np.diff(np.flatnonzero(is_run_start(sorted_values)), append=len(sorted_values)),
    )


def _fit(sample: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on the sample and return the nonzero weights, with the intercept in the last row."""
    sample = sample.sort_by("draw")
    texts = sample["text"].combine_chunks()
    vocabulary = _find_frequent_features(texts, max(config.min_documents, 1))
    bloom_filter = BloomFilter.of(vocabulary)
    examples = []
    for chunk in pieces(texts):
        text_indices, feature_indices = _find_known_features(
            texts[chunk], vocabulary, bloom_filter
        )
        split_offsets = sizes_to_offsets(
            np.bincount(text_indices, minlength=len(texts[chunk]))
        )[1:-1]
        examples += np.split(feature_indices.astype(np.int32), split_offsets)
    weights, intercept = fit_ftrl(
        examples, sample["toxic"].to_numpy(), len(vocabulary), config
    )
    nonzero = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": np.append(vocabulary[nonzero].view(np.int64), _INTERCEPT),
            "weight": np.append(weights[nonzero], intercept),
        }
    )


def fit_ftrl(
    examples: list[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept to sparse examples, each given as an array of feature indices.

    During training, features are scaled by inverse document frequency (IDF), so common words cannot
    dominate the few informative ones. The returned weights apply to unscaled binary features.
    """
    document_counts = np.bincount(np.concatenate(examples), minlength=n_features)
    idf = np.minimum(
        np.log((document_counts + 1) / (len(examples) + 1)) / math.log(_RARE_FRACTION),
        1,
    )
    values = np.append(idf, _INTERCEPT_VALUE)
    l1 = np.append(np.full(n_features, config.l1), 0.0)
    z = np.zeros(n_features + 1)
    sqrt_n = np.zeros(n_features + 1)

    def compute_weights(active: np.ndarray | slice) -> np.ndarray:
        active_z, threshold = z[active], l1[active]
        denominator = (config.beta + sqrt_n[active]) / config.alpha + config.l2
        return (np.clip(active_z, -threshold, threshold) - active_z) / denominator

    for _ in range(config.epochs):
        for feature_indices, label in zip(examples, labels):
            active = np.append(feature_indices, n_features)
            weights = compute_weights(active)
            active_values = values[active]
            old_sqrt_n = sqrt_n[active]
            gradient = (_logistic(weights @ active_values) - label) * active_values
            sqrt_n[active] = new_sqrt_n = np.sqrt(
                old_sqrt_n * old_sqrt_n + gradient * gradient
            )
            z[active] += gradient - (new_sqrt_n - old_sqrt_n) / config.alpha * weights
    weights = compute_weights(slice(None)) * values
    return weights[:-1], weights[-1]
