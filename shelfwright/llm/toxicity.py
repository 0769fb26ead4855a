"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Features are hashed n-grams of the lowercased text. Each value is the sublinear term frequency times the log ratio
of the n-gram's frequency in toxic versus clean examples (Wang and Manning, "Baselines and Bigrams", 2012). Logistic
regression on these values retains predictive n-grams and downweights spurious ones.

Benign text must not dilute the score of nearby toxic text, so values are not normalized by text length, and n-grams
associated with the clean class are zeroed out.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import run_starts, sigmoid
from shelfwright.llm.tokens import code_points, hash_ngrams, map_texts
from shelfwright.llm.training import Examples, shuffled_example_indexes

_NGRAM_SIZES = range(4, 7)
_HASH_BITS = 20
_PRIOR_COUNT = 32.0
_LEARNING_RATE = 0.05
_MIN_STEPS = 2_000
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one log-count ratio and one weight per hash bucket. The last weight is the intercept."""

    ratios: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        epochs: int = 3,
    ) -> "ToxicityModel":
        """Train on at most ``max_examples`` documents, with ``labels`` of 1 for toxic or 0 for clean.

        See :meth:`Examples.sample` for null and duplicate handling. With no examples, every text scores as clean.
        """
        examples = Examples.sample(docs, labels, max_examples)
        counts = examples.count * examples.average(
            _class_frequencies, np.zeros(2 << _HASH_BITS, np.float32)
        )
        ratios = np.maximum(log_count_ratios(*counts.reshape(2, -1)), 0)
        num_toxic = examples.rows.where("label = 1").count()
        weights = np.zeros(len(ratios) + 1, np.float32)
        weights[-1] = np.log((num_toxic + 0.5) / (examples.count - num_toxic + 1))
        for epoch in range(epochs):
            weights = examples.average(partial(_run_sgd_epoch, ratios, epoch), weights)
        return cls(ratios, weights)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the toxicity probability of the full text, and a ``predicted`` label of 1 or 0.

        Null and empty texts have no features and are scored by the intercept alone. Identical texts get identical
        scores, and a score equal to the threshold counts as toxic.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            self.ratios * self.weights[:-1]
        )
        intercept = float(self.weights[-1])

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = [
                broadcast_weights.value.take(buckets) @ counts
                for buckets, counts in map(features, texts.to_pylist())
            ]
            return pa.array(sigmoid(np.array(margins, np.float64) + intercept))

        scored_df = docs.withColumn(
            "score", map_texts(F.col("text"), predict_proba, "double", _CHUNK_BYTES)
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and 1 + log(count) for each. Text boundaries and control characters act as spaces."""
    characters = np.maximum(code_points(f" {text.lower()} "), ord(" "))
    buckets = np.sort(
        np.concatenate(
            [hashes for _, hashes in hash_ngrams(characters, _NGRAM_SIZES, _HASH_BITS)]
        )
    )
    starts = np.flatnonzero(np.append(run_starts(buckets), True))
    return buckets.take(starts[:-1]), 1 + np.log(
        starts[1:] - starts[:-1], dtype=np.float32
    )


def log_count_ratios(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in toxic versus clean examples.

    The smoothing count is split between the classes in proportion to their sizes. An even split would bias
    every rare or unseen n-gram toward the minority class.
    """
    toxic_fraction = (toxic_counts.sum(dtype=np.float64) + 1) / (
        toxic_counts.sum(dtype=np.float64) + clean_counts.sum(dtype=np.float64) + 2
    )
    return np.log(
        (toxic_counts / toxic_fraction + _PRIOR_COUNT)
        / (clean_counts / (1 - toxic_fraction) + _PRIOR_COUNT)
    ).astype(np.float32)


def _class_frequencies(
    zeros: np.ndarray, texts: pa.Array, labels: np.ndarray
) -> np.ndarray:
    counts = zeros.reshape(2, -1).copy()
    for text, label in zip(texts, labels):
        buckets, term_freqs = features(text.as_py())
        counts[label, buckets] += term_freqs
    return counts.ravel() / len(labels)


def _run_sgd_epoch(
    ratios: np.ndarray,
    epoch: int,
    weights: np.ndarray,
    texts: pa.Array,
    labels: np.ndarray,
) -> np.ndarray:
    weights = weights.copy()
    learning_rate = _LEARNING_RATE / (1 + epoch)
    for index in shuffled_example_indexes(len(labels), _MIN_STEPS, epoch):
        buckets, counts = features(texts[index].as_py())
        values = counts * ratios.take(buckets)
        error = labels[index] - sigmoid(weights[buckets] @ values + weights[-1])
        weights[buckets] += learning_rate * error * values
        weights[-1] += learning_rate * error
    return weights
