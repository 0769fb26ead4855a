"""Quality scores from supervised subword embeddings.

Every word contributes one hashed embedding for itself, one for each of its character n-grams, and one for its bigram
with the previous word. A document is the mean of these embeddings, and a softmax layer classifies it (Joulin et al.,
"Bag of Tricks for Efficient Text Classification", 2017). The embeddings and output layer are trained jointly by
stochastic gradient descent. Case and punctuation are preserved, because all caps and stray symbols signal low quality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    factorize,
    run_ids_from_lengths,
    places,
    softmax,
    sum_by_group,
)
from shelfwright.llm.tokens import (
    TokenizedTexts,
    code_points,
    hash_ngrams,
    hash_strings,
    map_texts,
    split_words,
)
from shelfwright.llm.training import Examples, shuffled_example_indexes

_NGRAM_SIZES = range(2, 5)
_HASH_BITS = 18
_EMBEDDING_DIM = 8
_NUM_CLASSES = 2
_LAYER_LEARNING_RATE = 0.02
# Each embedding is averaged with hundreds of others, so its gradient is small and needs a high learning rate.
_EMBEDDING_LEARNING_RATE = 100.0
_MIN_STEPS = 4_000
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier that stores its hash bucket embeddings, output weights and bias in one flat array."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        epochs: int = 3,
    ) -> "QualityModel":
        """Train on at most ``max_examples`` documents, labelled 1 (high quality) or 0 (low quality) in ``labels``.

        See :meth:`Examples.sample` for null and duplicate handling. Without examples every text scores 0.5.
        """
        examples = Examples.sample(docs, labels, max_examples)
        parameters = np.zeros(
            (_EMBEDDING_DIM << _HASH_BITS) + (_EMBEDDING_DIM + 1) * _NUM_CLASSES,
            np.float32,
        )
        _, output_weights, _ = _views(parameters)
        output_weights[:] = np.random.default_rng(0).normal(
            scale=_EMBEDDING_DIM**-0.5, size=output_weights.shape
        )
        for epoch in range(epochs):
            parameters = examples.average(
                partial(_run_sgd_epoch, epoch, epochs), parameters
            )
        return cls(parameters)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that the full text is high quality, and ``predicted``, a 1 or 0 label.

        A null text or one without words maps to the zero vector and is scored by the bias alone. Identical texts
        get identical scores, and a score equal to the threshold is predicted as 1.
        """
        embeddings, output_weights, bias = _views(self.parameters)
        # The output layer is linear, so it can be applied once per bucket instead of once per document.
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            ((embeddings @ output_weights).T.copy(), bias.copy())
        )

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            bucket_logits, class_bias = model_broadcast.value
            return pa.array(
                softmax(_mean_pool_subwords(bucket_logits, texts) + class_bias)[:, 1]
            )

        scored = docs.withColumn(
            "score",
            map_texts(F.col("text"), predict_probabilities, "double", _CHUNK_BYTES),
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indexes and hash buckets: one entry per word, then one per n-gram of ``<word>``."""
    characters = code_points(
        f"<{'><'.join(words.to_numpy(zero_copy_only=False))}>" if len(words) else ""
    )
    char_to_word = run_ids_from_lengths(pc.utf8_length(words).to_numpy() + 2)
    word_indexes = [np.arange(len(words))]
    buckets = [(hash_strings(words) >> np.uint64(64 - _HASH_BITS)).astype(np.uint32)]
    for size, ngram_buckets in hash_ngrams(characters, _NGRAM_SIZES, _HASH_BITS):
        start_word = char_to_word[: len(ngram_buckets)]
        within_word = start_word == char_to_word[size - 1 :]
        word_indexes.append(start_word[within_word])
        buckets.append(ngram_buckets[within_word])
    return np.concatenate(word_indexes), np.concatenate(buckets)


def hash_word_bigrams(words: TokenizedTexts, word_buckets: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the bigram that each token forms with the previous token.

    The hash is the difference of their buckets, so all doubled words map to bucket 0 and are learned as one feature.
    """
    token_buckets = word_buckets[words.indexes]
    return (
        token_buckets - np.roll(token_buckets, 1) * (places(words.lengths) > 0)
    ) % np.uint32(1 << _HASH_BITS)


def _views(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    embeddings, output_weights, bias = np.split(
        parameters, [_EMBEDDING_DIM << _HASH_BITS, len(parameters) - _NUM_CLASSES]
    )
    return (
        embeddings.reshape(-1, _EMBEDDING_DIM),
        output_weights.reshape(_EMBEDDING_DIM, _NUM_CLASSES),
        bias,
    )


def _mean_pool_subwords(tables: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Average each table of bucket values over each text's subwords. Each distinct word is hashed once."""
    words = split_words(texts)
    word_indexes, buckets = hash_subwords(words.distinct)
    token_to_text = run_ids_from_lengths(words.lengths)
    bigram_buckets = hash_word_bigrams(words, buckets)
    feature_counts = np.maximum(
        sum_by_group(
            token_to_text, np.bincount(word_indexes)[words.indexes] + 1, len(texts)
        ),
        1,
    )
    token_sums = (
        sum_by_group(word_indexes, table[buckets])[words.indexes]
        + table[bigram_buckets]
        for table in tables
    )
    return np.column_stack(
        [
            sum_by_group(token_to_text, values, len(texts)) / feature_counts
            for values in token_sums
        ]
    )


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    for i in range(len(texts)):
        words = split_words(texts[i : i + 1])
        word_indexes, buckets = hash_subwords(words.distinct)
        buckets = np.append(buckets, hash_word_bigrams(words, buckets))
        unique_indexes, codes = factorize(buckets)
        counts = sum_by_group(
            codes,
            np.append(
                np.bincount(words.indexes)[word_indexes], np.ones_like(words.indexes)
            ),
        )
        yield buckets[unique_indexes], (counts / max(counts.sum(), 1)).astype(
            np.float32
        )


def _run_sgd_epoch(
    epoch: int, epochs: int, parameters: np.ndarray, texts: pa.Array, labels: np.ndarray
) -> np.ndarray:
    """Run one epoch of per-example SGD, with a learning rate that decays linearly to zero over all epochs."""
    parameters = parameters.copy()
    embeddings, output_weights, bias = _views(parameters)
    bags = list(_iter_feature_bags(texts))
    example_indexes = shuffled_example_indexes(len(labels), _MIN_STEPS, epoch)
    for step, example_index in enumerate(example_indexes):
        buckets, frequencies = bags[example_index]
        bag_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ bag_embeddings
        error = -softmax(doc_embedding @ output_weights + bias)
        error[labels[example_index]] += 1
        error *= 1 - (epoch + step / len(example_indexes)) / epochs
        embeddings[buckets] = bag_embeddings + np.outer(
            frequencies, _EMBEDDING_LEARNING_RATE * (output_weights @ error)
        )
        output_weights += _LAYER_LEARNING_RATE * np.outer(doc_embedding, error)
        bias += _LAYER_LEARNING_RATE * error
    return parameters
