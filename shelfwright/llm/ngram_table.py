"""One shard of a Katz backoff model: its n-gram counts, their Good-Turing discounts and its backoff weights.

An n-gram is given as columns of word ids: the predicted word, the word before it, the word before that, and so on.
Contexts are keyed by (parent context index, earliest word), where the parent is one word shorter, and n-grams by
(context index, predicted word), so all keys are collision-free integers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwright.llm.arrays import (
    chain_hash,
    find,
    narrowed,
    take_or_default,
    approximate_argsort,
    assign_run_ids,
    sorted_runs,
    sum_by_group,
)
from shelfwright.llm.exchange import pack_arrays, unpack_arrays

_WORD_BITS = 38
_WORD_MASK = (1 << _WORD_BITS) - 1
# A lookup allocates about a dozen temporary arrays as long as its input, so process n-grams in chunks to limit memory.
_NGRAMS_PER_CHUNK = 1 << 17


def good_turing_discounts(count_frequencies: Sequence[int]) -> np.ndarray:
    """Return the Katz discount to subtract from each count from 0 to k + 1, given how many n-grams have that count.

    Counts above k are not discounted, nor are counts whose discount ratio is outside (0, 1], as with sparse data.
    """
    frequencies = np.asarray(count_frequencies, np.float64)
    counts = np.arange(len(frequencies))
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = counts[-1] * frequencies[-1] / frequencies[1]
        ratios = (
            counts[1:] * frequencies[1:] / (counts[:-1] * frequencies[:-1]) - correction
        ) / (1 - correction)
    return np.append(
        counts[:-1] * (1 - np.where((ratios > 0) & (ratios <= 1), ratios, 1)), 0
    )


@dataclass(frozen=True)
class Smoothing:
    """Corpus-wide smoothing statistics: :func:`good_turing_discounts` for each order from 1, and unigram totals."""

    discounts: list[np.ndarray]
    tokens: int
    distinct_words: int
    freed_from_words: float

    def freed(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the amount discounted from each count and reserved for unseen n-grams."""
        return self.discounts[order - 1].take(counts, mode="clip")

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, spreading the discounted mass evenly over known words and the unknown word."""
        total, backoff_mass = _reserve_backoff_mass(self.tokens, self.freed_from_words)
        return (
            counts - self.freed(1, counts) + backoff_mass / (self.distinct_words + 1)
        ) / total


class NGramLevel(NamedTuple):
    """The n-grams of one order. ``counts`` holds corpus-wide counts and ``own`` holds shard-local counts."""

    contexts: np.ndarray
    grams: np.ndarray
    own: np.ndarray
    counts: np.ndarray


class ContextSums(NamedTuple):
    """Per-context sums over the observed next words: counts, discounts, and lower-order discounted counts."""

    total: np.ndarray
    freed: np.ndarray
    lower: np.ndarray


class ContextWeights(NamedTuple):
    """Per context, the ``divisor`` of its discounted counts and its ``backoff`` weight."""

    divisor: np.ndarray
    backoff: np.ndarray


@dataclass(frozen=True)
class NGramTable:
    """The predicted ``words`` with their corpus-wide ``word_counts``, and one :class:`NGramLevel` per order from 2.

    A table built by :meth:`count` also has ``places``: the last-level index of each record with a positive count.
    """

    words: np.ndarray
    word_counts: np.ndarray
    levels: list[NGramLevel]
    places: np.ndarray | None = None

    @classmethod
    def count(
        cls, records: Sequence[np.ndarray], shared_bigrams: np.ndarray
    ) -> "NGramTable":
        """Aggregate records of (count, predicted word's corpus-wide count, highest-order n-gram) into a table.

        ``shared_bigrams`` has the same columns for the bigrams that are split across shards. Every shard receives
        all of them, with their corpus-wide counts. A record with a count of 0 only registers its contexts.
        """
        counts, word_counts, words, previous_words = (
            narrowed(np.append(*pair)) for pair in zip(records, shared_bigrams)
        )
        unique_indexes, ranks = _factorize_keys(words)
        vocabulary = words[unique_indexes].astype(np.int64), word_counts[unique_indexes]
        num_records = len(records[0])
        levels = []
        context_ids = np.zeros(len(words), np.int8)
        for context_words in (previous_words, *records[4:]):
            rows = slice(len(context_words))
            contexts, context_ids = _factorize_pairs(
                context_ids[rows], context_words, context_words
            )
            level, positions = _build_level(
                contexts,
                *_factorize_pairs(context_ids, words[rows], ranks[rows]),
                counts,
                num_records
            )
            levels.append(level)
        return cls(*vocabulary, levels, positions)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "NGramTable":
        """Deserialize a table written by :meth:`to_bytes`."""
        words, word_counts, *rest = unpack_arrays(payload)
        levels = []
        while rest:
            (
                parent_ids,
                context_words,
                context_ids,
                word_ids,
                local_counts,
                remote_counts,
                *rest,
            ) = rest
            counts = narrowed(np.add(local_counts, remote_counts, dtype=np.int64))
            levels.append(
                NGramLevel(
                    _encode_keys(parent_ids, context_words),
                    _encode_keys(context_ids, word_ids),
                    local_counts,
                    counts,
                )
            )
        return cls(words, word_counts, levels)

    def to_bytes(self) -> bytes:
        """Serialize the table, storing the two components of each key separately for better compression."""
        arrays = [self.words, self.word_counts]
        for level in self.levels:
            for keys in (level.contexts, level.grams):
                arrays += map(narrowed, _decode_keys(keys))
            arrays += [level.own, level.counts - level.own]
        return pack_arrays(*arrays)

    def context_names(
        self, last_words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, a mask of the contexts ending in one of ``last_words`` and their shard-independent hashes."""
        mask, hashes = None, np.zeros(1, np.uint64)
        for level in self.levels:
            parent_ids, context_words = _decode_keys(level.contexts)
            mask = (
                np.isin(context_words, last_words) if mask is None else mask[parent_ids]
            )
            matched_hashes = chain_hash(hashes[parent_ids[mask]], context_words[mask])
            yield mask, matched_hashes
            hashes = np.zeros(len(mask), np.uint64)
            hashes[mask] = matched_hashes

    def within(self, context_masks: Sequence[np.ndarray]) -> "NGramTable":
        """Filter the table to the n-grams whose contexts are selected by the masks from :meth:`context_names`."""
        levels = []
        for level, mask in zip(self.levels, context_masks):
            rows = np.flatnonzero(mask[level.grams >> _WORD_BITS])
            levels.append(
                NGramLevel(
                    level.contexts,
                    level.grams[rows],
                    level.own[rows],
                    level.counts[rows],
                )
            )
        return NGramTable(self.words, self.word_counts, levels)

    def context_sums(self, smoothing: Smoothing) -> Iterator[ContextSums]:
        """Yield this shard's partial sums per level. For bigrams, ``lower`` sums unigram probabilities, not counts."""
        lower_keys = self.words
        lower_values = smoothing.word_probabilities(self.word_counts)
        for order, level in enumerate(self.levels, 2):
            sums = ContextSums(
                *(
                    np.zeros(len(level.contexts), dtype)
                    for dtype in (np.int64, np.float64, np.float64)
                )
            )
            for rows in _chunk_slices(len(level.grams)):
                (context_ids, word_ids), local_counts, counts = (
                    _decode_keys(level.grams[rows]),
                    level.own[rows],
                    level.counts[rows],
                )
                lower = lower_values[
                    find(
                        lower_keys,
                        _encode_keys(
                            level.contexts[context_ids] >> _WORD_BITS, word_ids
                        ),
                    )
                ]
                discounts = smoothing.freed(order, counts)
                local_fraction = local_counts / counts
                for column, values in zip(
                    sums,
                    (local_counts, discounts * local_fraction, lower * local_fraction),
                ):
                    column[context_ids[0] : context_ids[-1] + 1] += sum_by_group(
                        context_ids - context_ids[0], values
                    )
            yield sums
            lower_keys = level.grams
            lower_values = level.counts - smoothing.freed(order, level.counts)

    def normalise(self, sums: Sequence[ContextSums]) -> Iterator[ContextWeights]:
        """Given corpus-wide sums, yield per level the weights that make each context's probabilities sum to 1."""
        divisor = np.ones(1)
        for level, level_sums in zip(self.levels, sums):
            unseen_lower_mass = (
                1 - level_sums.lower / divisor[level.contexts >> _WORD_BITS]
            )
            divisor, backoff_mass = _reserve_backoff_mass(
                level_sums.total, level_sums.freed
            )
            yield ContextWeights(divisor, backoff_mass / divisor / unseen_lower_mass)

    def evaluate(
        self,
        weights: Sequence[ContextWeights],
        smoothing: Smoothing,
        records: Sequence[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability and backoff product for records of (predicted word's count, highest-order n-gram).

        The probability is the n-gram's discounted frequency if it was seen, or else its context's backoff weight
        times the probability of the next shorter n-gram. A context missing from this shard has a weight of 1.
        The backoff product multiplies the weights of all the n-gram's contexts, whether they were used or not.
        """
        # Sort by context for locality, so each chunk of records reads only a small part of the table.
        sort_order = narrowed(
            approximate_argsort(
                _compact_keys(*records[2:4]) if len(records) > 3 else records[2]
            )
        )
        probabilities = np.empty(len(sort_order))
        backoff_products = np.empty(len(sort_order))
        for chunk in _chunk_slices(len(sort_order)):
            rows = sort_order[chunk].astype(np.intp)
            word_counts, words, *history = (column[rows] for column in records)
            contexts = list(self._contexts(history))
            probabilities[rows] = self._back_off(
                weights, smoothing, [word_counts, words, *contexts]
            )
            backoff_products[rows] = prod(
                take_or_default(level_weights.backoff, ids, 1)
                for level_weights, ids in zip(weights, contexts)
            )
        return probabilities, backoff_products

    def fractions(
        self, weights: Sequence[ContextWeights], positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram count and context divisor at each of the given positions in the last level."""
        level = self.levels[-1]
        return (
            level.counts[positions],
            narrowed(weights[-1].divisor)[level.grams >> _WORD_BITS][positions],
        )

    def _contexts(self, history: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield, per level, the context index of each word history, or -1 if it is not found."""
        context_ids = np.zeros(len(history[0]), np.int8)
        for level, context_words in zip(self.levels, history):
            context_ids = find(level.contexts, _encode_keys(context_ids, context_words))
            yield context_ids

    def _back_off(
        self,
        weights: Sequence[ContextWeights],
        smoothing: Smoothing,
        lookups: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Return each word's probability given its context, backing off one order only for unseen n-grams."""
        word_counts, words, *contexts = lookups
        if not contexts:
            return smoothing.word_probabilities(word_counts)
        order = len(contexts) + 1
        context_ids = contexts[-1]
        level = self.levels[order - 2]
        level_weights = weights[order - 2]
        counts = take_or_default(
            level.counts, find(level.grams, _encode_keys(context_ids, words)), 0
        )
        probabilities = (counts - smoothing.freed(order, counts)) / take_or_default(
            level_weights.divisor, context_ids, 1
        )
        unseen = np.flatnonzero(counts == 0)
        lower_probabilities = self._back_off(
            weights, smoothing, [column[unseen] for column in lookups[:-1]]
        )
        probabilities[unseen] = (
            take_or_default(level_weights.backoff, context_ids[unseen], 1)
            * lower_probabilities
        )
        return probabilities


def pack_weights(weights: Sequence[ContextWeights]) -> bytes:
    """Serialize the weights of all levels. Backoff weights repeat often, so they are dictionary-encoded."""
    arrays = []
    for level_weights in weights:
        backoff = pa.array(level_weights.backoff).dictionary_encode()
        arrays += [
            narrowed(level_weights.divisor),
            backoff.dictionary.to_numpy(),
            narrowed(backoff.indices.to_numpy()),
        ]
    return pack_arrays(*arrays)


def unpack_weights(payload: bytes) -> list[ContextWeights]:
    """Deserialize weights written by :func:`pack_weights`."""
    arrays = iter(unpack_arrays(payload))
    return [
        ContextWeights(divisor, values.take(indexes))
        for divisor, values, indexes in zip(arrays, arrays, arrays)
    ]


def _reserve_backoff_mass(
    total: np.ndarray | int, backoff_mass: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount of 1 where nothing was discounted, so that no word has zero probability."""
    return total + (backoff_mass == 0), backoff_mass + (backoff_mass == 0)


def _build_level(
    contexts: np.ndarray,
    ngram_keys: np.ndarray,
    ngram_ids: np.ndarray,
    counts: np.ndarray,
    num_records: int,
) -> tuple[NGramLevel, np.ndarray]:
    """Build a level by summing ``counts`` by ``ngram_ids``. Rows after the first ``num_records`` hold corpus-wide counts.

    Also returns the position in the level of each shard-local record with a positive count.
    """
    global_counts = sum_by_group(
        ngram_ids[:num_records], counts[:num_records], len(ngram_keys)
    )
    local_counts = narrowed(global_counts)
    global_counts[ngram_ids[num_records:]] = counts[num_records : len(ngram_ids)]
    seen = global_counts > 0
    positions = (
        np.cumsum(seen, dtype=ngram_ids.dtype)[
            ngram_ids[:num_records][counts[:num_records] > 0]
        ]
        - 1
    )
    return (
        NGramLevel(
            contexts,
            ngram_keys[seen],
            local_counts[seen],
            narrowed(global_counts)[seen],
        ),
        positions,
    )


def _factorize_pairs(
    parents: np.ndarray, words: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct encoded keys and each pair's index into them. ``ranks`` must sort like ``words``."""
    unique_indexes, codes = _factorize_keys(_compact_keys(parents, ranks))
    return _encode_keys(parents[unique_indexes], words[unique_indexes]), codes


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_order, is_run_start = sorted_runs(keys)
    return sort_order.compress(is_run_start), assign_run_ids(sort_order, is_run_start)


def _compact_keys(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return keys ordered like those of :func:`_encode_keys` but without the unused bits, so they sort faster."""
    return _encode_keys(parents, words, int(words.max(initial=0)).bit_length())


def _chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _NGRAMS_PER_CHUNK)
        for start in range(0, length, _NGRAMS_PER_CHUNK)
    )


def _encode_keys(
    parents: np.ndarray, words: np.ndarray, word_bits: int = _WORD_BITS
) -> np.ndarray:
    keys = np.left_shift(parents, word_bits, dtype=np.int64)
    keys |= words
    return keys


def _decode_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> _WORD_BITS, keys & _WORD_MASK
