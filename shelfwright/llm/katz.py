"""Score text with a Katz backoff language model (Katz, 1987) that is trained, stored and evaluated in shards.

N-grams are partitioned by the word before the predicted one. Everything a token's backoff recursion needs (its
n-grams of every order, and their contexts) is then co-located, so each token costs one lookup. To limit skew, a hot
(frequent) word's n-grams are salted by the predicted word, and a hot pair's by the word before it. Shards that share a
context exchange their partial sums for it, so backoff weights are normalised exactly. No n-gram is pruned.

After a hot word, a token's shard may lack contexts that other shards hold, so the token needs two lookups. Its own
shard returns the probability with all context weights divided out. A second shard, selected by the context alone,
holds all those weights and multiplies them back in.

Texts used for both training and scoring need no lookups. All their n-grams were observed, so a shard responds to each
record it counted with the n-gram's corpus-wide count and the denominator of its context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    chain_hash,
    find,
    factorize,
    narrowed,
    take_or_default,
    run_starts,
    sorted_runs,
    hash_to_bucket,
    sum_by_group,
)
from shelfwright.llm.documents import text_or_empty, word_count
from shelfwright.llm.exchange import (
    PARTITION_SCHEMA,
    Exchange,
    ShuffleInput,
    PartitionState,
    map_partitions,
    pack_arrays,
    unpack_arrays,
)
from shelfwright.llm.ngram_table import (
    NGramTable,
    Smoothing,
    good_turing_discounts,
    pack_weights,
    unpack_weights,
)
from shelfwright.llm.token_blocks import BLOCK_BYTES, TokenBlocks
from shelfwright.llm.vocabulary import NO_WORD, EncodedBlock, Vocabulary
from shelfwright.llm.workspace import BucketedTable, Stored, by_bucket

# A word or pair is salted once it would fill more than this fraction of an average shard.
_MAX_SHARD_FRACTION = 0.25
# Shards are queried in at least this many rounds, so shuffle files hold only a fraction of the lookups at any time.
_NUM_ROUNDS = 3


@dataclass(frozen=True)
class _NGramPartitioner:
    """Assigns n-grams to shards, salting hot words and pairs.

    ``hot_pairs`` has the columns of :meth:`NGramTable.count`, sorted by pair hash. A corpus has at most four words
    and four pairs per shard that exceed ``limit``, which bounds the data sent to tasks.
    """

    shards: int
    limit: int
    hot_words: np.ndarray
    hot_pairs: np.ndarray

    def lookups(
        self, block: EncodedBlock, order: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the lookup keys and the indices of tokens that follow a hot word.

        The keys are each token's n-gram, followed by a context-only key for each token after a hot word.
        """
        word, *history = block.ngrams(order)
        after_hot = self.where_hot(block, history[0])
        no_word = np.full(len(after_hot), len(block.ids) - 1, word.dtype)
        return [
            np.append(word, no_word),
            *(np.append(column, column[after_hot]) for column in history),
        ], after_hot

    def homes(self, block: EncodedBlock, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        word_hashes = hash_to_bucket(block.ids, 1 << 29).astype(np.int32)
        num_salts = narrowed(self.lanes(block.counts))
        shard_ids = (word_hashes % self.shards).take(ngrams[1])
        after_hot = self.where_hot(block, ngrams[1])
        word, previous, *earlier = (column[after_hot] for column in ngrams)
        salt_words = (
            np.where(word == len(block.ids) - 1, earlier[0], word) if earlier else word
        )
        salted_hashes = word_hashes.take(previous) + word_hashes.take(
            salt_words
        ) % num_salts.take(previous)
        if earlier:
            rows = self.where_hot(block, word)
            counts, _, *pairs = self.hot_pairs
            pair_indices = find(
                chain_hash(*pairs),
                chain_hash(block.ids.take(word[rows]), block.ids.take(previous[rows])),
            )
            salted_hashes[rows] += word_hashes.take(earlier[0][rows]) % take_or_default(
                self.lanes(counts), pair_indices, 1
            )
        shard_ids[after_hot] = salted_hashes % self.shards
        return shard_ids

    def lanes(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(1, -(-counts // np.int64(self.limit)))

    def is_hot(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of hot word ids. Frequent words have small ids, so the lookup table stays small."""
        return np.append(np.bincount(self.hot_words) > 0, False).take(ids, mode="clip")

    def where_hot(self, block: EncodedBlock, words: np.ndarray) -> np.ndarray:
        return np.flatnonzero((block.counts > self.limit).take(words))

    def among_hot_words(
        self, block: EncodedBlock, ngrams: Sequence[np.ndarray]
    ) -> np.ndarray:
        after_hot = self.where_hot(block, ngrams[1])
        return after_hot[self.where_hot(block, ngrams[0][after_hot])]


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. Its shards are assigned round-robin to the bucketed ``shard_tables`` and never shuffled.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A null or empty text
    has only that token. Duplicate rows are counted and scored once per occurrence.
    """

    order: int
    vocabulary: Vocabulary
    smoothing: Smoothing
    placement: _NGramPartitioner
    shard_tables: Sequence[Stored]

    @property
    def tables(self) -> DataFrame:
        """One row per shard, with its counts as ``payload`` and its ``weights``."""
        return _union_rounds(self.shard_tables)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        discounted: int = 5,
        block_bytes: int = BLOCK_BYTES,
    ) -> Self:
        """Fit a model on all n-grams of up to ``order`` words, discounting counts up to ``discounted``."""
        blocks = TokenBlocks.of(_texts(docs, F.lit(True)), block_bytes)
        model, encoded = cls._fit(blocks, order, discounted, replying=False)
        encoded.discard()
        return model

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        training: Column,
        order: int = 3,
        discounted: int = 5,
        block_bytes: int = BLOCK_BYTES,
    ) -> tuple[Self, DataFrame]:
        """:meth:`fit` on the rows where ``training`` is true and :meth:`score` all rows, reading each text once."""
        blocks = TokenBlocks.of(_texts(docs, training), block_bytes)
        model, encoded = cls._fit(blocks, order, discounted, replying=True)
        replies = Exchange(blocks.count).send(
            lambda row: unpack_arrays(row.replies),
            model.tables.select("part", "replies"),
        )
        return model, model._score(encoded, blocks.count, replies)

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score each row of ``docs``, which need not be the training data.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
        probability of the whole text) and ``base_score`` (the same under an add-one unigram baseline).
        A model fitted on no rows contains only the unknown word, and assigns every text a probability of 1.
        """
        texts = _texts(docs, F.lit(False))
        if not self.vocabulary.shards:
            default_scores = {
                "n_known": F.lit(0).cast("long"),
                "base_score": F.lit(0.0),
                "score": F.lit(0.0),
            }
            return texts.select(
                "doc_id", (word_count() + 1).alias("n_tokens")
            ).withColumns(default_scores)
        blocks = TokenBlocks.of(texts, block_bytes)
        encoded = self.vocabulary.encode(blocks)
        blocks.table.discard()
        return self._score(encoded, blocks.count)

    @classmethod
    def _fit(
        cls, blocks: TokenBlocks, order: int, discounted: int, replying: bool
    ) -> tuple[Self, Stored]:
        """Return the model and the vocabulary-encoded blocks. If ``replying``, the shards also store ``replies``."""
        if order < 2:
            raise ValueError("a backoff model needs an order of at least 2")
        exchange = Exchange(blocks.count)
        vocabulary = Vocabulary.count(blocks)
        encoded = vocabulary.encode(blocks)
        blocks.table.discard()

        words = Stored(vocabulary.words())
        histogram_df = words.rows.groupBy(F.least("count", F.lit(discounted + 2))).agg(
            F.count("*"), F.sum("count")
        )
        histogram = {
            count: (num_words, total)
            for count, num_words, total in histogram_df.collect()
        }
        vocab_size, num_tokens = (
            sum(pair[i] for pair in histogram.values()) for i in (0, 1)
        )
        hot_threshold = max(
            discounted + 1, int(_MAX_SHARD_FRACTION * num_tokens / max(1, blocks.count))
        )
        hot_words = np.array(
            [
                row.id
                for row in words.rows.where(F.col("count") > hot_threshold).collect()
            ],
            np.int64,
        )
        words.discard()
        word_partitioner = _NGramPartitioner(
            blocks.count, hot_threshold, hot_words, hot_pairs=np.zeros((4, 0), np.int64)
        )
        placement = _with_hot_pairs(word_partitioner, encoded.rows)

        # Each hop copies the records to shuffle files. Using one round per hop limits disk usage to one full copy.
        aggregate_counts = partial(
            _aggregate_shard_counts, placement, discounted, replying
        )
        count_tables = []
        schema = f"{PARTITION_SCHEMA}, receipts binary, frequencies array<long>"
        for turn in range(exchange.hops):
            records = exchange.send(
                partial(_emit_block_counts, placement, order, turn, exchange.hops),
                encoded.rows,
            )
            # Every source partition receives shuffle input in every round, but a shard must be counted only in its own.
            round_records = by_bucket(
                records.where(F.col("part") % exchange.hops == turn), placement.shards
            )
            count_tables.append(
                BucketedTable(
                    map_partitions(aggregate_counts, schema, mail=round_records),
                    placement.shards,
                )
            )
        shard_counts = _union_rounds(count_tables)
        frequency_totals = (
            shard_counts.select(F.posexplode("frequencies"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        frequencies = np.zeros((order, discounted + 2), np.int64)
        frequencies[0] = [
            histogram.get(count, (0, 0))[0] for count in range(discounted + 2)
        ]
        frequencies[1:].flat[[position for position, _ in frequency_totals]] = [
            total for _, total in frequency_totals
        ]
        discounts = [
            good_turing_discounts(level_frequencies)
            for level_frequencies in frequencies
        ]
        smoothing = Smoothing(
            discounts, num_tokens, vocab_size, float(discounts[0] @ frequencies[0])
        )

        shards = shard_counts.select("part", "payload")
        context_sums = Stored(
            exchange.totals(
                exchange.send(
                    partial(_emit_shared_context_sums, placement, smoothing), shards
                )
            )
        )
        compute_weights = partial(_compute_shard_weights, placement, smoothing)
        shard_tables = []
        schema = f"{PARTITION_SCHEMA}, weights binary, replies binary"
        for turn, count_table in enumerate(count_tables):
            shards = count_table.rows.drop("frequencies")
            round_sums = context_sums.rows.where(
                F.col("part") % len(count_tables) == turn
            )
            shard_tables.append(
                BucketedTable(
                    map_partitions(compute_weights, schema, shards, round_sums),
                    placement.shards,
                )
            )
            count_table.discard()
        context_sums.discard()
        return cls(order, vocabulary, smoothing, placement, shard_tables), encoded

    def _score(
        self, encoded: Stored, num_blocks: int, replies: DataFrame | None = None
    ) -> DataFrame:
        exchange = Exchange(max(num_blocks, self.placement.shards))
        # A union would lose the tables' bucketing, so all shards in a round must come from the same table.
        turns = len(self.shard_tables) * ceil(_NUM_ROUNDS / len(self.shard_tables))
        prepare = partial(
            _prepare_lookups, self.placement, self.smoothing, self.order, turns
        )
        schema = f"{PARTITION_SCHEMA}, doc_id array<long>, ledger binary"
        prepared = encoded.replaced_by(
            map_partitions(prepare, schema, encoded.rows, replies)
        )
        response_tables = []
        for turn in range(min(turns, max(1, self.placement.shards))):
            emit_requests = partial(
                _emit_lookup_requests, self.placement, self.order, turn
            )
            requests = exchange.send(
                emit_requests, prepared.rows.select("part", "payload")
            )
            table = self.shard_tables[turn % len(self.shard_tables)]
            round_shards = table.rows.drop("replies").where(
                F.col("part") % turns == turn
            )
            response_tables.append(
                Stored(
                    exchange.send(
                        partial(_emit_lookup_responses, self.placement, self.smoothing),
                        round_shards,
                        requests,
                    )
                )
            )
        responses = _union_rounds(response_tables)
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = prepared.replaced_by(
            map_partitions(
                _finalize_scores, schema, prepared.rows.drop("payload"), responses
            )
        )
        for response_table in response_tables:
            response_table.discard()
        return scores.rows


def _texts(docs: DataFrame, training: Column) -> DataFrame:
    is_training = training.eqNullSafe(True).alias("trains")
    return docs.select(
        F.col("doc_id").cast("long"), is_training, text_or_empty().alias("text")
    )


def _union_rounds(turns: Sequence[Stored]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table.rows for table in turns])


def _decode_training_texts(row: PartitionState) -> EncodedBlock:
    return EncodedBlock(*unpack_arrays(row.payload)).only(np.array(row.trains))


def _ngram_keys(block: EncodedBlock, ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Bit-pack each n-gram's previous, predicted and earlier words into one key, factorising to avoid overflow."""
    bits = len(block.ids).bit_length()
    keys = ngrams[1].astype(np.int64)
    for column in (ngrams[0], *ngrams[2:]):
        if int(keys.max(initial=0)).bit_length() + bits > 63:
            _, keys = factorize(keys)
        keys <<= bits
        keys |= column
    return keys


def _count_ngrams(
    block: EncodedBlock, ngrams: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the occurrence counts and the distinct n-grams, sorted by previous word."""
    keys, bits = _ngram_keys(block, ngrams), len(block.ids).bit_length()
    if bits * len(ngrams) > 63:
        unique_indices, codes = factorize(keys)
        return np.bincount(codes), [column[unique_indices] for column in ngrams]
    keys.sort()
    starts = np.flatnonzero(run_starts(keys))
    counts, keys = np.diff(starts, append=len(keys)), keys[starts]
    shifts = reversed(range(0, bits * len(ngrams), bits))
    previous, word, *earlier = (
        (keys >> shift).astype(np.int32) & ((1 << bits) - 1) for shift in shifts
    )
    return counts, [word, previous, *earlier]


def _records(block: EncodedBlock, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Build the n-gram columns sent to shards: the predicted word's corpus-wide count, then the word ids."""
    return [
        block.counts.take(ngrams[0]),
        *(block.ids.take(column) for column in ngrams),
    ]


def _with_hot_pairs(
    placement: _NGramPartitioner, encoded: DataFrame
) -> _NGramPartitioner:
    """Return the partitioner with ``hot_pairs`` set. Only pairs of hot words can be hot, so only those are counted."""

    def count_candidate_pairs(row: PartitionState) -> Iterator[tuple]:
        block = _decode_training_texts(row)
        ngrams = block.ngrams(2)
        rows = placement.among_hot_words(block, ngrams)
        counts, distinct_pairs = _count_ngrams(
            block, [column[rows] for column in ngrams]
        )
        return zip(
            *(column.tolist() for column in (counts, *_records(block, distinct_pairs)))
        )

    group_columns = ["word_count", "word", "previous"]
    partial_counts = map_partitions(
        count_candidate_pairs,
        "count long, word_count long, word long, previous long",
        encoded,
    )
    totals = (
        partial_counts.groupBy(group_columns)
        .agg(F.sum("count").alias("count"))
        .select("count", *group_columns)
    )
    hot_pairs = (
        np.array(totals.where(F.col("count") > placement.limit).collect(), np.int64)
        .reshape(-1, 4)
        .T
    )
    return replace(
        placement, hot_pairs=hot_pairs[:, np.argsort(chain_hash(*hot_pairs[2:]))]
    )


def _emit_block_counts(
    placement: _NGramPartitioner, order: int, turn: int, turns: int, row: PartitionState
) -> tuple[np.ndarray, ...]:
    block = _decode_training_texts(row)
    counts, distinct_ngrams = _count_ngrams(block, placement.lookups(block, order)[0])
    counts[(block.ids == NO_WORD).take(distinct_ngrams[0])] = 0
    shard_ids = placement.homes(block, distinct_ngrams)
    round_indices = (
        np.flatnonzero(shard_ids % turns == turn) if turns > 1 else slice(None)
    )
    return (
        shard_ids[round_indices],
        narrowed(counts[round_indices]),
        *_records(block, [column[round_indices] for column in distinct_ngrams]),
    )


def _aggregate_shard_counts(
    placement: _NGramPartitioner, discounted: int, replying: bool, inbox: ShuffleInput
) -> Iterator[tuple]:
    """Build a shard's n-gram table and the per-order counts of counts used for Good-Turing discounting.

    If ``replying``, the ``receipts`` column stores each counted record's source partition and position in the table.
    """
    table = NGramTable.count(inbox.columns, placement.hot_pairs)
    num_bins = discounted + 2
    frequencies = [
        np.bincount(level.counts[level.counts < num_bins], minlength=num_bins)
        for level in table.levels
    ]
    reply_routing = (
        pack_arrays(narrowed(inbox.senders)[inbox.columns[0] > 0], table.places)
        if replying
        else None
    )
    yield inbox.part, table.to_bytes(), reply_routing, np.concatenate(frequencies)


def _emit_shared_context_sums(
    placement: _NGramPartitioner, smoothing: Smoothing, row: PartitionState
) -> tuple[np.ndarray, ...]:
    """Emit this shard's partial sums for the contexts it shares with other shards."""
    table = NGramTable.from_bytes(row.payload)
    shared_masks, context_keys = zip(*table.context_names(placement.hot_words))
    sums = table.within(shared_masks).context_sums(smoothing)
    columns = [
        np.concatenate(
            [column[mask] for column, mask in zip(level_columns, shared_masks)]
        )
        for level_columns in zip(*sums)
    ]
    context_keys = np.concatenate(context_keys)
    return hash_to_bucket(context_keys, placement.shards), context_keys, *columns


def _compute_shard_weights(
    placement: _NGramPartitioner,
    smoothing: Smoothing,
    row: PartitionState,
    inbox: ShuffleInput,
) -> Iterator[tuple]:
    table = NGramTable.from_bytes(row.payload)
    sums = list(table.context_sums(smoothing))
    shared_masks, context_keys = zip(*table.context_names(placement.hot_words))
    level_ends = np.cumsum([len(level_keys) for level_keys in context_keys])
    for level_columns, totals in zip(
        zip(*sums),
        inbox.answers_to(
            hash_to_bucket(np.concatenate(context_keys), placement.shards)
        ),
    ):
        for column, mask, values in zip(
            level_columns, shared_masks, np.split(totals, level_ends)
        ):
            column[mask] = values
    weights = list(table.normalise(sums))
    replies = None
    if row.receipts:
        source_partitions, positions = unpack_arrays(row.receipts)
        replies = pack_arrays(source_partitions, *table.fractions(weights, positions))
    yield row.part, row.payload, pack_weights(weights), replies


def _score_training_texts(
    placement: _NGramPartitioner,
    smoothing: Smoothing,
    order: int,
    row: PartitionState,
    replies: ShuffleInput,
) -> np.ndarray:
    """Score a block's training texts using the replies to the records from :func:`_emit_block_counts`."""
    block = _decode_training_texts(row)
    ngrams = block.ngrams(order)
    unique_indices, codes = factorize(_ngram_keys(block, ngrams))
    counts, denominators = replies.answers_to(
        placement.homes(block, [column[unique_indices] for column in ngrams])
    )
    log_probs = np.log10((counts - smoothing.freed(order, counts)) / denominators)
    return np.add.reduceat(log_probs[codes], np.cumsum(block.lengths) - block.lengths)


def _prepare_lookups(
    placement: _NGramPartitioner,
    smoothing: Smoothing,
    order: int,
    turns: int,
    row: PartitionState,
    replies: ShuffleInput | None = None,
) -> Iterator[tuple]:
    """Assign each lookup a request id, and store the mapping from ids to texts in the ``ledger`` column.

    An n-gram that occurs once in the block uses its text's 1-based index as request id, so shards can pre-aggregate
    their responses. A repeated n-gram is requested once under its own id, which keeps heavily duplicated passages from
    overloading their shards. Each lookup is tagged with its shard's round; duplicates get an out-of-range round and
    are never sent. Training texts need no lookups: they are scored from ``replies`` and stored directly in ``ledger``.
    """
    is_training = np.array(row.trains)
    scores = np.zeros(len(row.trains))
    if is_training.any():
        scores[is_training] = _score_training_texts(
            placement, smoothing, order, row, replies
        )
    full_block = EncodedBlock(*unpack_arrays(row.payload))
    block = full_block.only(~is_training)
    num_texts = len(full_block.lengths)
    text_starts = np.cumsum(full_block.lengths) - full_block.lengths
    token_text_indices = np.arange(num_texts, dtype=np.int32)[~is_training].repeat(
        block.lengths
    )
    ngrams, after_hot = placement.lookups(block, order)
    sort_order, starts = sorted_runs(_ngram_keys(block, ngrams))
    duplicate_positions = np.flatnonzero(~(starts & np.roll(starts, -1)))
    duplicate_lookups = sort_order[duplicate_positions]
    is_first = starts[duplicate_positions]
    lookup_text_indices = np.append(token_text_indices, token_text_indices[after_hot])
    shared_request_ids = num_texts + np.cumsum(is_first)
    request_ids = lookup_text_indices + 1
    lookup_rounds = narrowed(placement.homes(block, ngrams) % turns)
    request_ids[duplicate_lookups.compress(is_first)] = shared_request_ids.compress(
        is_first
    )
    lookup_rounds[duplicate_lookups.compress(~is_first)] = turns

    unigram_log_probs = np.log10(
        (block.counts + 1.0) / (smoothing.tokens + smoothing.distinct_words + 1)
    )
    known_counts, base_scores = (
        np.add.reduceat(values.take(full_block.tokens), text_starts)
        for values in (block.counts > 0, unigram_log_probs)
    )
    scoring_state = pack_arrays(
        full_block.lengths,
        known_counts,
        base_scores,
        scores,
        lookup_text_indices[duplicate_lookups],
        shared_request_ids,
    )
    yield row.part, pack_arrays(
        narrowed(request_ids), lookup_rounds, *block
    ), row.doc_id, scoring_state


def _emit_lookup_requests(
    placement: _NGramPartitioner, order: int, turn: int, row: PartitionState
) -> tuple[np.ndarray, ...]:
    request_ids, lookup_rounds, *arrays = unpack_arrays(row.payload)
    block = EncodedBlock(*arrays)
    round_indices = np.flatnonzero(lookup_rounds == turn)
    ngrams = [column[round_indices] for column in placement.lookups(block, order)[0]]
    return (
        placement.homes(block, ngrams),
        request_ids[round_indices],
        *_records(block, ngrams),
    )


def _emit_lookup_responses(
    placement: _NGramPartitioner,
    smoothing: Smoothing,
    row: PartitionState,
    inbox: ShuffleInput,
) -> tuple[np.ndarray, ...]:
    request_ids, *records = inbox.columns
    log_probs = _log_probabilities(placement, smoothing, row, records)
    unique_indices, codes = factorize(inbox.senders << 32 | request_ids)
    return (
        inbox.senders[unique_indices],
        request_ids[unique_indices],
        sum_by_group(codes, log_probs),
    )


def _log_probabilities(
    placement: _NGramPartitioner,
    smoothing: Smoothing,
    row: PartitionState,
    records: list[np.ndarray],
) -> np.ndarray:
    """Return each lookup's contribution to its text's score. The shard's table is in memory only during evaluation."""
    probabilities, weights = NGramTable.from_bytes(row.payload).evaluate(
        unpack_weights(row.weights), smoothing, records
    )
    _, word, previous, *_ = records
    after_hot = np.flatnonzero(placement.is_hot(previous))
    probabilities[after_hot] /= weights[after_hot]
    np.copyto(probabilities, weights, where=word == NO_WORD)
    return np.log10(probabilities, out=probabilities)


def _finalize_scores(row: PartitionState, inbox: ShuffleInput) -> Iterator[tuple]:
    lengths, known_counts, base_scores, scores, text_indices, shared_request_ids = (
        unpack_arrays(row.ledger)
    )
    request_totals = sum_by_group(*inbox.columns, len(lengths) + 1)
    scores += request_totals[1 : len(lengths) + 1] + sum_by_group(
        text_indices, request_totals[shared_request_ids], len(lengths)
    )
    return zip(
        row.doc_id,
        *(column.tolist() for column in (lengths, known_counts, base_scores, scores)),
    )
