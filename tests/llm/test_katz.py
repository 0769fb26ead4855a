"""Tests for the sharded Katz backoff model against a recursive, dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache, partial
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwright.llm.arrays import find
from shelfwright.llm.exchange import Exchange, unpack_arrays
from shelfwright.llm.katz import KatzModel, _count_ngrams
from shelfwright.llm.ngram_table import NGramTable, Smoothing
from shelfwright.llm.token_blocks import TokenBlocks
from shelfwright.llm.vocabulary import EncodedBlock, Vocabulary
from shelfwright.llm.workspace import Stored, by_bucket
from tests.llm.corpus import make_edge_case_rows, table, tokenize
from tests.support import (
    measure_peak_bytes,
    get_shuffled_columns,
    to_sorted_tuples,
    written_frames,
)

END, UNKNOWN = " end", " unknown"


def ngrams(text, order):
    tokens = [END] * (order - 1) + tokenize(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts, order):
    """Return a function that computes P(word | context), along with the unigram counts."""
    next_word_counts = defaultdict(Counter)
    counts_of_counts = defaultdict(Counter)
    for size in range(1, order + 1):
        for ngram, count in Counter(
            ngram for text in texts for ngram in ngrams(text, size)
        ).items():
            next_word_counts[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[size][count] += 1

    def discount_count(size, count):
        frequencies = counts_of_counts[size]
        if not 0 < count <= 5 or frequencies[1] in (0, 6 * frequencies[6]):
            return count
        cutoff_correction = 6 * frequencies[6] / frequencies[1]
        ratio = (
            (count + 1) * frequencies[count + 1] / (count * frequencies[count])
            - cutoff_correction
        ) / (1 - cutoff_correction)
        return count * ratio if 0 < ratio <= 1 else count

    @cache
    def get_probs_and_backoff(context):
        discounted_counts = {
            word: discount_count(len(context) + 1, count)
            for word, count in next_word_counts[context].items()
        }
        total = next_word_counts[context].total() + (
            discounted_counts == dict(next_word_counts[context])
        )
        probs = {word: count / total for word, count in discounted_counts.items()}
        backoff_denominator = (
            1 - sum(probability(context[1:], word) for word in probs)
            if context
            else len(probs) + 1
        )
        return probs, (1 - sum(probs.values())) / backoff_denominator

    def probability(context, word):
        probs, backoff_weight = get_probs_and_backoff(context)
        if not context:
            return probs.get(word, 0) + backoff_weight
        return (
            probs[word]
            if word in probs
            else backoff_weight * probability(context[1:], word)
        )

    return probability, next_word_counts[()]


def make_skewed_texts(seed, num_texts):
    """Generate Zipf-distributed texts with one very frequent bigram and a passage shared by a third of them."""
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(600)]
    weights = [1 / (rank + 1) for rank in range(601)]
    texts = [
        " ".join(rng.choices(["OF the", *vocabulary], weights, k=rng.randint(0, 40)))
        for _ in range(num_texts)
    ]
    return [
        text + "\nall rights are reserved" * (i % 3 == 0)
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_when_hot_keys_span_shards(spark, order):
    train_texts = [*make_skewed_texts(1, 200), None, ""]
    eval_rows = [
        *enumerate(train_texts[:40] + make_skewed_texts(2, 40)),
        *make_edge_case_rows(),
    ]
    probability, counts = build_reference_model(train_texts, order)
    num_tokens = counts.total()

    model = KatzModel.fit(
        table(spark, enumerate(train_texts)), order, block_bytes=2_000
    )
    actual = to_sorted_tuples(model.score(table(spark, eval_rows), block_bytes=3_000))

    def compute_expected_row(doc_id, text):
        doc_ngrams = ngrams(text, order)
        unigram_score = sum(
            math.log10((counts[ngram[-1]] + 1) / (num_tokens + len(counts) + 1))
            for ngram in doc_ngrams
        )
        score = sum(
            math.log10(probability(ngram[:-1], ngram[-1])) for ngram in doc_ngrams
        )
        return (
            doc_id,
            len(doc_ngrams),
            sum(ngram[-1] in counts for ngram in doc_ngrams),
            unigram_score,
            score,
        )

    expected = sorted(
        (compute_expected_row(*row) for row in eval_rows),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1:]),
    )
    assert model.placement.shards > 4 and model.placement.hot_pairs.size
    assert model.smoothing.tokens == num_tokens
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]
    for context in [
        ("of", "the"),
        (END, END),
        ("rights", "are"),
        ("w599", "w3"),
        (UNKNOWN, UNKNOWN),
    ]:
        assert sum(
            probability(context[1 - order :], word) for word in [*counts, UNKNOWN]
        ) == pytest.approx(1)


def test_held_out_rows_are_scored_but_not_counted(spark):
    texts = make_skewed_texts(3, 30)
    probability, counts = build_reference_model(texts[:20], 3)

    model, scores_df = KatzModel.fit_and_score(
        table(spark, enumerate(texts)), F.col("doc_id") < 20, block_bytes=500
    )

    expected = [
        sum(math.log10(probability(ngram[:-1], ngram[-1])) for ngram in ngrams(text, 3))
        for text in texts
    ]
    assert (model.smoothing.tokens, model.smoothing.distinct_words) == (
        counts.total(),
        len(counts),
    )
    assert [
        score for _, score in to_sorted_tuples(scores_df, "doc_id", "score")
    ] == pytest.approx(expected, rel=1e-9)


def test_empty_tables_can_be_fitted_and_scored(spark):
    empty_df = table(spark, [])
    null_text_df = table(spark, [(1, None)])

    assert to_sorted_tuples(
        KatzModel.fit(empty_df).score(table(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert KatzModel.fit(null_text_df).score(empty_df).count() == 0
    assert KatzModel.fit_and_score(empty_df, F.lit(True))[1].count() == 0
    assert to_sorted_tuples(KatzModel.fit_and_score(null_text_df, F.lit(False))[1]) == [
        (1, 1, 0, 0.0, 0.0)
    ]


def test_scores_match_reference_when_counting_in_multiple_rounds(spark, monkeypatch):
    texts = make_skewed_texts(4, 120)
    make_multi_hop_exchange = partial(Exchange, fan_out=4)
    probability, _ = build_reference_model(texts[:100], 3)
    monkeypatch.setattr("shelfwright.llm.katz.Exchange", make_multi_hop_exchange)

    model, scores_df = KatzModel.fit_and_score(
        table(spark, enumerate(texts)), F.col("doc_id") < 100, block_bytes=1_500
    )

    expected = [
        sum(math.log10(probability(ngram[:-1], ngram[-1])) for ngram in ngrams(text, 3))
        for text in texts
    ]
    assert make_multi_hop_exchange(model.placement.shards).hops > 1
    assert [
        score for _, score in to_sorted_tuples(scores_df, "doc_id", "score")
    ] == pytest.approx(expected, rel=1e-9)
    assert to_sorted_tuples(model.tables, "part") == [
        (partition_id,) for partition_id in range(model.placement.shards)
    ]


@pytest.mark.parametrize("fan_out", [512, 3], ids=["direct", "relayed"])
def test_fit_and_score_does_not_shuffle_shards_or_leak_catalog_tables(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(
        "shelfwright.llm.katz.Exchange", partial(Exchange, fan_out=fan_out)
    )
    docs_df = table(
        spark, [*enumerate(make_skewed_texts(7, 60)), *make_edge_case_rows()]
    )
    tables_before = spark.catalog.listTables()

    with written_frames(spark) as written_dfs:
        KatzModel.fit_and_score(docs_df, F.col("doc_id") < 50, block_bytes=1_500)

    weight_stage_shuffles = get_shuffled_columns(
        df for df in written_dfs if "weights" in df.columns
    )
    assert weight_stage_shuffles and all(
        "origin" in columns for columns in weight_stage_shuffles
    )
    assert not [
        columns for columns in get_shuffled_columns(written_dfs) if "weights" in columns
    ]
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("order", [2, 4])
def test_training_texts_are_scored_without_lookups(spark, monkeypatch, order):
    rows = [*enumerate(make_skewed_texts(8, 150)), *make_edge_case_rows()[:-1]]
    probability, _ = build_reference_model([text for _, text in rows], order)
    monkeypatch.setattr(Stored, "discard", lambda _: None)

    with written_frames(spark) as written_dfs:
        model, scores_df = KatzModel.fit_and_score(
            table(spark, rows), F.lit(True), order, block_bytes=2_000
        )

    expected = [
        sum(
            math.log10(probability(ngram[:-1], ngram[-1]))
            for ngram in ngrams(text, order)
        )
        for _, text in rows
    ]
    last_responses_df = [df for df in written_dfs if "origin" in df.columns][-1]
    assert model.placement.hot_pairs.size
    assert sorted(row.score for row in scores_df.collect()) == pytest.approx(
        sorted(expected), rel=1e-9
    )
    assert {
        len(unpack_arrays(bytes(row.payload))[-1])
        for row in last_responses_df.collect()
    } == {0}


def test_blocks_are_shuffled_without_word_hashes(spark):
    num_words = 5_000
    docs_df = table(
        spark, [(1, " ".join(f"w{i}" for i in range(num_words))), (None, "")]
    )
    blocks = TokenBlocks.of(
        docs_df.select("doc_id", F.lit(True).alias("trains"), "text")
    )

    with mock.patch(
        "shelfwright.llm.vocabulary.by_bucket", wraps=by_bucket
    ) as shuffle_spy:
        Vocabulary.count(blocks).encode(blocks)

    (shuffled_df,) = [
        df for (df, _), _ in shuffle_spy.call_args_list if "doc_id" in df.columns
    ]
    assert sum(len(row.payload) for row in shuffled_df.collect()) < 8 * num_words


def test_large_shard_count_and_lookup_have_bounded_peak_memory():
    num_ngrams, vocab_size = 1_000_000, 50_000
    columns = np.random.default_rng(5).integers(
        3, vocab_size, (3, num_ngrams), np.int32
    )
    records = [np.bincount(columns[0]).astype(np.int32)[columns[0]], *columns]
    build_shard = partial(
        NGramTable.count,
        [np.ones(num_ngrams, np.int8), *records],
        np.zeros((4, 0), np.int64),
    )
    shard = build_shard()
    smoothing = Smoothing([np.array([0, 0.5, 0])] * 3, num_ngrams, vocab_size, 0.0)
    evaluate = partial(
        shard.evaluate,
        list(shard.normalise(list(shard.context_sums(smoothing)))),
        smoothing,
    )

    assert measure_peak_bytes(build_shard) < 100 * num_ngrams
    assert measure_peak_bytes(lambda: evaluate(records)) < 40 * num_ngrams
    assert (
        evaluate(records)[0][::997].tolist()
        == evaluate([column[::997] for column in records])[0].tolist()
    )


def test_only_unseen_ngrams_back_off_to_lower_order():
    word, prev_word, second_prev_word = np.random.default_rng(6).integers(
        3, 500, (3, 1_000)
    )
    word_counts = np.bincount(word)[word]
    smoothing = Smoothing([np.array([0, 0.5, 0])] * 3, 1_000, 500, 0.0)
    shard = NGramTable.count(
        [np.ones(1_000, np.int8), word_counts, word, prev_word, second_prev_word],
        np.zeros((4, 0), np.int64),
    )
    weights = list(shard.normalise(list(shard.context_sums(smoothing))))
    second_prev_word[:10] = 500

    with mock.patch("shelfwright.llm.ngram_table.find", wraps=find) as find_spy:
        shard.evaluate(
            weights, smoothing, [word_counts, word, prev_word, second_prev_word]
        )

    assert (
        sum(
            len(lookup_keys)
            for (keys, lookup_keys), _ in find_spy.call_args_list
            if keys is shard.levels[0].grams
        )
        == 10
    )


@pytest.mark.parametrize("order", [2, 3, 4, 7])
def test_ngram_counts_are_exact_whether_or_not_keys_fit_in_one_integer(order):
    ids = np.arange(1 << 20)
    tokens = (
        np.random.default_rng(order).choice(ids[[0, 1, -2, -1]], 2_000).astype(np.int32)
    )
    block = EncodedBlock(ids, np.ones_like(ids), tokens, np.array([1_500, 500]))

    counts, distinct_ngrams = _count_ngrams(block, block.ngrams(order))

    assert sorted(zip(zip(*distinct_ngrams), counts)) == sorted(
        Counter(zip(*block.ngrams(order))).items()
    )
