"""Tests for source mixing against an iterative reallocation reference and the definition of fair queueing."""

import random
from collections import Counter

import pytest

from shelfwright.llm.mixing import Mix, round_robin_weights, named_weights
from tests.llm.corpus import make_edge_case_rows, generate_text, table, tokenize
from tests.support import settings, to_sorted_tuples


def compute_capped_targets(sizes, weights):
    """Allocate targets by weight, redistributing the excess until none exceeds three times its source's size."""
    targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        targets |= newly_capped


def test_mix_follows_fair_queueing_up_to_source_targets(spark):
    rng = random.Random(3)
    weights = {"B": 1, "a": 2, "empty": 3, "tiny": 1, "é": 2, None: 3}
    sources = rng.choices(["B", "a", "é", None], [10, 3, 2, 1], k=600)
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(0, 20)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (700, None, None, "empty"),
        (701, "a b", None, "tiny"),
        (701, "a b", None, "tiny"),
        (None, "c", None, "a"),
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(tokenize(text))
    targets = compute_capped_targets(sizes, weights)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = Mix.plan(table(spark, rows), round_robin_weights((1, 2, 3)))
    report = mix.report().collect()
    mixed_rows = to_sorted_tuples(mix.documents(), "position", "source", "text", "size")

    assert len(report) == len(rows) and all(row.taken <= 3 * row.size for row in report)
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert [position for position, *_ in mixed_rows] == list(
        range(1, len(mixed_rows) + 1)
    )
    word_counts, finish_times = Counter(), []
    for _, source, text, passthrough_value in mixed_rows:
        word_counts[source] += len(tokenize(text))
        finish_times.append(word_counts[source] / weights[source])
        assert passthrough_value == "mine"
    assert (
        finish_times == sorted(finish_times)
        and sizes.total() - 20 < word_counts.total() <= sizes.total()
    )
    for source, target in targets.items():
        assert (
            sum(row.taken for row in report if row.source == source)
            == word_counts[source]
        )
        assert word_counts[source] == pytest.approx(target, abs=30)

    reversed_input_mix = Mix.plan(
        table(spark, rows[::-1]), round_robin_weights((1, 2, 3))
    )
    assert Counter(reversed_input_mix.report().collect()) == Counter(report)


def test_repeats_edge_case_rows_up_to_epoch_limit_and_excludes_unweighted_sources(
    spark,
):
    rows = [(*row, None, "odd") for row in make_edge_case_rows()] + [
        (1, "never taken", None, "other")
    ]

    report_df = Mix.plan(
        table(spark, rows), named_weights({"odd": 1}), share=5, epochs=2
    ).report()

    assert Counter(to_sorted_tuples(report_df, "doc_id", "taken")) == Counter(
        (doc_id, 2 * len(tokenize(text)) * (source == "odd"))
        for doc_id, text, _, source in rows
    )


def test_empty_table_yields_empty_mix(spark):
    mix = Mix.plan(table(spark, []), round_robin_weights((1, 2, 3)))
    assert mix.report().count() == mix.documents().count() == 0
