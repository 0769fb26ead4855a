"""Tests for the five pipeline stages: end to end with one injected case per stage, and individually on edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    arrow,
    make_edge_case_rows,
    generate_text,
    table,
    tokenize,
    write,
)
from tests.support import to_sorted_tuples

FOOTER = "The rest of this story is for subscribers only"


def benchmark():
    return arrow([(1, generate_text(99, 20))], "item_id long, text string")


def run(spark, data_dir, rows):
    return corpus_pipeline.run(
        spark,
        write(data_dir, documents=table(spark, rows).toArrow(), benchmark=benchmark()),
    )


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    clean_rows = [
        (doc_id, f"{generate_text(doc_id, 60)}\n{FOOTER}", "aa")
        for doc_id in range(10, 16)
    ]
    injected_rows = [
        (20, "12345 67890"),
        (21, generate_text(10, 61)),
        (22, f"{generate_text(98, 30)} {generate_text(99, 20)}"),
    ]

    mixed_rows = run(
        spark, tmp_path, [*clean_rows, *injected_rows, *make_edge_case_rows()]
    ).collect()

    assert sorted((row.doc_id or 0) for row in mixed_rows) == [
        -9005,
        0,
        *range(10, 16),
        9004,
        9004,
        9006,
    ]
    assert [row.doc_id for row in mixed_rows if FOOTER in row.text] == [15]
    assert sorted(row.position for row in mixed_rows) == list(
        range(1, len(mixed_rows) + 1)
    )
    assert all(
        row.n_chars == len(row.text) and row[name] == "mine"
        for row in mixed_rows
        for name in CONFLICTING_COLUMNS
    )


def test_empty_corpus_yields_empty_mix(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (
            corpus_pipeline.keep_known_languages,
            [row for row in make_edge_case_rows() if tokenize(row[1])],
        ),
        (corpus_pipeline.drop_repeated_lines, make_edge_case_rows()),
        (corpus_pipeline.drop_near_duplicates, set(make_edge_case_rows())),
        (corpus_pipeline.drop_contaminated, make_edge_case_rows()),
        (
            corpus_pipeline.mix_sources,
            [row for row in make_edge_case_rows() if tokenize(row[1])],
        ),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_without_upstream_cleaning(
    spark, tmp_path, stage, kept
):
    docs_df = table(
        spark,
        [(*row, "aa" if row[0] == 9004 else None) for row in make_edge_case_rows()],
    )

    result_df = stage(spark, docs_df, write(tmp_path, benchmark=benchmark()))

    assert Counter(to_sorted_tuples(result_df, "doc_id", "text")) == Counter(kept)
    assert result_df.drop("epoch", "position").dtypes == docs_df.dtypes
