"""Tests for benchmark decontamination, using synthetic benchmark items."""

from shelfwright.llm import queries
from shelfwright.llm.decontamination import Benchmark
from shelfwright.llm.sql import get_query_sql
from tests.llm.corpus import (
    arrow,
    make_edge_case_rows,
    generate_text,
    run_sql,
    table,
    write,
)
from tests.support import assert_same_rows, to_multiset, to_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"q{i}" for i in range(15))


def test_overlap_query_matches_sql_on_edge_cases(spark, tmp_path):
    items = [
        (9, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (2, "Où est_il?"),
        (3, None),
        (4, "?!"),
        (None, "lone"),
    ]
    rows = [
        (1, QUESTION.upper().replace(" ", ",\n")),
        (2, QUESTION.rsplit(" ", 3)[0]),
        (3, f"{generate_text(1, 57)} où EST-il"),
        (4, f"{generate_text(1, 58)} où EST-il"),
        (5, "OÙ est il, où est"),
        (6, "lone lone"),
    ]
    data_dir = write(
        tmp_path,
        documents=arrow([*rows, rows[0], *make_edge_case_rows()]),
        benchmark=arrow(items, ITEM_SCHEMA),
    )

    actual = queries.benchmark_overlap(spark, data_dir).toArrow()

    assert_same_rows(
        actual,
        run_sql(data_dir, get_query_sql("benchmark_overlap"), "documents", "benchmark"),
    )
    overlap_rows = actual.select(
        ["doc_id", "n_hit", "n_items", "contaminated"]
    ).to_pylist()
    assert {tuple(row.values()) for row in overlap_rows if row["n_hit"]} == {
        (1, 15, 2, True),
        (3, 3, 1, True),
        (4, 3, 1, False),
        (6, 2, 0, True),
    }


def test_drops_contaminated_spans_or_documents(spark, either_join):
    rows = [
        (1, f"-- Before. {QUESTION}? After."),
        (2, "clean text"),
        (3, None),
        (None, QUESTION),
    ]
    benchmark = Benchmark(table(spark, [(1, QUESTION)], ITEM_SCHEMA))
    docs_df = table(spark, rows)

    assert to_multiset(benchmark.drop_spans(docs_df)) == to_multiset(
        table(spark, [(1, "-- Before. After."), *rows[1:3], (None, "")])
    )
    assert to_multiset(benchmark.drop_documents(docs_df)) == to_multiset(
        table(spark, rows[1:3])
    )


def test_overlap_handles_empty_documents_or_benchmark(spark):
    assert (
        Benchmark(table(spark, [(1, QUESTION)], ITEM_SCHEMA))
        .overlap(table(spark, []))
        .count()
        == 0
    )
    overlap_df = Benchmark(table(spark, [], ITEM_SCHEMA)).overlap(
        table(spark, [(1, QUESTION)])
    )
    assert to_sorted_tuples(
        overlap_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(15, 0, [], False)]
