"""Tests for line deduplication and its cuckoo filters."""

from dataclasses import replace

import numpy as np

from shelfwright.llm import queries
from shelfwright.llm.cuckoo import CuckooFilter
from shelfwright.llm.line_dedup import LineIndex, LineDedupRule
from shelfwright.llm.sql import get_query_sql
from shelfwright.session import BROADCAST_BYTES, ROWS_PER_TASK
from shelfwright.sources.store import Store
from tests.llm.corpus import (
    arrow,
    make_edge_case_rows,
    generate_text,
    run_sql,
    table,
    write,
)
from tests.support import assert_same_rows, settings, to_sorted_tuples

FOOTER = "Subscribe to our newsletter for more stories"


def test_cuckoo_filter_membership_deletion_and_overflow():
    retained_keys, removed_keys, absent_keys = np.split(
        np.random.default_rng(0).integers(0, 2**63, 60_000), 3
    )
    original_filter = CuckooFilter.holding(np.append(retained_keys, removed_keys))
    updated_filter = CuckooFilter(
        original_filter.changed(retained_keys[:0], removed_keys).to_bytes()
    )

    assert (
        original_filter.contains(removed_keys).all()
        and updated_filter.contains(retained_keys).all()
    )
    assert (
        updated_filter.contains(removed_keys).mean() < 0.001
        and original_filter.contains(absent_keys).mean() < 0.001
    )
    assert (
        CuckooFilter.holding(retained_keys[:3]).changed(absent_keys, retained_keys[:0])
        is None
    )


def test_dedup_query_matches_sql_on_edge_cases(spark, tmp_path):
    footer_variants = [
        FOOTER,
        f" {FOOTER.upper()}\r",
        f"\x0b{FOOTER}\t",
        f"{FOOTER}\n{FOOTER}",
        f"{FOOTER} ",
        FOOTER,
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 9)}\n{line}\n\n{'é' * 39}\n{'ü' * 40}\n")
        for doc_id, line in enumerate(footer_variants)
    ]
    rows += [(doc_id, "x" * 50) for doc_id in (20, 21, 22, 23, 23, None)] + [
        (-1, FOOTER),
        (None, FOOTER),
        *make_edge_case_rows(),
    ]
    data_dir = write(tmp_path, documents=arrow(rows))

    actual = queries.deduplicated_lines(spark, data_dir).toArrow()

    assert_same_rows(
        actual, run_sql(data_dir, get_query_sql("deduplicated_lines"), "documents")
    )
    dropped_counts = {
        row["doc_id"]: row["n_dropped"]
        for row in actual.to_pylist()
        if row["n_dropped"]
    }
    assert dropped_counts == {0: 2, 1: 2, 2: 2, 3: 3, 4: 1, -1: 1, None: 1}


def test_delete_reverts_insert_after_save_and_load(spark, tmp_path):
    docs_df = table(
        spark, [(doc_id, f"own {doc_id}\n{FOOTER}") for doc_id in range(1, 7)]
    )
    store = Store(spark, str(tmp_path))

    def get_ids_with_footer(index):
        return [
            doc_id
            for doc_id, text in to_sorted_tuples(index.clean(docs_df), "doc_id", "text")
            if FOOTER in text
        ]

    LineIndex.empty(spark).insert(docs_df.where("doc_id <= 4")).save(store)
    six_doc_index = LineIndex.load(store).insert(docs_df.where("doc_id >= 4"))
    five_doc_index = six_doc_index.delete(docs_df.where("doc_id = 6"))
    four_doc_index = five_doc_index.delete(docs_df.where("doc_id in (1, 6)"))

    assert (
        get_ids_with_footer(six_doc_index),
        get_ids_with_footer(five_doc_index),
        get_ids_with_footer(four_doc_index),
    ) == ([6], [5], [1, 2, 3, 4, 5, 6])
    assert to_sorted_tuples(four_doc_index.counts, "documents", "keeper") == [(4, 5)]
    assert not any(any(slots) for _, slots in four_doc_index.filters.collect())
    assert six_doc_index.clean(docs_df, with_counts=False).columns == docs_df.columns


def test_filters_resize_and_work_without_broadcast(spark):
    def make_docs(num_lines):
        return table(
            spark,
            [
                (doc_id, "\n".join(f"line {i}" for i in range(num_lines)))
                for doc_id in (1, 2)
            ],
        )

    small_index = replace(
        LineIndex.empty(spark, LineDedupRule(1, 2, keys_per_shard=100)), shards=1
    ).insert(make_docs(2))
    resized_index = small_index.insert(make_docs(90))
    resharded_index = resized_index.insert(make_docs(300))

    assert to_sorted_tuples(
        resized_index.clean(make_docs(300)), "doc_id", "n_dropped"
    ) == [(1, 90), (2, 0)]
    with settings(spark, {BROADCAST_BYTES: "-1", ROWS_PER_TASK: "40"}):
        assert to_sorted_tuples(
            resharded_index.clean(make_docs(300)), "doc_id", "n_dropped"
        ) == [(1, 300), (2, 0)]
    assert (resized_index.shards, resharded_index.shards) == (1, 6)


def test_empty_table_yields_no_rows(spark):
    assert (
        LineIndex.empty(spark).insert(table(spark, [])).clean(table(spark, [])).count()
        == 0
    )
