"""Tests for the toxicity and quality classifiers: held-out recall and edge-case handling."""

import pytest

from shelfwright.llm import queries
from shelfwright.llm.documents import read_table
from shelfwright.llm.quality import QualityModel
from shelfwright.llm.toxicity import ToxicityModel
from tests.llm.corpus import make_edge_case_rows, generate_text, table
from tests.support import to_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.toxicity_scores, "toxic", 1), (queries.quality_scores, "quality", 0)],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, samples, query, label, rare
):
    data_dir = str(samples / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )

    recall = dict(
        to_sorted_tuples(
            held_out_df.selectExpr(label, f"int(predicted = {label}) as right")
            .groupBy(label)
            .avg("right")
        )
    )

    assert recall[rare] > 0.85 and recall[1 - rare] > 0.98


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_scores_full_text_and_edge_case_rows(spark, kind):
    # The insult is made up for the test.
    rows = [
        (doc_id, generate_text(doc_id, 12) + " you snerdwallop" * (doc_id % 2))
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(50)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (9001, 0),
        (9004, 0),
    ]
    toxic_suffix_row = (70, generate_text(9, 3_000) + " you snerdwallop" * 1_000)
    docs_df = table(spark, [*rows, toxic_suffix_row, *make_edge_case_rows()])

    scored_df = kind.fit(docs_df, table(spark, labels, LABEL_SCHEMA), epochs=1).score(
        docs_df
    )
    results = to_sorted_tuples(scored_df, "doc_id", "score", "predicted")

    results_by_id = {doc_id: rest for doc_id, *rest in results}
    assert scored_df.columns == docs_df.columns and len(results) == 61 + len(
        make_edge_case_rows()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in results
    )
    assert [results_by_id[doc_id][1] for doc_id in (*range(50, 60), 70)] == [
        0,
        1,
    ] * 5 + [1]
    assert results_by_id[9001] == results_by_id[9002]


@pytest.mark.parametrize(
    ("kind", "score"), [(ToxicityModel, 1 / 3), (QualityModel, 0.5)]
)
def test_empty_tables(spark, kind, score):
    model = kind.fit(table(spark, []), table(spark, [], LABEL_SCHEMA))

    assert model.score(table(spark, [])).count() == 0
    assert model.score(table(spark, [(1, "any text")])).first().score == pytest.approx(
        score
    )
