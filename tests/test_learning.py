"""Test that models beat their baselines on held-out rows, avoid data leakage and handle insufficient training data."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwright.learning import gaps
from shelfwright.learning.families import cluster_products
from shelfwright.learning.naive_bayes import predict_labels
from shelfwright.learning.stockout import predict_stockout
from shelfwright.learning.tree_repair import apply_proposals, propose_parents
from shelfwright.operators.taxonomy import resolve_departments, resolve_tree
from shelfwright.reports.taxonomy import unresolved_categories
from shelfwright.schema import ATTRIBUTE_COLUMNS
from shelfwright.session import BROADCAST_BYTES, ROWS_PER_TASK
from shelfwright.sources.tables import Tables
from shelfwright.sql import with_shared_definitions
from tests.support import (
    TREE,
    assert_same_rows,
    make_dated_row,
    make_feed_row,
    frame,
    run_sql,
    settings,
    make_category_df,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def tables(spark, samples):
    return Tables(spark, str(samples / "sf0.01"))


def split(scored, label_col):
    labelled = [
        row for row in scored.predictions.collect() if row[label_col] is not None
    ]
    held_out = [row for row in labelled if row.held_out]
    assert 0.15 < len(held_out) / len(labelled) < 0.25
    assert scored.predictions.where(
        f"predicted is null or held_out and {label_col} is null"
    ).isEmpty()
    return [row for row in labelled if not row.held_out], held_out


def accuracy_gain_over_baseline(scored, label_col):
    training, held_out = split(scored, label_col)
    majority_label = statistics.mode(row[label_col] for row in training)
    accuracy = statistics.mean(row[label_col] == row.predicted for row in held_out)
    baseline = statistics.mean(row[label_col] == majority_label for row in held_out)
    assert scored.metrics == pytest.approx({"accuracy": accuracy, "baseline": baseline})
    return accuracy - baseline


def test_department_classifier_beats_baseline(tables):
    scored = gaps.suggest_department(
        tables["product_feed"], resolve_departments(tables["category_feed"])
    )
    assert accuracy_gain_over_baseline(scored, "department") > 0.5


def test_material_imputation_beats_baseline_and_confidence_tracks_accuracy(tables):
    scored = gaps.impute_material(tables["product_feed"])

    assert accuracy_gain_over_baseline(scored, "material") > 0.45
    outcomes = to_sorted_tuples(
        scored.predictions.where("held_out"), "confidence", "material = predicted"
    )
    half = len(outcomes) // 2
    assert 0 <= outcomes[0][0] < outcomes[-1][0] <= 1
    assert sum(correct for _, correct in outcomes[-half:]) > 1.2 * sum(
        correct for _, correct in outcomes[:half]
    )


def test_classifiers_handle_high_cardinality_labels(spark):
    overrides = [
        {"summary": f"model{n}", "materialMain": f"m{n}", "category": f"d{n}"}
        for n in range(1500)
    ]
    feed_df = frame(
        spark,
        "product_feed",
        [make_feed_row(key, **overrides[key % 1500]) for key in range(7500)],
    )
    departments = resolve_departments(
        make_category_df(spark, [(f"d{label}", "name", "1") for label in range(1500)])
    )

    assert gaps.impute_material(feed_df).metrics["accuracy"] > 0.98
    assert gaps.suggest_department(feed_df, departments).metrics["accuracy"] > 0.98


@pytest.mark.parametrize(
    "model_size", [{}, {BROADCAST_BYTES: "-1"}], ids=["broadcast", "shuffled"]
)
def test_label_score_count_per_task_is_bounded(spark, model_size):
    products_df = spark.range(4_000).selectExpr(
        "id", "array(-1, id % 20) as tokens", "string(id % 20) as label"
    )

    with settings(spark, {ROWS_PER_TASK: "2000", **model_size}):
        scored = (
            predict_labels(products_df, products_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )

    assert 20 * max(Counter(scored["task"].to_pylist()).values()) < 2 * 2_000
    assert_same_rows(
        scored.select(["id", "predicted"]),
        products_df.selectExpr("id", "label as predicted"),
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [make_feed_row(key, materialMain=f"only {key}") for key in range(40)]
    scored = gaps.impute_material(frame(spark, "product_feed", rows))
    assert scored.metrics["accuracy"] == 0


def test_list_price_estimates_beat_baseline(tables):
    scored = gaps.estimate_list_price(tables["product_feed"])

    training, held_out = split(scored, "list_price")
    median = statistics.median(row.list_price for row in training)
    error = statistics.mean(
        abs(math.log(row.predicted / row.list_price)) for row in held_out
    )
    baseline = statistics.mean(
        abs(math.log(median / row.list_price)) for row in held_out
    )
    assert error < 0.5 * baseline
    assert scored.metrics == pytest.approx(
        {"error": error, "baseline": baseline}, rel=0.01
    )


@pytest.mark.parametrize(
    ("cells", "material", "price"),
    [
        ({"listPrice": "0"}, None, None),
        ({"listPrice": "1e-7", "materialMain": " Wool"}, "wool", 1e-7),
    ],
    ids=["no label", "one label"],
)
def test_predictions_are_constant_with_too_few_labels(spark, cells, material, price):
    feed_df = frame(
        spark, "product_feed", [make_feed_row(1, **cells), {"productCode": "2"}]
    )

    assert (
        to_sorted_tuples(gaps.impute_material(feed_df).predictions, "predicted")
        == [(material,)] * 2
    )
    assert (
        to_sorted_tuples(gaps.estimate_list_price(feed_df).predictions, "predicted")
        == [(price,)] * 2
    )


def test_stockout_model_has_high_auc_without_lookahead_leakage(tables):
    history_df = tables["feed_history"]
    scored = predict_stockout(history_df)

    outcomes = to_sorted_tuples(
        scored.predictions.where("sold_out is not null"), "sold_out", "probability"
    )
    pair_scores = [
        (a > b) + (a == b) / 2
        for a_sold_out, a in outcomes
        if a_sold_out
        for b_sold_out, b in outcomes
        if not b_sold_out
    ]
    assert statistics.mean(pair_scores) > 0.85
    assert scored.metrics["auc"] == pytest.approx(
        statistics.mean(pair_scores), abs=0.01
    )

    is_latest = F.col("feed_date") == history_df.agg(F.max("feed_date")).first()[0]
    perturbed = predict_stockout(
        history_df.withColumn(
            "inventory", F.when(is_latest, "0").otherwise(F.col("inventory"))
        )
    )
    before, after = (
        dict(
            to_sorted_tuples(result.predictions.where(~is_latest), "id", "probability")
        )
        for result in (scored, perturbed)
    )
    assert after == pytest.approx(before, rel=1e-4)


def test_stockout_model_ranks_low_stock_first_without_training_history(spark):
    rows = [
        make_dated_row(3, 1, inventory="1"),
        make_dated_row(3, 2, inventory="9"),
        make_dated_row(4, 1, inventory="0"),
    ]
    scored = predict_stockout(frame(spark, "feed_history", rows))
    assert to_sorted_tuples(scored.predictions, "id", "sold_out", "probability") == [
        (1, True, 0.5),
        (2, None, 0.1),
    ]


def test_clusters_are_compact_and_independent_of_partitioning(tables, samples):
    features = {
        row["product_key"]: {
            (column, text)
            for column in ATTRIBUTE_COLUMNS
            if (text := row[column].strip(" ").lower())
        }
        for row in run_sql(
            samples / "sf0.01", with_shared_definitions("SELECT * FROM products")
        ).to_pylist()
    }

    def compute_inertia(keys):
        counts = Counter(feature for key in keys for feature in features[key])
        return sum(count - count * count / len(keys) for count in counts.values())

    assignments = to_sorted_tuples(cluster_products(tables["product_feed"]))

    assert {key: size for key, size, _ in assignments} == {
        key: len(feature_set) for key, feature_set in features.items() if feature_set
    }
    keys_by_cluster = defaultdict(list)
    for key, _, cluster in assignments:
        keys_by_cluster[cluster].append(key)
    assert set(keys_by_cluster) <= set(range(20))
    assert sum(map(compute_inertia, keys_by_cluster.values())) < 0.8 * compute_inertia(
        [key for key, *_ in assignments]
    )
    assert (
        to_sorted_tuples(
            cluster_products(tables["product_feed"].repartition(5, "summary"))
        )
        == assignments
    )


def test_small_input_forms_one_cluster_per_distinct_feature_set(spark):
    rows = [
        make_feed_row(1, sap_upper="felt"),
        make_feed_row(2, sap_upper="Felt "),
        make_feed_row(3, sap_upper=" "),
    ]
    assert to_sorted_tuples(cluster_products(frame(spark, "product_feed", rows))) == [
        (1, 1, 0),
        (2, 1, 0),
    ]


def test_parent_proposals_use_best_available_evidence(spark):
    current_tree = [*TREE, ("41", "Below", "40"), ("60", "Strays", "60")]
    prior_tree = [*TREE[:8], ("40", "Lost", "99"), ("99", "Removed", "20")]
    rows = [
        make_feed_row(1, summary="boot", category="13"),
        make_feed_row(2, summary="boot", category="60"),
    ]

    proposals_df = propose_parents(
        make_category_df(spark, current_tree),
        make_category_df(spark, prior_tree),
        frame(spark, "product_feed", rows),
    )

    assert to_sorted_tuples(
        proposals_df, "code", "proposed_parent", "evidence", "categories", "placements"
    ) == [
        ("40", "20", "prior_tree", 2, 0),
        ("50", "1", "none", 2, 0),
        ("60", "12", "similar_content", 1, 1),
    ]


def test_orphaned_subtrees_are_reattached_to_original_department(spark, samples):
    tables = Tables(spark, str(samples / "sf0.1"))
    departments = dict(
        to_sorted_tuples(resolve_departments(tables["category_feed"]).frame)
    )
    depth_4_rows = to_sorted_tuples(
        resolve_tree(tables["category_feed"]).frame.where("depth = 4"), "code"
    )
    orphan_codes = [code for (code,) in depth_4_rows[::8]]
    parent_col = F.when(F.col("code").isin(orphan_codes), "gone").otherwise(
        F.col("super_category")
    )
    corrupted_df = tables["category_feed"].withColumn("super_category", parent_col)

    proposals_df = propose_parents(
        corrupted_df, make_category_df(spark, []), tables["product_feed"]
    )

    proposed_parents = dict(to_sorted_tuples(proposals_df, "code", "proposed_parent"))
    assert len(orphan_codes) > 20
    assert (
        statistics.mean(
            departments.get(proposed_parents[code]) == departments[code]
            for code in orphan_codes
        )
        > 0.85
    )
    assert unresolved_categories(apply_proposals(corrupted_df, proposals_df)).isEmpty()
