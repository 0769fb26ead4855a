"""Tests for set similarity joins and connected components against brute-force results."""

import random
from fractions import Fraction

import numpy as np
import pytest

from shelfwright.operators.chains import connected_components
from shelfwright.operators.similarity import (
    generate_banded_candidates,
    generate_forest_candidates,
    find_top_k_similar,
    find_similar_pairs,
)
from shelfwright.reports.queries import substitute_products
from shelfwright.sql import load_query_sql
from tests.messy_shop import write_messy_shop
from tests.support import run_sql, to_sorted_tuples


def make_near_duplicate_sets(seed, sizes, vocabulary):
    """Generate clusters of near-duplicate sets and randomly assign each set to the left or right side."""
    rng = random.Random(seed)
    sets = []
    for size in sizes:
        original = rng.sample(range(vocabulary), size)
        for _ in range(8):
            subset = rng.sample(original, size - rng.randint(0, (size + 2) // 5))
            sets.append(
                frozenset(
                    subset
                    + rng.sample(range(vocabulary), rng.randint(0, 1 + size // 6))
                )
            )
    is_left = [rng.random() < 0.5 for _ in sets]
    return [
        {
            index: elements
            for index, elements in enumerate(sets)
            if is_left[index] == side
        }
        for side in (True, False)
    ]


def make_sets_df(spark, left, right):
    rows = [
        (index, side is left, list(map(str, elements)))
        for side in (left, right)
        for index, elements in side.items()
    ]
    return spark.createDataFrame(
        [*rows, (-1, True, None)], "id long, is_left boolean, elements array<string>"
    )


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right) or 1)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)], ids=str
)
def test_find_similar_pairs_matches_brute_force(spark, threshold):
    left, right = make_near_duplicate_sets(
        1, [*range(15), *range(8, 14), 25, 60, 150], vocabulary=200
    )
    scores = {(a, b): jaccard(left[a], right[b]) for a in left for b in right}
    expected = [
        (*pair, float(score)) for pair, score in scores.items() if score >= threshold
    ]
    assert (
        to_sorted_tuples(
            find_similar_pairs(make_sets_df(spark, left, right), threshold)
        )
        == expected
    )


def test_find_top_k_similar_is_exact_for_small_and_large_sets(spark, either_join):
    left, right = make_near_duplicate_sets(
        2, [*range(9), *range(9), 12, 25], vocabulary=40
    )
    expected = []
    for a, left_set in left.items():
        ranked = sorted(
            (-jaccard(left_set, right_set), b)
            for b, right_set in right.items()
            if left_set & right_set
        )
        expected += [
            (a, rank, b, float(-score)) for rank, (score, b) in enumerate(ranked[:3], 1)
        ]

    result_df = find_top_k_similar(make_sets_df(spark, left, right), 3)

    assert (
        to_sorted_tuples(result_df, "left_id", "rank", "right_id", "similarity")
        == expected
    )


def test_banded_candidates_scale_linearly_with_title_count(spark):
    def count_candidates(num_titles):
        rng = random.Random(num_titles)
        left = {index: rng.sample(range(500), 12) for index in range(num_titles // 2)}
        right = {
            index: left[index][1:] if index % 10 == 0 else rng.sample(range(500), 12)
            for index in left
        }
        return generate_banded_candidates(
            make_sets_df(spark, left, right), Fraction(3, 4)
        ).count()

    assert 400 <= count_candidates(8_000) < 2.5 * count_candidates(4_000) < 600


def test_substitutes_for_large_feature_sets_are_near_optimal_and_scale_linearly(spark):
    def make_products(count):
        left, right = np.random.default_rng(count).integers(0, 5, (2, count // 2, 11))
        sides = [
            {index: 100 + 10 * np.arange(11) + row for index, row in enumerate(side)}
            for side in (left, right)
        ]
        return make_sets_df(spark, *sides), (left[:, None] == right).sum(axis=2)

    (small_df, _), (large_df, overlaps), facet = (
        make_products(2_000),
        make_products(4_000),
        "left(element, 2)",
    )
    total_similarity = (
        find_top_k_similar(large_df, 5, facet).groupBy().sum("similarity").first()[0]
    )

    assert total_similarity >= 0.95 * np.sort(overlaps / (22 - overlaps))[:, -5:].sum()
    assert (
        generate_forest_candidates(large_df, 5, facet).count()
        < 2.5 * generate_forest_candidates(small_df, 5, facet).count()
    )


@pytest.mark.parametrize("messy", [True, False], ids=["messy", "sample"])
def test_substitute_products_returns_all_ranks_with_near_optimal_similarity(
    spark, samples, tmp_path, messy
):
    data_dir = write_messy_shop(tmp_path) if messy else samples / "sf0.01"
    rows = run_sql(
        data_dir, load_query_sql("reports", "best_possible_substitutes")
    ).to_pylist()
    optimal = {(row["id"], row["rank"]): row["similarity"] for row in rows}

    actual = {
        (row.id, row.rank): row.similarity
        for row in substitute_products(spark, str(data_dir)).collect()
    }

    assert actual.keys() == optimal.keys() and all(
        actual[key] <= optimal[key] for key in optimal
    )
    assert sum(actual.values()) >= 0.999 * sum(optimal.values())


def test_connected_components_on_long_shuffled_path_and_star_graph(spark):
    path = random.Random(3).sample(range(1000, 1300), 300)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(-5, 40)), (500, 500)]

    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))

    assert to_sorted_tuples(components_df) == sorted(
        [(node, -5) for node in [*range(-5, 40), 99]] + [(node, 1000) for node in path]
    )
