"""Tests for graph-based nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from shelfwright.llm import queries
from shelfwright.llm.documents import read_table
from shelfwright.llm.neighbours import NeighbourIndex
from tests.llm.corpus import table
from tests.support import to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_unseen_queries_have_high_recall_from_random_entry_points(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 12))
    query_vectors = rng.normal(size=(60, 12))
    vectors[:1_000] = vectors[0] + 0.01 * vectors[:1_000]
    query_vectors[:10] = vectors[0] + 0.01 * query_vectors[:10]
    cosines = (
        query_vectors
        @ vectors.T
        / np.outer(
            np.linalg.norm(query_vectors, axis=1), np.linalg.norm(vectors, axis=1)
        )
    )

    index = NeighbourIndex.build(
        table(spark, enumerate(vectors), VECTOR_SCHEMA), degree=12, part_values=12_000
    )
    actual = to_sorted_tuples(
        index.search(table(spark, enumerate(query_vectors), VECTOR_SCHEMA), width=24)
    )

    true_neighbours = np.argsort(-cosines)[:, :5]
    assert index.shape.parts == 3 and [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(60) for rank in range(1, 6)
    ]
    assert (
        np.mean(
            [vec_id in true_neighbours[query_id] for query_id, _, vec_id, _ in actual]
        )
        >= 0.95
    )
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[query_id, vec_id] for query_id, _, vec_id, _ in actual], 1e-12
    )


def test_production_settings_have_high_recall_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    ids, vectors = map(
        np.array,
        zip(
            *to_sorted_tuples(
                read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
            )
        ),
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_mask = ids % 50 == 0
    cosines = np.where(
        ids[query_mask, None] == ids, -np.inf, vectors[query_mask] @ vectors.T
    )
    true_neighbours = {
        (query_id, vec_id)
        for query_id, top_ids in zip(ids[query_mask], ids[np.argsort(-cosines)[:, :5]])
        for vec_id in top_ids
    }

    actual = to_sorted_tuples(
        queries.nearest_neighbours(spark, data_dir), "query_id", "vec_id"
    )

    assert len(actual) == len(true_neighbours) and len(
        true_neighbours.intersection(actual)
    ) >= 0.98 * len(true_neighbours)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, -10),
        (None, [1.0, 0.0]),
        *((vec_id, [1.0, 0.0]) for vec_id in range(10, 300)),
    ]
    rows += [
        (1, [0.0, 1e200]),
        (1, [0.0, 1e200]),
        (2, [3.0, 4.0]),
        (2, [-1.0, -1.0]),
        (5, [2.0]),
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)

    result_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.where("vec_id <= 1 or vec_id = 11"), 3, skip_own_id=True
    )

    assert to_sorted_tuples(result_df) == [
        (1, 1, 2, 0.8),
        (1, 2, 5, 0.0),
        (1, 3, 10, 0.0),
        (11, 1, 5, 1.0),
        (11, 2, 10, 1.0),
        (11, 3, 12, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_query_without_candidates_yields_no_rows(spark, rows):
    index = NeighbourIndex.build(table(spark, rows, VECTOR_SCHEMA))
    assert (
        index.search(
            table(spark, [(0, [1.0])], VECTOR_SCHEMA), skip_own_id=True
        ).count()
        == 0
    )
