"""Tests for the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from shelfwright.llm import shingles
from shelfwright.llm.exchange import Exchange, ShuffleInput, PartitionState, pack_arrays
from shelfwright.llm.jaccard_join import JaccardJoin
from shelfwright.llm.voronoi import Sets, join_region
from tests.llm.corpus import make_edge_case_rows, generate_text, table, tokenize
from tests.support import to_multiset, measure_peak_bytes, to_sorted_tuples


def brute_force_components(rows):
    """Return each row's document ID, shingle count, connected component ID and link count."""
    shingle_sets = []
    for _, text in rows:
        words = tokenize(text)
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min(
            (rows[index][0] for index in members if rows[index][0] is not None),
            default=None,
        )
        for members in components
    ]
    return [
        (row[0], len(shingle_set), *rest)
        for row, shingle_set, *rest in zip(
            rows, shingle_sets, component_ids, link_counts
        )
    ]


def make_similar_texts():
    """Generate texts that exercise near-duplicate detection.

    Includes a chain of overlapping windows, a dense cluster, pairs at and just below
    the similarity threshold, copies with unique suffixes, and short texts.
    """
    rng = random.Random(7)
    unique_words = [f"u{i}" for i in range(400)]
    chain = [
        " ".join(unique_words[start : start + 60])
        for start in sorted(rng.sample(range(300), 70))
    ]
    cluster = []
    for _ in range(60):
        words = generate_text(5, 120).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = f"edit{rng.randrange(3)}"
        cluster.append(" ".join(words))
    borderline = [
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in zip("aabb", (14, 12, 14, 11))
    ]
    suffixed = [
        f"{generate_text(size, size)} {size}at{copy_id} {size}by{copy_id}"
        for size in (14, 40)
        for copy_id in range(4)
    ]
    return [
        *chain,
        *cluster,
        *borderline,
        *suffixed,
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        generate_text(1, 30),
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"task_sets": 25, "block_bytes": 8_000}],
    ids=["one task", "divided by Spark"],
)
def test_components_and_link_counts_are_exact(spark, limits):
    rows = [*enumerate(make_similar_texts()), *make_edge_case_rows()]

    actual = to_sorted_tuples(
        JaccardJoin(**limits).groups(table(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    )

    assert sorted(actual, key=repr) == sorted(brute_force_components(rows), key=repr)


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (5, generate_text(1, 90)),
        (3, generate_text(1, 91)),
        (3, generate_text(1, 91)),
        (None, generate_text(1, 90)),
        (7, None),
        (8, None),
    ]

    deduplicated_df = JaccardJoin().keep_one(table(spark, rows))

    assert to_multiset(deduplicated_df) == to_multiset(
        table(spark, [rows[1], *rows[4:]])
    )


def test_empty_table_has_no_groups(spark):
    assert JaccardJoin().groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_recursive_partitioning_finds_each_link_exactly_once(percent):
    starts = np.random.default_rng(percent).integers(0, 2_000, 600)
    sets = Sets(
        np.full(600, 100),
        [np.arange(start, start + 100, dtype=np.uint64) for start in starts],
    )
    overlap = np.maximum(100 - abs(starts[:, None] - starts), 0)
    expected = (100 * overlap >= percent * (200 - overlap)) & ~np.eye(600, dtype=bool)

    actual = np.zeros((600, 600), int)
    num_comparisons = 0
    for left_indices, right_indices, link_mask in join_region(
        sets, np.ones(600, bool), np.ones(600, bool), percent
    ):
        actual[np.ix_(left_indices, right_indices)] += link_mask
        num_comparisons += link_mask.size

    assert (actual == expected).all()
    assert percent == 50 or num_comparisons < 600 * 600 / 4


def test_shingling_large_block_has_bounded_peak_memory():
    rng = np.random.default_rng(6)
    num_docs = 2_000
    doc_length = 500
    words = rng.integers(0, 50_000, num_docs * doc_length, np.int32)
    words[-doc_length:] = words[:doc_length]
    payload = pack_arrays(
        rng.integers(1, 1 << 63, 50_000, np.uint64),
        words,
        np.full(num_docs, doc_length),
    )
    block = PartitionState(
        part=0,
        payload=payload,
        documents=[{"row_key": str(key), "doc_id": key} for key in range(num_docs)],
    )
    source_partitions, _, counts = shingles._emit_block_counts(5, Exchange(1), block)

    def build_set_rows():
        return list(
            shingles._build_set_rows(
                5, 80, block, ShuffleInput(0, source_partitions, [counts])
            )
        )

    assert measure_peak_bytes(
        lambda: shingles._emit_block_counts(5, Exchange(1), block)
    ) < 36 * len(words)
    assert measure_peak_bytes(build_set_rows) < 40 * len(words)
    assert {size for _, _, size, *_ in build_set_rows()} == {doc_length - 4}
    assert [doc_id for _, doc_id, _, digest, *_ in build_set_rows() if digest] == [
        0,
        num_docs - 1,
    ]
