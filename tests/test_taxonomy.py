"""Tests for category tree resolution, including deep hierarchies, cycles and orphans."""

import pytest

from shelfwright.operators.taxonomy import (
    diagnose_tree,
    resolve_departments,
    resolve_tree,
    with_breadcrumbs,
)
from shelfwright.options import MappingOptions
from shelfwright.session import BROADCAST_BYTES
from tests.support import frame, settings, make_category_df, to_sorted_tuples

BREADCRUMBS = [
    ("13", "20", ["Women > Shoes > Boots"]),
    ("", "20,10", ["Sale", "Women"]),
    (None, "10", ["Women"]),
    ("20,11,20", "", ["Sale", "Women > Shoes", "Sale"]),
    ("30", "", [""]),
    ("", None, None),
    ("10, 11", "", None),
    ("10,", "", None),
    ("1", "", None),
    ("40", "10", None),
    ("10,50", "", None),
]


def test_paths_exclude_blank_names_and_root(spark, either_join):
    assert to_sorted_tuples(
        resolve_tree(make_category_df(spark)).frame,
        "code",
        "path",
        "depth",
        "department",
    ) == [
        ("1", None, None, None),
        ("10", "Women", 1, "10"),
        ("11", "Women > Shoes", 2, "10"),
        ("12", "Women > Shoes", 3, "10"),
        ("13", "Women > Shoes > Boots", 4, "10"),
        ("20", "Sale", 1, "20"),
        ("30", "", 1, "30"),
        ("40", None, None, None),
        ("50", None, None, None),
        ("51", None, None, None),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000000", "-1"], ids=["few lists", "too many lists"]
)
def test_adds_one_breadcrumb_per_category_code(spark, broadcast_bytes):
    tree = resolve_tree(make_category_df(spark))
    rows = [
        {"category": category, "categoryGallery": gallery}
        for category, gallery, _ in BREADCRUMBS
    ]
    feed_df = frame(spark, "product_feed", rows)

    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        actual = to_sorted_tuples(
            with_breadcrumbs(feed_df, tree), "line_no", "breadcrumbs"
        )

    assert [paths for _, paths in actual] == [paths for *_, paths in BREADCRUMBS]


def test_root_and_separator_are_configurable(spark):
    categories_df = make_category_df(spark, [("1", "A", "top"), ("2", "B", "1")])
    tree = resolve_tree(categories_df, MappingOptions(root_code="top", separator="'/"))
    assert to_sorted_tuples(tree.frame, "path") == [("A",), ("A'/B",)]


@pytest.mark.parametrize("depth", [2, 7, 8, 9, 65, 5000])
def test_resolves_departments_at_any_depth(spark, depth):
    chain = [
        (f"c{level}", "x", f"c{level - 1}" if level else "1") for level in range(depth)
    ]
    assert to_sorted_tuples(
        resolve_departments(make_category_df(spark, chain))
        .frame.groupBy("department")
        .count()
    ) == [("c0", depth)]


def test_diagnose_tree_distinguishes_long_cycles_from_orphaned_branches(
    spark, either_join
):
    cycle = [(f"c{index:02d}", "", f"c{(index + 1) % 11:02d}") for index in range(11)]
    cycle_descendants = [
        (f"b{index}", "", f"b{index - 1}" if index else "c05") for index in range(5)
    ]
    orphans = [
        (f"o{index}", "", f"o{index - 1}" if index else "gone") for index in range(16)
    ]

    diagnosis_df = diagnose_tree(
        make_category_df(
            spark, [*cycle, *cycle_descendants, *orphans, ("10", "Women", "1")]
        )
    )

    assert to_sorted_tuples(
        diagnosis_df.groupBy("reason", "cause_code", "break_code").count()
    ) == [
        (None, None, None, 1),
        ("below_cycle", "c00", "c00", 5),
        ("cycle", "c00", "c00", 11),
        ("orphan", "gone", "o0", 16),
    ]
