"""Test report queries against hand-calculated results for a small sample dataset."""

import pytest

from shelfwright.registry import get_all_queries
from tests.support import (
    TREE,
    make_category_rows,
    make_dated_row,
    day,
    make_feed_row,
    make_stored_row,
    to_sorted_tuples,
    write_tables,
)

SHOES = "Women > Shoes"
BOOTS = "Women > Shoes > Boots"
IN, OUT = "IN_STOCK", "OUT_OF_STOCK"

FEED = [
    make_feed_row("007", summary="first", silhouette="Flat"),
    make_feed_row("+7", summary="second", inventory="0"),
    make_feed_row(8, category="13,20", salePrice="4.999", silhouette=" flat"),
    make_feed_row(9, category="40,50", inventory="many", silhouette="Flat"),
    make_feed_row("x", category="", categoryGallery="40", salePrice="$4", sizes="1:S,"),
]
COLOUR = {
    "key": "colour",
    "value": {
        "text": ["Red", "red boot"],
        "numbers": [2.0],
        "searchable": True,
        "indexable": True,
    },
}
STORED = [
    make_stored_row(
        7,
        title="Red boot",
        categories=[SHOES],
        attributes=[COLOUR],
        gtin="",
        priceInfo={"price": 10.0},
    ),
    make_stored_row("07", title="ignored repeat"),
    make_stored_row(9, categories=["Gone > Hats"], brands=["b"]),
    make_stored_row(
        "010",
        categories=["Gone > Hats", SHOES],
        tags=["t", "t", ""],
        availability="PREORDER",
    ),
    make_stored_row("keyless"),
]
EARLIER_TREE = [
    ("10", "Ladies", "1"),
    ("11", "Shoes", "10"),
    ("13", "Boots", "10"),
    ("20", "Sale", "1"),
    ("60", "Men", "1"),
]
HISTORY = [
    make_dated_row(3, 1, prod_categ="a"),
    make_dated_row(3, 2, inventory="0", category="20,20"),
    make_dated_row(4, 2, prod_categ="a"),
    make_dated_row(7, 1, salePrice="12"),
    make_dated_row(7, 2, salePrice="10.0"),
]

# Query name -> (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "dedupe_products": (
        "id line_no summary copies conflicts",
        [
            (7, 1, "first", 2, ["summary", "inventory", "silhouette"]),
            (8, 3, "product 8", 1, []),
            (9, 4, "product 9", 1, []),
        ],
    ),
    "align_snapshots": (
        "",
        [
            (7, "both", 2, 2, 1, 1),
            (8, "feed_only", 0, 1, None, 3),
            (9, "both", 1, 1, 3, 4),
            (10, "stored_only", 1, 0, 4, None),
        ],
    ),
    "delist_missing": (
        "id title tags sizes availability availableQuantity",
        [("010", "old", ["t", "t", ""], [], OUT, 0)],
    ),
    "feed_problems": (
        "line_no reason fatal",
        [
            (4, "bad_inventory", True),
            (4, "unresolved_category", True),
            (5, "bad_id", True),
            (5, "bad_price", True),
            (5, "bad_sizes", False),
            (5, "unresolved_category", True),
        ],
    ),
    "flatten_catalog_attributes": (
        "id attribute_no value_no text_value number_value",
        [(7, 1, 1, "Red", None), (7, 1, 2, "red boot", None), (7, 1, 3, None, 2.0)],
    ),
    "facet_counts": (
        "breadcrumb facet value products in_stock_products",
        [
            ("Gone > Hats", "tags", "t", 1, 0),
            (SHOES, "colour", "Red", 1, 1),
            (SHOES, "colour", "red boot", 1, 1),
            (SHOES, "tags", "t", 1, 0),
        ],
    ),
    "searchable_term_index": (
        "",
        [
            ("boot", 7, 1, 1, 1),
            ("old", 9, 1, 0, 2),
            ("old", 10, 1, 0, 2),
            ("red", 7, 1, 2, 1),
        ],
    ),
    "top_markdowns": (
        "breadcrumb rank id saving_cents",
        [("Sale", 1, 8, 1500), (SHOES, 1, 7, 1000), (BOOTS, 1, 8, 1500)],
    ),
    "catalog_change_set": (
        "",
        [
            (
                7,
                ["title", "description", "uri", "originalPrice", "availableQuantity"],
                10,
                10,
                9,
                5,
            )
        ],
    ),
    "refresh_preview_by_department": (
        "",
        [
            ("Gone", "delisted", 1, 9, 0),
            ("Gone", "held", 1, 9, 9),
            ("Women", "inserted", 1, 0, 5),
            ("Women", "replaced", 1, 9, 5),
        ],
    ),
    "fields_lost_on_refresh": ("", [(7, "gtin")]),
    "broken_category_impact": (
        "",
        [("cycle", "50", 1, 1, 0), ("missing", "99", 2, 1, 1)],
    ),
    "category_rollup": (
        "",
        [
            ("10", 2, 0, 2, 4.999, 10),
            ("11", 2, 1, 2, 4.999, 10),
            ("12", 1, 0, 1, 4.999, 4.999),
            ("13", 1, 1, 1, 4.999, 4.999),
            ("20", 1, 1, 1, 4.999, 4.999),
            ("30", 0, 0, 0, None, None),
        ],
    ),
    "ambiguous_breadcrumbs": ("", [("11", SHOES, 2, "11"), ("12", SHOES, 2, "11")]),
    "taxonomy_change_impact": (
        "",
        [
            (7, "changed", ["Ladies > Shoes"], [SHOES]),
            (8, "changed", ["Ladies > Boots", "Sale"], [BOOTS, "Sale"]),
        ],
    ),
    "stale_breadcrumbs": ("", [("Gone > Hats", 2, 1)]),
    "product_version_history": (
        "id version valid_to listed price availability",
        [
            (1, 1, day(4), True, 10, IN),
            (1, 2, day(7), False, 10, OUT),
            (1, 3, None, True, 12, IN),
            (2, 1, day(4), True, 10, OUT),
            (2, 2, None, True, 10, IN),
        ],
    ),
    "out_of_stock_spells": ("", [(1, day(4), day(7), 1, 1), (2, day(3), day(4), 1, 0)]),
    "catalog_completeness": (
        "",
        [("Gone", 2, 0, 2, 2, 2, 2, 2, 0), ("Women", 1, 0, 1, 1, 1, 0, 0, 0)],
    ),
    "attribute_spelling_variants": (
        "spelling products preferred",
        [(" flat", 1, "Flat"), ("Flat", 2, "Flat")],
    ),
    "approx_heavy_categories": ("", [("11", 4, 5), ("20", 1, 5)]),
}

# Larger results are checked on a representative subset: query name -> (filter condition, expected rows).
EXPECTED_WHERE = {
    "dedupe_categories": (
        "copies > 1 or code = '1'",
        [("1", 1, "Root", "", 1, False, False), ("20", 6, "Sale", "1", 2, True, False)],
    ),
    "category_ancestors": (
        "code in ('1', '13', '40', '50')",
        [
            ("13", "10", 3, "Women"),
            ("13", "11", 2, "Shoes"),
            ("13", "12", 1, ""),
            ("13", "13", 0, "Boots"),
        ],
    ),
    "taxonomy_changes": (
        "change != 'added' or code = '40'",
        [
            ("10", "renamed", "Ladies", "Women"),
            ("11", "inherited", "Ladies > Shoes", SHOES),
            ("13", "moved", "Ladies > Boots", BOOTS),
            ("40", "added", None, None),
            ("60", "removed", "Men", None),
        ],
    ),
    "feed_drift": (
        "column_name = 'prod_categ'",
        [
            (day(3), "prod_categ", 0.5, None),
            (day(4), "prod_categ", 0, 0.5),
            (day(7), "prod_categ", 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    tables = {
        "product_feed": FEED,
        "stored_catalog": STORED,
        "category_feed": make_category_rows(TREE),
        "prior_categories": make_category_rows(EARLIER_TREE),
        "feed_history": HISTORY,
    }
    return str(write_tables(tmp_path_factory.mktemp("tiny"), **tables))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        to_sorted_tuples(get_all_queries()[name](spark, shop), *columns.split())
        == expected_rows
    )


@pytest.mark.parametrize("name", EXPECTED_WHERE)
def test_filtered_query_returns_expected_rows(spark, shop, name):
    condition, expected_rows = EXPECTED_WHERE[name]
    assert (
        to_sorted_tuples(get_all_queries()[name](spark, shop).where(condition))
        == expected_rows
    )


def test_reports_invalid_values_duplicate_deliveries_and_retirement_candidates(
    spark, tmp_path
):
    feed_rows = [
        make_feed_row(1, salePrice="49,90", date_published="2024-02-29"),
        make_feed_row(2, inventory="12+", date_published="2023-02-29"),
        make_feed_row(3, listPrice="cheap", date_published="soon"),
    ]
    barcodes = ["96385074", "00000096385074", "96385075", "9638507", "4006381333931"]
    file_contents = [
        ("products", "a"),
        ("categories", "a"),
        ("products", "b"),
        ("products", "a"),
    ]
    write_tables(
        tmp_path,
        product_feed=feed_rows,
        stored_catalog=[
            make_stored_row(product_id, gtin=barcode)
            for product_id, barcode in enumerate(barcodes)
        ],
        feed_files=[
            {"kind": kind, "file_name": "f", "content": content}
            for kind, content in file_contents
        ],
        feed_history=[
            make_dated_row(feed_day, product_id)
            for feed_day, product_id in [(3, 1), (4, 2), (7, 3), (10, 3)]
        ],
    )

    def run_query(name, *columns):
        return to_sorted_tuples(get_all_queries()[name](spark, str(tmp_path)), *columns)

    assert run_query("repairable_cells", "written", "proposed") == [
        ("12+", "12"),
        ("49,90", "49.90"),
    ]
    assert run_query(
        "publication_times", "id", "coalesce(string(published_at), form)"
    ) == [
        (1, "2024-02-29 00:00:00"),
        (2, "impossible"),
        (3, "unknown"),
    ]
    expected_problems = ["shared", "shared", "bad_check_digit", "malformed"]
    assert run_query("gtin_problems", "id", "problem") == list(
        enumerate(expected_problems)
    )
    assert run_query("repeated_deliveries", "file_id", "first_file_id") == [(4, 1)]
    assert run_query("retirement_candidates") == [(1, day(3), day(3), 3)]
