"""Tests for preserving manual fields, reloading quarantined rows and truncating to limits."""

from shelfwright.plans import queries
from shelfwright.plans.fitting import (
    BROKEN_RULES_TABLE,
    FITTED_TABLE,
    truncate_to_limits,
)
from shelfwright.plans.refresh import LENIENT, refresh
from shelfwright.plans.reload import reload_quarantine
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    QUARANTINE_TABLE,
    CatalogStore,
)
from shelfwright.sources.store import Store
from tests.support import (
    TREE,
    to_multiset,
    make_category_rows,
    make_feed_row,
    frame,
    make_stored_row,
    make_category_df,
    to_sorted_tuples,
    write_tables,
)

REPAIRED_TREE = [*TREE, ("99", "Found", "1")]
FEED = [
    make_feed_row(1, category="40", summary="released first"),
    make_feed_row(1, summary="loaded second"),
    make_feed_row(2, summary="loaded first"),
    make_feed_row(2, category="40", summary="released second"),
    make_feed_row(3, category="40", summary="only released"),
    make_feed_row(4, category="40", inventory="?"),
    make_feed_row(4, category="50"),
]


def shop(folder, **tables):
    stored_rows = [
        make_stored_row("02", gtin="", brands=["b", "a"], rating={}),
        make_stored_row("04", gtin="4"),
        make_stored_row(5),
    ]
    category_tables = {
        "prior_categories": make_category_rows(TREE),
        "category_feed": make_category_rows(REPAIRED_TREE),
    }
    return str(
        write_tables(
            folder,
            **{
                "product_feed": FEED,
                "stored_catalog": stored_rows,
                **category_tables,
                **tables,
            }
        )
    )


def test_refresh_can_preserve_manual_fields(spark, tmp_path):
    result_df = queries.refresh_keeping_manual_fields(spark, shop(tmp_path))

    assert to_sorted_tuples(
        result_df, "id", "title", "action", "gtin", "brands", "rating"
    ) == [
        ("04", "old", "held", "4", [], None),
        ("1", "released first", "inserted", None, [], None),
        ("2", "loaded first", "updated", "", ["b", "a"], (None, None, [])),
        ("3", "only released", "inserted", None, [], None),
        ("5", "old", "delisted", None, [], None),
    ]


def test_reload_deduplicates_released_and_loaded_rows_by_line_number(spark, tmp_path):
    result_df = queries.reload_quarantine(spark, shop(tmp_path))

    assert to_sorted_tuples(
        result_df,
        "id",
        "title",
        "categories",
        "availableQuantity",
        "action",
        "waiting_rows",
    ) == [
        ("04", "old", [], 9, "held", 2),
        ("1", "released first", ["Found > Lost"], 5, "released", 0),
        ("2", "loaded first", ["Women > Shoes"], 5, "loaded", 0),
        ("3", "only released", ["Found > Lost"], 5, "released", 0),
        ("5", "old", [], 0, "delisted", 0),
    ]


def test_reload_is_idempotent(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    file_position_expr = (
        "struct(string(line_no div 2) as file, line_no % 2 as record_no) as line_no"
    )
    feed_df = frame(spark, "product_feed", FEED).selectExpr(
        "* except (line_no)", file_position_expr
    )
    refresh(feed_df, make_category_df(spark), store, safeguards=LENIENT)

    first_reload, second_reload = (
        reload_quarantine(make_category_df(spark, REPAIRED_TREE), store)
        for _ in range(2)
    )

    assert to_sorted_tuples(store.overview("action"), "id", "action") == [
        ("1", "released"),
        ("2", "inserted"),
        ("3", "released"),
    ]
    assert to_sorted_tuples(store.read(QUARANTINE_TABLE), "reasons") == [
        (["bad_inventory"],),
        (["unresolved_category"],),
    ]
    assert all(
        to_multiset(store.read(name, first_reload))
        == to_multiset(store.read(name, second_reload))
        for name in (CATALOG_TABLE, QUARANTINE_TABLE)
    )


def test_drops_overlong_elements_before_truncating_arrays(spark, tmp_path):
    oversized_value = {
        "text": [None, "", "x" * 257, *"é" * 401],
        "numbers": [None] * 401,
        "indexable": True,
    }
    valid_attributes = [
        {"key": "a b", "value": {}},
        {"key": "a_1", "value": {"indexable": True}},
        {"key": "k"},
        None,
    ]
    rows = [
        make_stored_row(
            1, tags=["x" * 1001, None, *"t" * 250], materials=["😀" * 128, "x" * 129]
        ),
        make_stored_row(2, attributes=[{"key": "key\n", "value": oversized_value}]),
        make_stored_row(3, attributes=valid_attributes),
    ]
    store = Store(spark, str(tmp_path))

    truncate_to_limits(frame(spark, "stored_catalog", rows), store)

    assert to_sorted_tuples(
        store.read(FITTED_TABLE), "id", "title", "tags", "materials", "attributes"
    ) == [
        ("1", "old", [None, *"t" * 249], ["😀" * 128], []),
        ("2", "old", [], [], [("key\n", ([*"é" * 400], [None] * 400, None, False))]),
        (
            "3",
            "old",
            [],
            [],
            [
                ("a b", ([], [], None, None)),
                ("a_1", ([], [], None, True)),
                ("k", None),
                None,
            ],
        ),
    ]
    assert to_sorted_tuples(store.read(BROKEN_RULES_TABLE)) == [
        ("1", ["tag_count", "tag_length", "material_length"]),
        (
            "2",
            [
                "attribute_key",
                "text_count",
                "text_empty",
                "text_length",
                "number_count",
            ],
        ),
    ]
