"""Tests for the daily catalog refresh: initial load, upserts, safeguards and failure recovery."""

import pytest

from shelfwright.errors import (
    FeedValidationError,
    IncompleteProductsError,
    MassDelistingError,
)
from shelfwright.plans.refresh import LENIENT, Safeguards, refresh, refresh_from_files
from shelfwright.schema import CATALOG_SCHEMA, FEED_COLUMNS
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    KEYLESS_TABLE,
    QUARANTINE_TABLE,
    CatalogStore,
)
from tests.support import (
    bootstrap_store,
    assert_same_rows,
    failing_commit,
    make_feed_row,
    frame,
    make_stored_row,
    make_category_df,
    to_sorted_tuples,
    written_frames,
)


def feed(spark, *rows):
    return frame(spark, "product_feed", rows), make_category_df(spark)


def stock(store):
    return to_sorted_tuples(
        store.read(CATALOG_TABLE),
        "id",
        "title",
        "availability",
        "availableQuantity",
        "action",
    )


def test_product_is_inserted_delisted_and_relisted(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))

    refresh(*feed(spark, make_feed_row(1)), store)
    assert stock(store) == [("1", "product 1", "IN_STOCK", 5, "inserted")]
    assert store.catalog().schema == CATALOG_SCHEMA

    refresh(*feed(spark), store)
    assert stock(store) == [("1", "product 1", "OUT_OF_STOCK", 0, "delisted")]

    refresh(*feed(spark, make_feed_row(1, summary="back", inventory="2")), store)
    assert stock(store) == [("1", "back", "IN_STOCK", 2, "replaced")]


def test_refresh_assigns_one_action_per_key_and_is_idempotent(
    spark, tmp_path, either_join
):
    stored_rows = [
        make_stored_row("007", gtin="1"),
        make_stored_row("003", gtin="2"),
        make_stored_row(3, title="second"),
    ]
    store = bootstrap_store(
        spark, tmp_path, [*stored_rows, make_stored_row(4), make_stored_row("x")]
    )
    inputs = feed(
        spark,
        make_feed_row(7, summary="", inventory="-1"),
        make_feed_row(4, salePrice=""),
        make_feed_row(5, summary="bad", category="40"),
        make_feed_row("+5", summary="z"),
        make_feed_row(5, summary="a"),
        make_feed_row(6, inventory="x", listPrice="x"),
        make_feed_row("x"),
    )

    first_version = refresh(*inputs, store, safeguards=LENIENT)

    assert stock(store) == [
        ("003", "old", "OUT_OF_STOCK", 0, "delisted"),
        ("4", "old", "IN_STOCK", 9, "held"),
        ("5", "z", "IN_STOCK", 5, "inserted"),
        ("7", "", "OUT_OF_STOCK", -1, "replaced"),
    ]
    assert to_sorted_tuples(store.catalog().where("gtin is not null"), "id") == [
        ("003",)
    ]
    assert [
        first_version.notes[name]
        for name in ("bad_rows", "inserted", "replaced", "held", "delisted")
    ] == [4, 1, 1, 1, 1]

    refresh(*inputs, store, safeguards=LENIENT)

    assert_same_rows(store.catalog(), store.catalog(first_version))
    assert to_sorted_tuples(store.read(KEYLESS_TABLE), "id", "reasons") == [
        ("x", ["bad_id"])
    ]
    assert to_sorted_tuples(store.read(QUARANTINE_TABLE), "productCode", "reasons") == [
        ("4", ["bad_price"]),
        ("5", ["unresolved_category"]),
        ("6", ["bad_inventory", "bad_price"]),
        ("x", ["bad_id"]),
    ]


def test_refresh_parses_each_input_file_once(spark, tmp_path):
    rows = [
        make_feed_row(1, salePrice=""),
        make_feed_row(1, summary=""),
        make_feed_row("01"),
        make_feed_row(""),
        {},
    ]
    lines = [
        FEED_COLUMNS,
        *([row.get(column, "") for column in FEED_COLUMNS] for row in rows),
    ]
    products_csv, categories_csv, catalog_dir = (
        tmp_path / name for name in ("products.csv", "categories.csv", "catalog")
    )
    products_csv.write_text("".join(",".join(line) + "\n" for line in lines))
    categories_csv.write_text("code,name,super_category\n11,Shoes,1\n11,Boots,1\n,,\n")

    with written_frames(spark) as written_dfs:
        version = refresh_from_files(
            spark,
            str(products_csv),
            str(categories_csv),
            str(catalog_dir),
            safeguards=LENIENT,
        )

    parsed_files = sorted(
        path.rpartition("/")[2] for df in written_dfs for path in df.inputFiles()
    )
    assert parsed_files == ["categories.csv", "products.csv"]
    catalog_df = CatalogStore(spark, str(catalog_dir)).read(CATALOG_TABLE)
    assert to_sorted_tuples(catalog_df, "id", "title", "categories", "line_no") == [
        ("1", "", ["Shoes"], 2)
    ]
    assert version.notes["bad_rows"] == 3


def test_feed_with_one_invalid_row_is_rejected_by_default(spark, tmp_path):
    store = bootstrap_store(spark, tmp_path, [make_stored_row(1)])

    with pytest.raises(FeedValidationError) as exc_info:
        refresh(
            *feed(
                spark, make_feed_row(2, sizes="only a warning"), make_feed_row("7.9")
            ),
            store
        )

    assert (exc_info.value.bad_rows, exc_info.value.reasons) == (1, {"bad_id": 1})
    assert to_sorted_tuples(
        spark.read.parquet(exc_info.value.report), "productCode"
    ) == [("7.9",)]
    assert store.latest().number == 1


def test_feed_exceeding_max_delisted_share_is_rejected(spark, tmp_path):
    store = bootstrap_store(
        spark,
        tmp_path,
        [
            make_stored_row(1),
            make_stored_row(2),
            make_stored_row(3, availability="OUT_OF_STOCK"),
        ],
    )

    with pytest.raises(MassDelistingError, match="1 of the 2"):
        refresh(
            *feed(spark, make_feed_row(1)),
            store,
            safeguards=Safeguards(max_delisted_share=0.49)
        )
    assert store.latest().number == 1


def test_catalog_missing_required_fields_is_not_committed(spark, tmp_path):
    store = bootstrap_store(
        spark,
        tmp_path,
        [make_stored_row(1, title=None), make_stored_row(2, images=[{"height": 1}])],
    )

    with pytest.raises(IncompleteProductsError) as exc_info:
        refresh(*feed(spark), store)

    assert exc_info.value.problems == {"missing_title": 1, "missing_image_uri": 1}
    assert store.latest().number == 1


def test_retry_ignores_uncommitted_files_from_failed_attempt(spark, tmp_path):
    store = bootstrap_store(spark, tmp_path, [make_stored_row(1)])
    inputs = feed(spark, make_feed_row(2), make_feed_row("x"))
    with failing_commit(store, version=2), pytest.raises(ConnectionError):
        refresh(*inputs, store, safeguards=LENIENT)
    orphan_files = list(tmp_path.glob("store/data/*/*.parquet"))
    for part_file in orphan_files:
        # Truncate the file to simulate a crash during the write.
        part_file.write_bytes(part_file.read_bytes()[:100])

    assert orphan_files
    assert to_sorted_tuples(store.catalog(), "id", "availability") == [
        ("1", "IN_STOCK")
    ]
    refresh(*inputs, store, safeguards=LENIENT)
    assert stock(store) == [
        ("1", "old", "OUT_OF_STOCK", 0, "delisted"),
        ("2", "product 2", "IN_STOCK", 5, "inserted"),
    ]
    assert store.read(QUARANTINE_TABLE).count() == 1
