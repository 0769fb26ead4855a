"""End-to-end CLI tests of the catalog lifecycle, using files on disk."""

import json

import pyarrow.parquet as pq

from shelfwright.cli import main
from shelfwright.schema import CATALOG_SCHEMA, CORE_COLUMNS
from shelfwright.sources.catalog_store import CATALOG_TABLE, CatalogStore
from shelfwright.sources.store import Table
from tests.support import (
    TREE,
    bootstrap_store,
    make_arrow_table,
    make_category_rows,
    make_dated_row,
    make_stored_row,
    to_sorted_tuples,
    write_tables,
)

CONFIG = "[OPTIONS]\ntags=colour\nattributes_key=\nattributes_indexable=\nattributes_searchable=\nmaterials=\n"


def test_catalog_lifecycle(spark, tmp_path, capsys):
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    header = ",".join([*CORE_COLUMNS, "colour"])
    (tmp_path / "good.csv").write_text(f"{header}\n2,Boot,,11,,5,6,7,,,,red\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n2,Boot,,12,,5,6,7,,,,red\n")
    (tmp_path / "tree.csv").write_text("code,name,super_category\n11,Shoes,1\n")
    (tmp_path / "mapping.ini").write_text(CONFIG)
    (tmp_path / "edits.json").write_text(
        '{"id": 3, "title": "first"}\n{"id": 3, "title": "second"}\n'
    )
    pq.write_table(
        make_arrow_table("stored_catalog", [make_stored_row(1)]).select(
            ["id", "title"]
        ),
        tmp_path / "old.parquet",
    )
    pq.write_table(
        make_arrow_table("feed_history", [make_dated_row(3, 8), make_dated_row(4, 9)]),
        tmp_path / "history.parquet",
    )

    def run_cli(command, *flags, **paths):
        path_args = [f"--{name}={tmp_path / path}" for name, path in paths.items()]
        return main([command, f"--catalog={store.location}", *flags, *path_args])

    refresh_paths = {"categories": "tree.csv", "config": "mapping.ini"}
    assert run_cli("adopt", table="old.parquet") == 0
    assert run_cli("refresh", products="bad.csv", **refresh_paths) == 1
    error_output = capsys.readouterr().err
    assert "unresolved_category: 1" in error_output
    assert (
        run_cli(
            "refresh", "--feed-date=2025-03-03", products="good.csv", **refresh_paths
        )
        == 0
    )
    assert run_cli("upsert", records="edits.json") == 0
    assert run_cli("backfill", history="history.parquet", categories="tree.csv") == 0
    assert to_sorted_tuples(store.catalog().where("availableQuantity > 0"), "id") == [
        ("9",)
    ]
    assert run_cli("rollback", "--feed-date=2025-03-03") == 0
    assert run_cli("export", output="export") == 0

    assert to_sorted_tuples(
        spark.read.json(str(tmp_path / "export")), "id", "title", "tags", "availability"
    ) == [
        ("1", "old", [], "OUT_OF_STOCK"),
        ("2", "Boot", ["red"], "IN_STOCK"),
        ("3", "first", [], None),
    ]
    capsys.readouterr()
    assert run_cli("versions") == 0
    assert [
        json.loads(line)["version"] for line in capsys.readouterr().out.splitlines()
    ] == [5, 4, 3, 2, 1]
    assert run_cli("housekeep") == 0
    housekeep_output = capsys.readouterr().out
    assert error_output.split()[-1] in housekeep_output.splitlines()
    assert "/data/catalog-" not in housekeep_output


def test_expose_points_view_at_latest_catalog_version(spark, tmp_path):
    store = bootstrap_store(spark, tmp_path, [make_stored_row(1)])
    expose_args = [
        "expose",
        f"--catalog={store.location}",
        "--view=default.shop_catalog",
    ]

    assert main(expose_args) == 0
    assert to_sorted_tuples(spark.table("shop_catalog"), "id") == [("1",)]
    store.commit(
        store.latest().successor({CATALOG_TABLE: Table(CATALOG_SCHEMA.jsonValue(), [])})
    )
    assert main(expose_args) == 0
    assert (
        spark.table("shop_catalog").count(),
        spark.table("shop_catalog").columns,
    ) == (0, CATALOG_SCHEMA.names)
    assert main(["expose", f"--catalog={tmp_path}/nowhere", "--view=nothing"]) == 1


def test_named_query_writes_result(spark, tmp_path):
    write_tables(tmp_path, category_feed=make_category_rows(TREE))

    assert (
        main(
            [
                "query",
                "unresolved_categories",
                f"--tables={tmp_path}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "code") == [
        ("40",),
        ("50",),
        ("51",),
    ]
