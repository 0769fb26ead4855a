"""Tests that streams match batch results for any arrival order and recover from crashes before or after a commit."""

import random
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwright.session import BROADCAST_BYTES
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    QUARANTINE_TABLE,
    CatalogStore,
)
from shelfwright.sources.store import Store
from shelfwright.sources.tables import Tables
from shelfwright.sql import load_query_sql
from shelfwright.streaming import catalog, monitors, queries, trends
from tests.messy_shop import write_messy_shop
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dated_row,
    day,
    failing_commit,
    run_sql,
    settings,
    make_category_df,
    to_sorted_tuples,
)

STREAMS = {
    "stream_catalog_refresh": catalog.keep_catalog_current,
    "stream_feed_problems": monitors.count_problems,
    "stream_feed_arrivals": lambda stream_df, _, store: monitors.monitor_deliveries(
        stream_df, store
    ),
    "stream_department_stock": trends.track_department_stock,
    "stream_product_changes": lambda stream_df, _, store: trends.track_product_changes(
        stream_df, store
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_messy_shop(tmp_path_factory.mktemp("shop"))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_out_of_order_rows_and_crashes(
    spark, shop, tmp_path, name
):
    history = pq.read_table(shop / "feed_history.parquet")
    arrival_order = random.Random(1).sample(range(history.num_rows), history.num_rows)
    landing_dir = tmp_path / "feed_history.parquet"
    landing_dir.mkdir()
    store = CatalogStore(spark, str(tmp_path / "store"))

    def run_with_commit_failure(**failure_options):
        stream_df = Tables(spark, str(tmp_path)).stream("feed_history")
        with failing_commit(store, **failure_options), pytest.raises(
            StreamingQueryException
        ):
            STREAMS[name](
                stream_df, Tables(spark, str(shop))["category_feed"], store
            ).awaitTermination()

    pq.write_table(history.take(arrival_order[0::3]), landing_dir / "0.parquet")
    run_with_commit_failure(version=1, after=True)
    pq.write_table(history.take(arrival_order[1::3]), landing_dir / "1.parquet")
    run_with_commit_failure(version=2)
    pq.write_table(history.take(arrival_order[2::3]), landing_dir / "2.parquet")
    (tmp_path / "category_feed.parquet").symlink_to(shop / "category_feed.parquet")
    result_df = getattr(queries, name)(spark, str(tmp_path), store.location)

    assert_same_rows(result_df, run_sql(shop, load_query_sql("streaming", name)))
    if name == "stream_catalog_refresh":
        bad_row_counts = run_sql(
            shop, load_query_sql("plans", "refresh_catalog_strict")
        )["bad_rows"].to_pylist()
        assert store.read(QUARANTINE_TABLE).count() == sum(bad_row_counts)


@pytest.mark.parametrize("name", ["stream_product_changes", "stream_department_stock"])
def test_late_feeds_rewrite_only_affected_partitions(spark, shop, tmp_path, name):
    history = pq.read_table(shop / "feed_history.parquet")
    (tmp_path / "feed_history.parquet").mkdir()
    (tmp_path / "category_feed.parquet").symlink_to(shop / "category_feed.parquet")
    store = Store(spark, str(tmp_path / "store"))

    for batch_index, days in enumerate([(3, 4, 9), (11,), (), (7,), (17,), (10,)]):
        batch = history.filter(
            [feed_date.day in days for feed_date in history["feed_date"].to_pylist()]
        )
        pq.write_table(
            batch, tmp_path / "feed_history.parquet" / f"{batch_index}.parquet"
        )
        result_df = getattr(queries, name)(spark, str(tmp_path), store.location)

    assert_same_rows(result_df, run_sql(shop, load_query_sql("streaming", name)))
    if name == "stream_product_changes":
        first_week_dirs = [
            store.version(number)
            .tables[trends.CHANGE_EVENTS_TABLE]
            .part(day(3))
            .folders
            for number in (3, 4, 6)
        ]
        assert first_week_dirs[0] != first_week_dirs[1] == first_week_dirs[2]


def deliver_and_track_reads(spark, base_dir, stream_name, rows):
    """Run a stream on new rows. Return its store and, per table, the number of pre-existing directories it read."""
    store = CatalogStore(spark, str(base_dir / "store"))
    landing_dir = base_dir / "feed_history.parquet"
    previous_version = store.latest()
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("feed_history", rows),
        landing_dir / f"{previous_version.number}.parquet",
    )
    with mock.patch.object(store, "rows", wraps=store.rows) as read_spy:
        STREAMS[stream_name](
            Tables(spark, str(base_dir)).stream("feed_history"),
            make_category_df(spark),
            store,
        ).awaitTermination()
    read_dirs = {
        path for call in read_spy.call_args_list for path in call.args[0].folders
    }
    return store, {
        name: count
        for name, table in previous_version.tables.items()
        if (count := len(read_dirs & set(table.folders)))
    }


def make_long_history():
    return [
        make_dated_row(feed_day, key, salePrice=str(feed_day), sizes="?")
        for feed_day in (3, 10, 17)
        for key in range(200)
    ]


def test_partial_feed_does_not_rewrite_catalog_or_delist_products(spark, tmp_path):
    deliver_and_track_reads(
        spark, tmp_path, "stream_catalog_refresh", make_long_history()
    )
    deliver_and_track_reads(
        spark, tmp_path, "stream_catalog_refresh", [make_dated_row(18, 1)]
    )
    store, read_counts = deliver_and_track_reads(
        spark, tmp_path, "stream_catalog_refresh", [make_dated_row(18, 2, line_no=2)]
    )

    assert (
        not read_counts
        and store.version(3).tables[CATALOG_TABLE]
        == store.version(2).tables[CATALOG_TABLE]
    )
    assert set(to_sorted_tuples(store.overview(), "price", "availability")) == {
        (17, "IN_STOCK")
    }
    assert len(store.compact().tables[catalog.PENDING_TABLE].part(day(18)).folders) == 1
    catalog.finalize_feeds(make_category_df(spark), store)
    assert to_sorted_tuples(
        store.overview().where("availability = 'IN_STOCK'"), "id"
    ) == [("1",), ("2",)]


@pytest.mark.parametrize(
    ("name", "touched"),
    [
        (
            "stream_feed_problems",
            {monitors.SEEN_LINES_TABLE: 1, monitors.TALLIES_TABLE: 1},
        ),
        (
            "stream_feed_arrivals",
            {monitors.SEEN_LINES_TABLE: 1, monitors.TALLIES_TABLE: 1},
        ),
        ("stream_product_changes", {trends.LAST_SEEN_TABLE: 1}),
    ],
)
def test_single_row_batch_reads_only_affected_partition(spark, tmp_path, name, touched):
    deliver_and_track_reads(spark, tmp_path, name, make_long_history())
    _, read_counts = deliver_and_track_reads(
        spark, tmp_path, name, [make_dated_row(17, 999, line_no=999, sizes="?")]
    )
    assert read_counts == touched


def test_running_stream_merges_delivery_sessions_when_late_row_fills_gap(
    spark, tmp_path
):
    landing_dir = tmp_path / "feed_history.parquet"
    store = Store(spark, str(tmp_path / "store"))
    landing_dir.mkdir()

    def write_row(minute):
        row = make_dated_row(3, minute, line_no=minute)
        row["received_at"] += timedelta(minutes=minute)
        pq.write_table(make_arrow_table("feed_history", [row]), tmp_path / "in-transit")
        (tmp_path / "in-transit").rename(landing_dir / f"{minute}.parquet")

    write_row(0)
    write_row(60)
    query = monitors.monitor_deliveries(
        Tables(spark, str(tmp_path)).stream("feed_history"), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(
            store.read(monitors.DELIVERIES_TABLE), "delivered_rows"
        ) == [(1,), (1,)]
        write_row(30)
        # The first call may return after a trigger that listed the directory before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert to_sorted_tuples(
            store.read(monitors.DELIVERIES_TABLE), "delivered_rows"
        ) == [(3,)]
    finally:
        query.stop()


def test_stream_joins_category_tree_too_large_to_broadcast(spark, shop):
    with settings(spark, {BROADCAST_BYTES: "-1"}):
        result_df = queries.stream_feed_problems(spark, str(shop))
    assert_same_rows(
        result_df, run_sql(shop, load_query_sql("streaming", "stream_feed_problems"))
    )


def test_every_csv_file_is_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    landing_dir.mkdir()
    csv_text = 'productCode,summary,salePrice,listPrice,inventory\n7,"two\nlines",1,2,3\n007,,1,2,0\nx,,1,2,3\n'

    (landing_dir / "a.csv").write_text(csv_text)
    with failing_commit(store, version=1, after=True), pytest.raises(
        StreamingQueryException
    ):
        catalog.ingest_csv(str(landing_dir), store).awaitTermination()
    (landing_dir / "b.csv").write_text(csv_text)
    with failing_commit(store, version=2), pytest.raises(StreamingQueryException):
        catalog.ingest_csv(str(landing_dir), store).awaitTermination()
    (landing_dir / "c.csv").write_text("inventory,productCode")
    catalog.ingest_csv(str(landing_dir), store).awaitTermination()

    file_name_expr = "right(file, 5)"
    assert to_sorted_tuples(
        store.read(catalog.FILES_TABLE), file_name_expr, "* except (file)"
    ) == [
        ("a.csv", 3, 2, 1, 1, 1),
        ("b.csv", 3, 2, 1, 1, 1),
        ("c.csv", 0, 0, 0, 0, 0),
    ]
    assert (
        to_sorted_tuples(store.read(catalog.STAGED_TABLE), "summary", "quantity")
        == [("", 0)] * 2 + [("two\nlines", 3)] * 2
    )
    assert to_sorted_tuples(
        store.read(QUARANTINE_TABLE), file_name_expr, "reasons"
    ) == [("a.csv", ["bad_id"]), ("b.csv", ["bad_id"])]
