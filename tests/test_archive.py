"""Test that backfill, rollback and replay produce the same catalogs as one daily refresh per feed."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfwright.errors import CatalogError, VersionNotFoundError
from shelfwright.plans.backfill import backfill, build_run_report
from shelfwright.plans.refresh import LENIENT, refresh
from shelfwright.plans.replay import replay
from shelfwright.plans.rollback import roll_back
from shelfwright.sources.catalog_store import (
    KEYLESS_TABLE,
    QUARANTINE_TABLE,
    CatalogStore,
)
from tests.support import (
    bootstrap_store,
    assert_same_rows,
    make_dated_row,
    day,
    failing_commit,
    frame,
    get_shuffled_columns,
    make_stored_row,
    make_category_df,
    to_sorted_tuples,
    written_frames,
)

DAYS = (3, 4, 7, 10)


@pytest.fixture(scope="module")
def history(spark):
    """Build four feeds with one product per combination of valid, invalid and absent. Every row is duplicated."""
    rows = [
        make_dated_row(
            feed_day, key, line_no=key, summary=f"day {feed_day}", salePrice=price
        )
        for key, prices in enumerate(product(["10", "bad", None], repeat=len(DAYS)))
        for feed_day, price in zip(DAYS, prices)
        if price
    ]
    return frame(spark, "feed_history", rows * 2)


@pytest.fixture(scope="module")
def daily(spark, history, tmp_path_factory):
    """Return the catalog snapshot after each daily refresh, keyed by day of the month."""
    store = CatalogStore(spark, str(tmp_path_factory.mktemp("daily")))
    feeds = {
        feed_day: history.where(F.col("feed_date") == day(feed_day))
        for feed_day in DAYS
    }
    return {
        n: store.catalog(
            refresh(feed_df, make_category_df(spark), store, safeguards=LENIENT)
        )
        for n, feed_df in feeds.items()
    }


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, str(tmp_path))


@pytest.mark.parametrize("feeds_per_pass", [2, 31])
def test_interrupted_backfill_resumes_and_supports_rollback_to_any_date(
    spark, history, daily, store, feeds_per_pass
):
    with failing_commit(store, version=2), pytest.raises(ConnectionError):
        backfill(history, make_category_df(spark), store, allow_bad_rows=True)

    runs = backfill(
        history,
        make_category_df(spark),
        store,
        allow_bad_rows=True,
        feeds_per_pass=feeds_per_pass,
    )

    assert [(run.feed_date.day, run.feed_rows, run.bad_rows) for run in runs] == [
        (n, 54, 27) for n in DAYS[1:]
    ]
    assert backfill(history, make_category_df(spark), store) == []
    for requested_day, expected_day in [(5, 4), (3, 3), (31, 10), (7, 7)]:
        roll_back(store, day(requested_day))
        assert_same_rows(store.catalog(), daily[expected_day])
    roll_back(store, day(1))
    assert store.catalog().isEmpty()


def test_strict_backfill_skips_feeds_with_bad_rows(spark, tmp_path):
    store = bootstrap_store(spark, tmp_path, [make_stored_row(1), make_stored_row("x")])
    rows = [
        make_dated_row(3, "x"),
        make_dated_row(4, 2),
        make_dated_row(5, 3),
        make_dated_row(5, 4, category="50"),
    ]

    runs = backfill(frame(spark, "feed_history", rows), make_category_df(spark), store)

    assert [run.reasons for run in runs] == [
        {"bad_id": 1},
        {},
        {"unresolved_category": 1},
    ]
    assert to_sorted_tuples(store.rows(runs[2].quarantine), "productCode") == [("4",)]
    assert to_sorted_tuples(build_run_report(runs, store)) == [
        (day(3), 1, 1, False, 2, 2),
        (day(4), 1, 0, True, 2, 1),
        (day(5), 2, 1, False, 2, 1),
    ]
    assert to_sorted_tuples(store.read(KEYLESS_TABLE), "id") == [("x",)]
    assert roll_back(store, day(3)).tables == store.version(1).tables


def test_backfill_shuffles_listings_once_after_aggregation(spark, history, tmp_path):
    store = bootstrap_store(spark, tmp_path, [make_stored_row(1)])

    with written_frames(spark) as written_dfs:
        backfill(history, make_category_df(spark), store, allow_bad_rows=True)

    shuffles = get_shuffled_columns(
        df for df in written_dfs if {"title", "feed"} <= {*df.columns}
    )
    listing_shuffles = [columns for columns in shuffles if "summary" in str(columns)]
    assert len(listing_shuffles) == 1
    assert not [
        name for name in listing_shuffles[0] if "feed" in name or "line" in name
    ]


def test_backfill_deduplicates_each_feed_to_first_valid_row_per_product(
    spark, tmp_path
):
    store = bootstrap_store(
        spark,
        tmp_path,
        [make_stored_row("01"), make_stored_row(1, title="second"), make_stored_row(2)],
    )
    rows = [
        make_dated_row(3, 1, salePrice=None),
        make_dated_row(3, 7, summary="bad", inventory="x"),
        make_dated_row(3, "007", summary="z"),
        *[make_dated_row(3, 7, summary="a")] * 50,
        make_dated_row(3, 8, line_no=None),
        make_dated_row(4, None),
        make_dated_row(5, 1, category=None),
        make_dated_row(5, 2, summary=None),
        make_dated_row(5, 7, summary="unplaced", line_no=None),
        make_dated_row(5, 7, summary="back"),
    ]

    runs = backfill(
        frame(spark, "feed_history", rows),
        make_category_df(spark),
        store,
        allow_bad_rows=True,
    )

    assert [
        to_sorted_tuples(store.catalog(run.version), "id", "title", "availableQuantity")
        for run in runs
    ] == [
        [("01", "old", 9), ("2", "old", 0), ("7", "z", 5)],
        [("01", "old", 0), ("2", "old", 0), ("7", "z", 0)],
        [("01", "old", 0), ("2", "", 5), ("7", "back", 5)],
    ]


def test_backfill_commits_no_version_when_all_feeds_are_rejected(spark, store):
    runs = backfill(
        frame(spark, "feed_history", [make_dated_row(3, "x")]),
        make_category_df(spark),
        store,
    )

    assert to_sorted_tuples(build_run_report(runs, store)) == [
        (day(3), 1, 1, False, 0, 0)
    ]
    assert store.latest().number == 0


def test_interrupted_replay_resumes_and_matches_daily_refresh(
    spark, history, daily, store
):
    with failing_commit(store, version=2), pytest.raises(ConnectionError):
        replay(history, make_category_df(spark), store, feeds_per_commit=2)
    assert_same_rows(store.catalog(), daily[4])

    final_version = replay(history, make_category_df(spark), store, feeds_per_commit=2)

    assert_same_rows(store.catalog(), daily[10])
    assert to_sorted_tuples(
        store.read(QUARANTINE_TABLE).groupBy("feed_date", "reasons").count()
    ) == [(day(feed_day), ["bad_price"], 27) for feed_day in DAYS]
    assert replay(history, make_category_df(spark), store) == final_version
    with pytest.raises(VersionNotFoundError, match="2025-03-07"):
        roll_back(store, day(8))


def test_replay_rejects_existing_catalog_without_feed_date(spark, history, tmp_path):
    with pytest.raises(CatalogError, match="backfill"):
        replay(
            history,
            make_category_df(spark),
            bootstrap_store(spark, tmp_path, [make_stored_row(1)]),
        )
