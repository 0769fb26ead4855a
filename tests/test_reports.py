"""Tests for report error bounds and exact thresholds, which the reference SQL comparison does not cover."""

from collections import defaultdict

import pytest

from shelfwright.reports import catalog_quality, feed_quality, history, queries
from shelfwright.schema import FEED_COLUMNS
from shelfwright.sql import with_shared_definitions
from tests.support import (
    make_dated_row,
    make_feed_row,
    frame,
    run_sql,
    make_stored_row,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def shop(samples):
    return samples / "sf0.1"


def run_reference_sql(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_definitions(sql)).to_pylist()
    ]


def test_cardinalities_are_within_five_percent(spark, shop):
    count_exprs = ", ".join(
        f"count(DISTINCT nullif({column}, '')) AS {column}" for column in FEED_COLUMNS
    )
    rows = run_reference_sql(
        shop, f"SELECT feed_date, {count_exprs} FROM feed_history GROUP BY feed_date"
    )
    expected = {
        (feed_date, column): count
        for feed_date, *counts in rows
        for column, count in zip(FEED_COLUMNS, counts)
    }

    actual = {
        row[:2]: row[2]
        for row in to_sorted_tuples(
            queries.approx_attribute_cardinality(spark, str(shop))
        )
    }

    assert actual == pytest.approx(expected, rel=0.05)
    assert 0 in actual.values()


def test_catalog_growth_is_within_three_percent(spark, shop):
    keys_by_date = defaultdict(set)
    for feed_date, key in run_reference_sql(
        shop, "SELECT feed_date, product_key FROM listings"
    ):
        keys_by_date[feed_date].add(key)

    actual = to_sorted_tuples(queries.approx_catalog_growth(spark, str(shop)))

    assert [row[0] for row in actual] == sorted(keys_by_date)
    cumulative_keys = set()
    for feed_date, feed_count, catalog_count, delisted_count in actual:
        cumulative_keys |= keys_by_date[feed_date]
        assert (feed_count, catalog_count) == pytest.approx(
            (len(keys_by_date[feed_date]), len(cumulative_keys)), rel=0.03
        )
        assert delisted_count == max(catalog_count - feed_count, 0)


def test_price_quantile_rank_error_is_within_one_percent(spark, shop):
    sql = """SELECT feed_date, department, list(sale_price) FROM listings JOIN tree ON code = codes[1]
             WHERE sale_price IS NOT NULL AND department IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in run_reference_sql(shop, sql)}

    actual = to_sorted_tuples(queries.approx_price_quantiles(spark, str(shop)))

    assert [row[:3] for row in actual] == [
        (*key, percentile)
        for key in sorted(groups)
        for percentile in (5, 25, 50, 75, 95)
    ]
    for feed_date, department, percentile, group_size, price in actual:
        prices = groups[feed_date, department]
        assert group_size == len(prices)
        assert price in prices
        assert (
            100 * sum(value < price for value in prices)
            <= (percentile + 1) * group_size
        )
        assert (
            100 * sum(value <= price for value in prices)
            >= (percentile - 1) * group_size
        )


def test_limit_rules_flag_only_values_exceeding_limit(spark):
    def make_attribute_fields(**value):
        return {"attributes": [{"key": "k", "value": value}]}

    def make_boundary_cases(excess):
        return {
            "tag_count": {"tags": [None] * (250 + excess)},
            "tag_length": {"tags": ["🧵" * (1000 + excess)]},
            "attribute_count": {"attributes": [None] * (200 + excess)},
            "attribute_key": {
                "attributes": [
                    {"key": "k_1" + "\n" * excess, "value": {"indexable": True}}
                ]
            },
            "text_count": make_attribute_fields(text=["x"] * (400 + excess)),
            "text_empty": make_attribute_fields(text=[" " * (1 - excess)]),
            "text_length": make_attribute_fields(text=["é" * (256 + excess)]),
            "number_count": make_attribute_fields(numbers=[1.0] * (400 + excess)),
            "material_count": {"materials": ["x"] * (20 + excess)},
            "material_length": {"materials": [" " * (128 + excess)]},
        }

    rows = [
        make_stored_row(f"{rule}+{excess}", **fields)
        for excess in (0, 1)
        for rule, fields in make_boundary_cases(excess).items()
    ]
    violations_df = catalog_quality.find_limit_violations(
        frame(spark, "stored_catalog", rows)
    )
    assert to_sorted_tuples(violations_df, "id", "rule") == sorted(
        (f"{rule}+1", rule) for rule in catalog_quality.LIMIT_RULES
    )


def test_mass_delisting_is_flagged_only_above_twenty_percent(spark):
    keys_by_day = {3: range(5), 4: range(4), 5: range(3), 6: ["no key"], 7: range(1)}
    rows = [
        make_dated_row(feed_day, key)
        for feed_day, keys in keys_by_day.items()
        for key in keys
    ]

    result_df = history.detect_mass_delisting(frame(spark, "feed_history", rows))

    assert to_sorted_tuples(result_df, "day(feed_date)", "* except (feed_date)") == [
        (3, 5, 5, 0, None, False),
        (4, 4, 0, 1, 0.2, False),
        (5, 3, 0, 1, 0.25, True),
        (6, 0, 0, 3, 1.0, True),
        (7, 1, 1, 0, None, False),
    ]


def test_price_outliers_differ_from_lower_median_by_more_than_8x(spark):
    prices = ["0", "0.99", "1", "8", "9", "64", "64.01"]
    feed_df = frame(
        spark,
        "product_feed",
        [make_feed_row(key, salePrice=price) for key, price in enumerate(prices)],
    )

    actual = to_sorted_tuples(
        feed_quality.find_price_outliers(feed_df), "price", "median_price", "direction"
    )

    assert actual == [(0, 8, "low"), (0.99, 8, "low"), (64.01, 8, "high")]


def test_profile_of_empty_feed_includes_every_column(spark):
    profile_df = feed_quality.profile_columns(frame(spark, "product_feed", []))
    assert to_sorted_tuples(profile_df) == sorted(
        (column, 0, 0, 0, 0, 0, None, 0) for column in FEED_COLUMNS
    )
