"""Tests for the join and ranking operators that handle data skew and large tables."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.ranking import (
    deduplicate_by_key,
    compute_lower_medians,
    top_rows,
)
from shelfwright.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import assert_same_rows, settings, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    return spark.range(0, 6000, 1, 8).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then id % 700 end as key"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_check_uses_uncompressed_size(spark):
    compressible_df = spark.range(100).selectExpr(
        "id", "array(repeat('x', 10000)) as texts"
    )
    with settings(spark, {BROADCAST_BYTES: "500000"}):
        assert materialize_with_stats(compressible_df.select("id")).fits_broadcast
        assert not materialize_with_stats(compressible_df).fits_broadcast


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, either_join, how):
    lookup_df = spark.range(0, 500).selectExpr("id as key", "string(id) as label")
    assert_same_rows(
        lookup(skewed, materialize_with_stats(lookup_df), "key", how),
        skewed.join(lookup_df, "key", how),
    )


def test_large_lookup_uses_sort_merge_join_and_splits_hot_key(spark, skewed):
    large_table_conf = {
        BROADCAST_BYTES: "-1",
        ROWS_PER_TASK: "250",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        joined_df = lookup(
            skewed, materialize_with_stats(spark.range(500).toDF("key")), "key"
        )
        partition_sizes = [
            count
            for _, count in to_sorted_tuples(
                joined_df.where("key = 0").groupBy(F.spark_partition_id()).count()
            )
        ]

    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert max(partition_sizes) <= sum(partition_sizes) / 2


def test_groups_are_partially_aggregated_before_shuffle(skewed):
    assert "partial_min_by" in get_executed_plan(
        deduplicate_by_key(skewed, ["key"], "id")
    )
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_rows(skewed, ["key"], "id", 3)
    )


@pytest.mark.parametrize("kind", ["int", "string"])
def test_deduplicate_keeps_first_row_including_nulls(spark, kind):
    df = spark.sql(
        f"select col1 key, col2 place, {kind}(col3) value from values (1, 5, 8), (1, 2, null), (2, 9, 4)"
    )
    assert to_sorted_tuples(
        deduplicate_by_key(df, ["key"], "place"), "key", "place", "int(value)"
    ) == [(1, 2, None), (2, 9, 4)]


def test_medians_are_exact_beyond_sketch_accuracy(spark):
    rng = random.Random(1)
    groups = {
        f"of {size}": [rng.random() for _ in range(size)]
        for size in (1, 2, 5, 6, 4999, 200_000)
    }
    groups["ties"] = [1.0] * 30_000 + [2.0] * 30_000
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "k string, v double")

    expected = sorted(
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    )
    assert to_sorted_tuples(compute_lower_medians(df, "k", "v")) == expected
