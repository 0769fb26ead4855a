"""Tests that each query with reference SQL matches it exactly and avoids physical operators that scale poorly."""

from collections.abc import Iterator
from importlib.resources import files
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from shelfwright.registry import PACKAGES, get_package_queries
from shelfwright.sql import load_query_sql
from tests.messy_shop import write_messy_shop
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    pytest.param(package, name, id=name)
    for package in PACKAGES
    for name in get_package_queries(package)
    if (files(f"shelfwright.{package}") / "sql" / f"{name}.sql").is_file()
]
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["messy", "sample"])
def shop(request, samples, tmp_path_factory) -> Path:
    return (
        write_messy_shop(tmp_path_factory.mktemp("shop"))
        if request.param == "messy"
        else samples / "sf0.01"
    )


@pytest.fixture
def computed(spark) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written or checkpointed during the test, since the result's plan omits their lineage."""
    df_class, captured_dfs = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def make_spy(method):
        return lambda df: captured_dfs.append(df) or method(df)

    with mock.patch.multiple(
        df_class, write=property(make_spy(write)), checkpoint=make_spy(checkpoint)
    ):
        yield captured_dfs


@pytest.mark.parametrize(("package", "name"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, shop, computed, package, name):
    result_df = get_package_queries(package)[name](spark, str(shop))
    expected = run_sql(shop, load_query_sql(package, name))

    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in (*computed, result_df)
    )
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plans]
