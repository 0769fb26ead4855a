"""Helpers for building test inputs and comparing results. All test products, categories and addresses are synthetic."""

import math
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwright.sources.catalog_store import CatalogStore
from shelfwright.sources.store import Store, Version
from shelfwright.sources.tables import TABLE_SCHEMAS

Record = dict[str, Any]

TREE = [
    ("1", "Root", ""),
    ("10", "Women", "1"),
    ("11", "Shoes", "10"),
    ("12", "", "11"),
    ("13", "Boots", "12"),
    ("20", "Sale", "1"),
    ("20", "Outlet", "1"),
    ("30", "", "1"),
    ("40", "Lost", "99"),
    ("50", "A", "51"),
    ("51", "B", "50"),
]


def day(day_of_month: int) -> date:
    """Return the given day in March 2025. March 3 is a Monday."""
    return date(2025, 3, day_of_month)


def make_feed_row(code: object, **cells: Any) -> Record:
    """Build a feed row with valid defaults, overridden by ``cells``."""
    defaults = {
        "summary": f"product {code}",
        "category": "11",
        "salePrice": "10",
        "listPrice": "20",
        "inventory": "5",
    }
    return {"productCode": None if code is None else str(code), **defaults, **cells}


def make_dated_row(feed_day: int, code: object, **cells: Any) -> Record:
    """Build a feed history row for the given day with valid defaults, overridden by ``cells``."""
    received_at = datetime(2025, 3, feed_day, 2, tzinfo=UTC)
    return {
        "feed_date": day(feed_day),
        "received_at": received_at,
        **make_feed_row(code, **cells),
    }


def make_stored_row(product_id: object, **fields: Any) -> Record:
    """Build a stored catalog row that is in stock by default."""
    return {
        "id": str(product_id),
        "title": "old",
        "availability": "IN_STOCK",
        "availableQuantity": 9,
        **fields,
    }


def make_category_rows(triples: Iterable[tuple]) -> list[Record]:
    """Build category records from (code, name, parent) triples."""
    return [dict(zip(("code", "name", "super_category"), triple)) for triple in triples]


def make_arrow_table(table_name: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with an input table's schema. The first column defaults to the 1-based row number."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [{schema.names[0]: position, **row} for position, row in enumerate(rows, 1)],
        schema,
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[Record]) -> DataFrame:
    """Build an input table with :func:`make_arrow_table` and return it as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_category_df(spark: SparkSession, triples: Iterable[tuple] = TREE) -> DataFrame:
    """Build a category feed DataFrame from (code, name, parent) triples."""
    return frame(spark, "category_feed", make_category_rows(triples))


def write_tables(folder: Path, **tables: Iterable[Record]) -> Path:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def bootstrap_store(
    spark: SparkSession, folder: Path, initial_rows: Iterable[Record]
) -> CatalogStore:
    """Create a catalog store in the ``store`` subfolder with the given rows as its first version."""
    pq.write_table(
        make_arrow_table("stored_catalog", initial_rows), folder / "stored.parquet"
    )
    store = CatalogStore(spark, str(folder / "store"))
    store.adopt(str(folder / "stored.parquet"))
    return store


@contextmanager
def failing_commit(store: Store, version: int, after: bool = False) -> Iterator[None]:
    """Inject a ConnectionError just before the store commits ``version``, or just after if ``after`` is set."""
    original_commit = store.commit

    def commit_with_failure(draft: Version) -> Version:
        if draft.number != version:
            return original_commit(draft)
        if after:
            original_commit(draft)
        raise ConnectionError("made-up outage")

    with mock.patch.object(store, "commit", commit_with_failure):
        yield


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with a view for each input table in the folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting the given SQL expressions."""
    return sorted(
        (tuple(row) for row in df.selectExpr(*columns or "*").collect()),
        key=_nulls_first_key,
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(_to_hashable(row) for row in arrow_table.to_pylist())


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    return value


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that rows, duplicate counts, column names and column order match, ignoring row order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs. They are unset on exit, so use only keys that are not already set."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def written_frames(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that is written or checkpointed inside the block."""
    df_class, captured_dfs = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def make_spy(method: Callable) -> Callable:
        return lambda df: captured_dfs.append(df) or method(df)

    with mock.patch.multiple(
        df_class, write=property(make_spy(write)), checkpoint=make_spy(checkpoint)
    ):
        yield captured_dfs


def get_shuffled_columns(dfs: Iterable[DataFrame]) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle exchange in the DataFrames' physical plans."""
    shuffle_schemas = []
    nodes = [df._jdf.queryExecution().executedPlan() for df in dfs]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            shuffle_schemas.append(
                {
                    field.name(): field.dataType().catalogString()
                    for field in node.schema().fields()
                }
            )
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffle_schemas


def measure_peak_bytes(func: Callable[[], Any]) -> int:
    """Return the peak bytes allocated by Python and NumPy while running ``func``, including its result."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
