"""Readers for a shop's input tables, each stored as a Parquet file or directory under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType, TimestampType

from shelfwright.options import LIST_SETTINGS
from shelfwright.schema import (
    CATALOG_SCHEMA,
    CATEGORY_COLUMNS,
    FEED_COLUMNS,
    LONG,
    STRING,
    struct_type,
)
from shelfwright.session import stream_reader

_CATEGORIES = struct_type(line_no=LONG, **dict.fromkeys(CATEGORY_COLUMNS, STRING))

# ``line_no`` and ``row_no`` give a row's position in its source. Conflicts resolve to the row with the lowest value.
TABLE_SCHEMAS = {
    "category_feed": _CATEGORIES,
    "prior_categories": _CATEGORIES,
    "product_feed": struct_type(line_no=LONG, **dict.fromkeys(FEED_COLUMNS, STRING)),
    "feed_history": struct_type(
        line_no=LONG,
        feed_date=DateType(),
        received_at=TimestampType(),
        **dict.fromkeys(FEED_COLUMNS, STRING),
    ),
    "feed_files": struct_type(
        file_id=LONG, kind=STRING, file_name=STRING, content=STRING
    ),
    "stored_catalog": StructType([*struct_type(row_no=LONG), *CATALOG_SCHEMA]),
    "product_json": struct_type(line_no=LONG, payload=STRING),
    "mapping_profiles": struct_type(
        profile=STRING, **dict.fromkeys(LIST_SETTINGS, STRING)
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables under ``folder``. ``tables["product_feed"]`` reads a table with its declared schema."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
        return (
            stream_reader(self.spark)
            .schema(TABLE_SCHEMAS[name])
            .parquet(f"{self.folder}/{{{name}.parquet}}")
        )
