"""Read products from a stored catalog, which may contain dirty data from earlier loads and manual edits.

A stored catalog has the 32 catalog fields and a ``row_no``. It may contain duplicate or non-integer ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.functions import cells, records
from shelfwright.functions.quoting import quote, quote_all
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.ranking import deduplicate_by_key
from shelfwright.schema import CATALOG_FIELDS, CATALOG_SCHEMA


def product_struct() -> Column:
    """Return the 32 catalog fields as a single struct column."""
    return F.expr(f"struct({quote_all(CATALOG_FIELDS)})")


def with_product_key(catalog: DataFrame) -> DataFrame:
    """Add ``product_key``: ``id`` parsed as an integer, or null if parsing fails."""
    return catalog.withColumn("product_key", cells.parse_integer("id"))


def deduplicate_catalog(
    catalog: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Keep the first row per product, selecting ``product_key``, ``columns`` and the ``derived`` columns."""
    keyed_df = (
        with_product_key(catalog).withColumns(derived).where("product_key is not null")
    )
    projected_df = keyed_df.selectExpr(
        "product_key", "row_no", *map(quote, (*columns, *derived))
    )
    return deduplicate_by_key(projected_df, ["product_key"], "row_no").drop("row_no")


def get_invalid_id_rows(catalog: DataFrame) -> DataFrame:
    """Return rows whose id is not an integer and so can never match a feed, with a ``reasons`` column."""
    return catalog.where(cells.parse_integer("id").isNull()).selectExpr(
        "*", "array('bad_id') as reasons"
    )


def get_excluded_rows(catalog: DataFrame) -> DataFrame:
    """Return the ``row_no``, ``id`` and ``reason`` of rows excluded as 'bad_id' or 'repeated_id'."""
    keys_df = with_product_key(catalog).select("row_no", "id", "product_key")
    key_counts_df = keys_df.groupBy("product_key").agg(
        F.expr("min(row_no) as first_row"), F.expr("count(*) as copies")
    )
    return (
        lookup(
            keys_df,
            materialize_with_stats(key_counts_df.where("copies > 1").drop("copies")),
            "product_key",
        )
        .where("product_key is null or row_no > first_row")
        .selectExpr(
            "row_no", "id", "if(product_key is null, 'bad_id', 'repeated_id') as reason"
        )
    )


def conform_to_schema(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Conform a DataFrame to ``passthrough_columns`` followed by the 32 catalog fields, matched by name.

    Missing fields become null, and missing or null arrays become empty at any nesting depth.
    """
    conformed_df = df.to(
        StructType(
            [*(df.schema[column] for column in passthrough_columns), *CATALOG_SCHEMA]
        )
    )
    return (
        conformed_df.withColumn("product", product_struct())
        .withColumn("product", records.normalize_product("product"))
        .select(*passthrough_columns, "product.*")
    )
