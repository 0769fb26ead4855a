"""Parse, validate and deduplicate product feed rows.

A feed is a DataFrame of string columns plus ``line_no``: an integer, or a struct of ``file`` and ``record_no``. Nulls
are treated as ''. The *product key* is the integer value of the code, so '007' and '7' are the same product. A row is
valid (``good``) if its key and inventory are integers, both prices are numeric and all its category codes resolve.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.errors import CatalogError
from shelfwright.functions import cells
from shelfwright.functions.fields import MALFORMED_SIZES
from shelfwright.functions.quoting import quote
from shelfwright.functions.rules import matching_rule_names
from shelfwright.operators.lookup import MeasuredFrame, lookup, materialize_with_stats
from shelfwright.operators.ranking import deduplicate_by_key
from shelfwright.operators.taxonomy import with_breadcrumbs
from shelfwright.schema import FEED_COLUMNS

# In a feed archive, rows that match on these columns are duplicates.
ROW_KEY_COLUMNS = ("feed_date", "line_no")

TYPED_COLUMNS = ("product_key", "sale_price", "list_price", "quantity")
_VALIDATION_COLUMNS = (*TYPED_COLUMNS, "breadcrumbs", "good")

TYPING_RULES = {
    "bad_id": "product_key is null",
    "bad_inventory": "quantity is null",
    "bad_price": "sale_price is null or list_price is null",
}
FATAL_RULES = {**TYPING_RULES, "unresolved_category": "breadcrumbs is null"}
# A product with this warning still loads, but without its sizes.
WARNING_RULES = {"bad_sizes": MALFORMED_SIZES}
# The fatal rules as predicates on the ``reasons`` column of rejected rows.
HAS_REASON = {reason: f"array_contains(reasons, '{reason}')" for reason in FATAL_RULES}


def with_typed_columns(feed: DataFrame) -> DataFrame:
    """Replace null strings with '' and add the ``TYPED_COLUMNS``, which are null where parsing fails."""
    conflicting_columns = [
        column for column in feed.columns if column.lower() in _VALIDATION_COLUMNS
    ]
    if conflicting_columns:
        raise CatalogError(
            f"rename the feed columns {conflicting_columns}: the loader uses these names itself"
        )
    return feed.fillna("").withColumns(
        {
            "product_key": cells.parse_integer("productCode"),
            "sale_price": cells.parse_number("salePrice"),
            "list_price": cells.parse_number("listPrice"),
            "quantity": cells.parse_integer("inventory"),
        }
    )


def validate_feed(feed: DataFrame, category_tree: MeasuredFrame) -> DataFrame:
    """Add the typed columns, ``breadcrumbs`` and the ``good`` validity flag to every feed row."""
    is_valid = F.expr(f"not ({' or '.join(FATAL_RULES.values())})")
    return with_breadcrumbs(with_typed_columns(feed), category_tree).withColumn(
        "good", is_valid
    )


def bad_rows(validated_feed: DataFrame) -> DataFrame:
    """Return the rejected rows of a validated feed with their original columns, ``product_key`` and ``reasons``."""
    rejected = validated_feed.where("not good").withColumn(
        "reasons", matching_rule_names(FATAL_RULES)
    )
    return rejected.drop(
        *[column for column in _VALIDATION_COLUMNS if column != "product_key"]
    )


def source_location(feed: DataFrame) -> Column:
    """Build a row's lineage struct for the catalog: its ``source_file``, if any, and its ``line_no`` in the source."""
    if isinstance(feed.schema["line_no"].dataType, StructType):
        return F.expr(
            "struct(line_no.file as source_file, line_no.record_no as line_no)"
        )
    return F.expr("struct(string(null) as source_file, bigint(line_no) as line_no)")


def deduplicate_feed(
    feed: DataFrame, *columns: str, per: Sequence[str] = (), **derived: Column
) -> DataFrame:
    """Return the first row per product, with its key as ``id``, ``line_no``, ``columns`` and the ``derived`` columns.

    Rows without a key are dropped; other columns are not validated. ``per=["feed_date"]`` deduplicates within
    each feed of an archive. Derived columns are computed before the shuffle to keep the shuffled rows narrow.
    """
    expressions = {"id": cells.parse_integer("productCode"), **derived}
    keyed = feed.fillna("").withColumns(expressions).where("id is not null")
    projected = keyed.selectExpr(*map(quote, (*per, "line_no", *expressions, *columns)))
    return deduplicate_by_key(projected, [*per, "id"], "line_no")


def dedupe_products(
    feed: DataFrame, columns: Sequence[str] = ("summary", "salePrice", "inventory")
) -> DataFrame:
    """Return ``columns`` from each product's first row, its row count (``copies``) and its conflicting columns.

    Duplicates are detected from the key alone. Only their rows are shuffled and compared column by column.
    """
    conflict_rules = {
        name: f"min({quote(name)}) != max({quote(name)})"
        for name in FEED_COLUMNS
        if name != "productCode"
    }
    keyed = (
        feed.fillna("")
        .withColumn("id", cells.parse_integer("productCode"))
        .where("id is not null")
    )
    duplicate_keys = materialize_with_stats(
        keyed.groupBy("id").count().where("count > 1").select("id")
    )
    unique_rows = lookup(keyed, duplicate_keys, "id", "left_anti")
    return (
        lookup(keyed, duplicate_keys, "id", "left_semi")
        .groupBy("id")
        .agg(
            F.min_by(F.struct("line_no", *columns), "line_no").alias("kept"),
            F.expr("count(*) as copies"),
            matching_rule_names(conflict_rules).alias("conflicts"),
        )
        .select("id", "kept.*", "copies", "conflicts")
        .union(unique_rows.select("id", "line_no", *columns, F.lit(1), F.array()))
    )


def distinct_product_keys(feed: DataFrame) -> DataFrame:
    """Return the distinct ``product_key`` values in the feed, including those of invalid rows."""
    return (
        feed.select(cells.parse_integer("productCode").alias("product_key"))
        .dropna()
        .distinct()
    )
