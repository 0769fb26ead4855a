"""Merge incoming products into the stored catalog.

Each key that is stored or has a valid incoming row gets one ``action``:

- ``inserted`` or ``replaced``: the first valid incoming row supplies the whole product, overwriting any stored values.
- ``held``: the key appears only in invalid rows, so the product is still listed and is left unchanged.
- ``delisted``: the key is missing from a full feed. The product is retained and marked out of stock.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells, records
from shelfwright.functions.quoting import quote_all
from shelfwright.operators import mapping
from shelfwright.operators.catalog import (
    deduplicate_catalog,
    product_struct,
    with_product_key,
)
from shelfwright.operators.feed import source_location
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.ranking import deduplicate_by_key
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions

_MERGE_ACTION_SQL = """case when incoming is null then if(mentions > 0, 'held', 'delisted')
                  else if(stored is null, 'inserted', 'replaced') end"""


def match_by_product_key(
    catalog: DataFrame,
    stored_struct: Column,
    updates: DataFrame,
    incoming_columns: Sequence[str],
) -> DataFrame:
    """Return one row per ``product_key`` with its ``action`` and the ``stored`` and ``incoming`` structs.

    Both sides are deduplicated and matched by one aggregation over their union. This takes a single shuffle,
    and partial aggregation first reduces each key to one row per task.

    Args:
        catalog: The stored catalog.
        stored_struct: The struct to select from each key's first stored row.
        updates: Incoming rows, with ``product_key``, ``line_no`` and the ``good`` validity flag.
        incoming_columns: The columns to select from each key's first valid incoming row.
    """
    stored = with_product_key(catalog).select(
        "product_key", "row_no", stored_struct.alias("stored")
    )
    incoming = updates.selectExpr(
        "product_key",
        "if(good, line_no, null) as line_no",
        f"if(good, struct({quote_all(incoming_columns)}), null) as incoming",
        "good",
    )
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .where("product_key is not null")
        .groupBy("product_key")
        .agg(
            F.expr("min_by(stored, row_no) as stored"),
            F.expr("min_by(incoming, line_no) as incoming"),
            F.expr("count(good) as mentions"),
        )
        .where("stored is not null or incoming is not null")
        .selectExpr(
            "product_key", "stored", "incoming", f"{_MERGE_ACTION_SQL} as action"
        )
    )


def resolve_merged_products(
    matched: DataFrame, options: MappingOptions, *extra_exprs: str
) -> DataFrame:
    """Build ``product`` from ``incoming``, falling back to ``stored``, and select the SQL ``extra_exprs`` with it."""
    flattened = matched.selectExpr(
        "incoming.*", "stored as _stored", f"struct({', '.join(extra_exprs)}) as _kept"
    )
    incoming_product = mapping.product(options, replacing="_stored")
    merged_product = F.when(
        F.expr("product_key is null"), records.normalize_product("_stored")
    ).otherwise(incoming_product)
    return flattened.select(merged_product.alias("product"), "_kept.*")


def merge_feed(
    catalog: DataFrame,
    validated_feed: DataFrame,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Merge a full, validated feed into the catalog.

    Returns ``product``, ``action``, ``previous_availability`` and the :func:`source_location` fields of the loaded row.
    """
    feed_with_location = validated_feed.withColumn(
        "_place", source_location(validated_feed)
    )
    matched = match_by_product_key(
        catalog,
        product_struct(),
        feed_with_location,
        [*mapping.mapping_input_columns(options), "_place"],
    )
    location_exprs = [
        f"incoming._place.{name} as {name}" for name in ("source_file", "line_no")
    ]
    merged = resolve_merged_products(
        matched,
        options,
        "action",
        "stored.availability as previous_availability",
        *location_exprs,
    )
    return merged.withColumn(
        "product", records.delisted("product", when="action = 'delisted'")
    )


def merge_records(
    catalog: DataFrame, updates: DataFrame, is_deduplicated: bool = False
) -> DataFrame:
    """Upsert a partial set of nested records into the catalog, returning ``product`` and ``action``.

    ``updates`` is as for :func:`match_by_product_key`, with each record in ``product``. Absence from a partial set
    does not imply delisting, so all other products are ``kept``. If ``is_deduplicated``, the catalog already has one
    row per key, so its products are only matched against the incoming keys, without being sorted or regrouped.
    """
    if is_deduplicated:
        stored = with_product_key(catalog).select(
            "product_key", product_struct().alias("product")
        )
        incoming = updates.where("good").select("product_key", "line_no", "product")
        keys = materialize_with_stats(incoming.select("product_key").distinct())
        replaced = lookup(stored, keys, "product_key", "left_semi").selectExpr(
            "product_key", "'replaced' as action"
        )
        upserts = deduplicate_by_key(incoming, ["product_key"], "line_no").join(
            replaced, "product_key", "left"
        )
        unchanged = lookup(stored, keys, "product_key", "left_anti").selectExpr(
            "product", "'kept' as action"
        )
        merged = unchanged.unionByName(
            upserts.selectExpr("product", "coalesce(action, 'inserted') as action")
        )
    else:
        merged = match_by_product_key(
            catalog, product_struct(), updates, ["product"]
        ).selectExpr(
            "coalesce(incoming.product, stored) as product",
            "if(incoming is null, 'kept', action) as action",
        )
    return merged.withColumn("product", records.normalize_product("product"))


def delist_missing(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored products missing from the feed, marked out of stock and otherwise unchanged.

    Missing keys are identified from the key columns alone, so wide rows are shuffled only for those keys.
    """
    missing_keys = (
        reconcile_keys(catalog, feed)
        .where("presence = 'stored_only'")
        .selectExpr("id as product_key")
    )
    missing_rows = lookup(
        with_product_key(catalog),
        materialize_with_stats(missing_keys),
        "product_key",
        "left_semi",
    )
    return (
        deduplicate_catalog(missing_rows, stored=product_struct())
        .withColumn("product", records.normalize_product("stored"))
        .withColumn("product", records.delisted("product"))
        .select("product.*")
    )


def reconcile_keys(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Return, for each key (``id``), which sides contain it and its row count and first position on each side."""
    stored_keys = catalog.select(cells.parse_integer("id").alias("id"), "row_no")
    feed_keys = feed.select(cells.parse_integer("productCode").alias("id"), "line_no")
    presence = "case when count(line_no) = 0 then 'stored_only' when count(row_no) = 0 then 'feed_only' else 'both' end"
    return (
        stored_keys.unionByName(feed_keys, allowMissingColumns=True)
        .where("id is not null")
        .groupBy("id")
        .agg(
            F.expr(f"{presence} as presence"),
            F.expr("count(row_no) as stored_rows"),
            F.expr("count(line_no) as feed_rows"),
            F.expr("min(row_no) as row_no"),
            F.expr("min(line_no) as line_no"),
        )
    )
