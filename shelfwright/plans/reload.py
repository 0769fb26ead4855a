"""Reprocess the rows quarantined by a refresh after the category tree has been fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.errors import CatalogError
from shelfwright.operators import mapping
from shelfwright.operators.catalog import product_struct, with_product_key
from shelfwright.operators.feed import bad_rows, validate_feed, source_location
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.ranking import deduplicate_by_key
from shelfwright.operators.taxonomy import resolve_tree
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    QUARANTINE_TABLE,
    AUDIT_SCHEMA,
    CatalogStore,
    get_feed_metadata,
)
from shelfwright.sources.scratch import checkpoint
from shelfwright.sources.store import Version


def reload_quarantine(
    categories: DataFrame,
    store: CatalogStore,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> Version:
    """Revalidate quarantined rows against ``categories`` and load those that pass, without rereading the feed.

    Each newly valid row is upserted with the action 'released', unless an earlier line of the same feed was already
    loaded for that product. Rows that are still invalid stay quarantined with updated reasons. No products are
    delisted, and the reload is idempotent.
    """
    base_version = store.base_for_batch_job()
    if base_version.notes.get("job") not in ("refresh", "reload"):
        raise CatalogError(
            "the quarantine can only be reloaded directly after the refresh that filled it"
        )
    quarantined = store.read(QUARANTINE_TABLE, base_version).drop(
        "product_key", "reasons"
    )
    validated = checkpoint(
        validate_feed(quarantined, resolve_tree(categories, options))
    )

    catalog = with_product_key(store.read(CATALOG_TABLE, base_version))
    valid_rows = validated.where("good").select(
        *mapping.mapping_input_columns(options),
        source_location(quarantined).alias("_place")
    )
    valid_rows = materialize_with_stats(
        deduplicate_by_key(valid_rows, ["product_key"], "_place")
    )
    existing_products = lookup(
        catalog, valid_rows.select("product_key"), "product_key", "left_semi"
    ).select(
        "product_key",
        product_struct().alias("_stored"),
        F.struct("source_file", "line_no").alias("_loaded"),
    )
    candidates = valid_rows.frame.join(existing_products, "product_key", "left")
    upserts = materialize_with_stats(
        candidates.where("_loaded.line_no is null or _place < _loaded")
    )

    product_col = mapping.product(options, replacing="_stored").alias("product")
    upserted_products = upserts.frame.select(
        product_col, F.lit("released").alias("action"), "_place.*"
    )
    unchanged_rows = lookup(
        catalog, upserts.select("product_key"), "product_key", "left_anti"
    )
    unchanged_products = unchanged_rows.select(
        product_struct().alias("product"), *AUDIT_SCHEMA.names
    )
    tables = {
        CATALOG_TABLE: store.write_catalog(
            unchanged_products.unionByName(upserted_products, allowMissingColumns=True)
        ),
        QUARANTINE_TABLE: store.write(QUARANTINE_TABLE, bad_rows(validated)),
    }
    return store.commit(
        base_version.successor(tables, job="reload", **get_feed_metadata(base_version))
    )
