"""Build a catalog from dated feed rows that may arrive out of order, in arbitrary batches or more than once.

After any number of daily refreshes, a product's state is its latest valid feed row, and it is delisted if any
later feed omits it entirely. This depends only on which rows exist, not on load order. The catalog therefore
stores each product's lineage, so that late-arriving rows can be compared against it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.errors import CatalogError
from shelfwright.functions import cells
from shelfwright.functions.quoting import quote_all
from shelfwright.operators.calendar import FeedCalendar
from shelfwright.operators.catalog import product_struct
from shelfwright.operators.feed import ROW_KEY_COLUMNS, bad_rows, validate_feed
from shelfwright.operators.lookup import MeasuredFrame, exclude_matching_keys
from shelfwright.operators.mapping import mapping_input_columns, require_mapping_columns
from shelfwright.operators.merge import resolve_merged_products
from shelfwright.operators.ranking import deduplicate_by_key
from shelfwright.operators.taxonomy import resolve_tree
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.schema import CATALOG_SCHEMA
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    LINEAGE_SCHEMA,
    QUARANTINE_TABLE,
    CatalogStore,
)
from shelfwright.sources.scratch import checkpoint
from shelfwright.sources.store import Table, Version, create_empty_df


def replay(
    history: DataFrame,
    categories: DataFrame,
    store: CatalogStore,
    options: MappingOptions = DEFAULT_OPTIONS,
    feeds_per_commit: int = 31,
) -> Version:
    """Rebuild the catalog from a feed archive, quarantining invalid rows, and return the final version.

    Feeds that are already loaded are skipped, so an interrupted replay resumes from its last commit.
    """
    current = store.base_for_batch_job()
    batches = (FeedCalendar.of(history) - get_loaded_feeds(current)).in_groups_of(
        feeds_per_commit
    )
    if not batches and not current.number:
        # An empty archive still creates the catalog.
        batches = [FeedCalendar(())]
    tree = resolve_tree(categories, options)
    for feeds in batches:
        current = store.commit(
            prepare_incremental_merge(
                history.where(feeds.holds_feed()), feeds, tree, store, current, options
            )
        )
    return current


def prepare_incremental_merge(
    feed_rows: DataFrame,
    feeds: FeedCalendar,
    tree: MeasuredFrame,
    store: CatalogStore,
    base: Version,
    options: MappingOptions,
) -> Version:
    """Prepare a version that merges rows from ``feeds`` into ``base``. Partial feeds are allowed."""
    require_mapping_columns(feed_rows, options)
    calendar = get_loaded_feeds(base) | feeds
    validated_feed = checkpoint(validate_feed(feed_rows, tree))
    quarantine = _append_to_quarantine(validated_feed, feeds, store, base)
    if CATALOG_TABLE in base.tables:
        catalog = store.read(CATALOG_TABLE, base)
    else:
        catalog = create_empty_df(
            store.spark, StructType([*CATALOG_SCHEMA, *LINEAGE_SCHEMA])
        )
    products = _get_latest_products(
        catalog, validated_feed, store.rows(quarantine), calendar, options
    )
    feed_dates = calendar.as_text()
    tables = {
        CATALOG_TABLE: store.write_catalog(products),
        QUARANTINE_TABLE: quarantine,
    }
    return base.successor(
        tables,
        job="replay",
        feed_dates=feed_dates,
        feed_date=max(feed_dates, default=None),
    )


def get_loaded_feeds(version: Version) -> FeedCalendar:
    """Return the feeds that have been fully or partially loaded into this version's catalog."""
    if CATALOG_TABLE in version.tables and "feed_dates" not in version.notes:
        raise CatalogError(
            "this catalog does not record which feed each product came from; use backfill instead"
        )
    return FeedCalendar.parse(version.notes.get("feed_dates", []))


def _append_to_quarantine(
    validated_feed: DataFrame, feeds: FeedCalendar, store: CatalogStore, base: Version
) -> Table:
    """Append invalid rows to the quarantine table of ``base``, skipping rows it already contains."""
    new_rows = deduplicate_by_key(bad_rows(validated_feed), ROW_KEY_COLUMNS, "line_no")
    existing_table = base.tables.get(QUARANTINE_TABLE)
    if existing_table:
        new_rows = exclude_matching_keys(
            new_rows,
            store.rows(existing_table).where(feeds.holds_feed()),
            ROW_KEY_COLUMNS,
        )
    return store.write(QUARANTINE_TABLE, new_rows).appended_to(existing_table)


def _get_latest_products(
    catalog: DataFrame,
    validated_feed: DataFrame,
    quarantined: DataFrame,
    calendar: FeedCalendar,
    options: MappingOptions,
) -> DataFrame:
    """Return the latest ``product`` and its lineage per key, in one aggregation over stored, valid and invalid rows.

    After its last valid row, a product can only appear in invalid rows, so the quarantine table determines
    whether it was held or delisted.
    """
    stored = catalog.withColumn("stored", product_struct()).selectExpr(
        "bigint(id) as product_key", "stored", *LINEAGE_SCHEMA.names
    )
    incoming = validated_feed.where("good").selectExpr(
        "product_key",
        f"struct({quote_all(mapping_input_columns(options))}) as incoming",
        "feed_date as first_feed",
        "feed_date as last_feed",
        "line_no",
        "quantity as feed_quantity",
    )
    quarantined_keys = quarantined.where("product_key is not null").selectExpr(
        "product_key", "feed_date as held_on"
    )
    recency_sort_key = (
        "if(last_feed is null, null, struct(-unix_date(last_feed), line_no))"
    )
    latest = (
        stored.unionByName(incoming, allowMissingColumns=True)
        .unionByName(quarantined_keys, allowMissingColumns=True)
        .groupBy("product_key")
        .agg(
            F.expr(
                f"min_by(struct(stored, incoming, last_feed, line_no, feed_quantity), {recency_sort_key}) as best"
            ),
            F.expr("min(first_feed) as first_feed"),
            F.expr("collect_set(held_on) as held_on"),
        )
        .where("best is not null")
        .selectExpr("best.*", "first_feed", "held_on")
    )
    is_delisted = f"exists({calendar.sql}, day -> day > last_feed and not array_contains(held_on, day))"
    updated_product = F.col("product").withField(
        "availability", cells.availability("quantity")
    )
    return (
        resolve_merged_products(
            latest,
            options,
            *LINEAGE_SCHEMA.names,
            f"if({is_delisted}, 0, feed_quantity) as quantity",
        )
        .withColumn(
            "product", updated_product.withField("availableQuantity", F.col("quantity"))
        )
        .drop("quantity")
    )
