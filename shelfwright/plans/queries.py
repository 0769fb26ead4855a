"""Run the catalog jobs end to end on a directory of input tables.

Each job writes to a temporary store, leaving the inputs unmodified, and returns rows read back from that store.
"""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.operators.catalog import with_product_key
from shelfwright.operators.mapping import manual_fields
from shelfwright.operators.taxonomy import resolve_tree
from shelfwright.options import MappingOptions
from shelfwright.plans import fitting, reload
from shelfwright.plans.backfill import backfill, build_run_report
from shelfwright.plans.refresh import (
    LENIENT,
    prepare_refresh,
    refresh,
    refresh_from_files,
)
from shelfwright.plans.replay import replay
from shelfwright.plans.rollback import roll_back
from shelfwright.schema import CATALOG_FIELDS
from shelfwright.session import run_concurrently
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    OVERVIEW_COLUMNS,
    QUARANTINE_TABLE,
    CatalogStore,
)
from shelfwright.sources.file_archive import extract_files
from shelfwright.sources.scratch import create_scratch_dir
from shelfwright.sources.store import Store
from shelfwright.sources.tables import Tables


def _bootstrap_store(tables: Tables) -> CatalogStore:
    store = CatalogStore.temporary(tables.spark, "catalog")
    store.adopt(tables.location("stored_catalog"))
    return store


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored catalog from the input CSV files, quarantining invalid rows, and return the result."""
    tables = Tables(spark, data_dir)
    store = _bootstrap_store(tables)
    files = tables["feed_files"]
    products_path, categories_path = run_concurrently(
        spark,
        lambda: extract_files(files, "products"),
        lambda: extract_files(files, "categories"),
    )
    refresh_from_files(
        spark,
        products_path,
        categories_path,
        store.location,
        safeguards=replace(LENIENT, allow_no_files=True),
    )
    return store.overview()


def first_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the current feed, quarantining invalid rows, and return the new catalog."""
    tables = Tables(spark, data_dir)
    store = CatalogStore.temporary(spark, "catalog")
    refresh(tables["product_feed"], tables["category_feed"], store, safeguards=LENIENT)
    return store.overview()


def refresh_catalog_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate retrying a refresh that was interrupted before its commit, and return each product with its ``action``.

    The first attempt leaves orphaned files that no version references. Readers and the retry see only the old catalog.
    """
    tables = Tables(spark, data_dir)
    store = _bootstrap_store(tables)
    tree = resolve_tree(tables["category_feed"])
    prepare_refresh(tables["product_feed"], tree, store, safeguards=LENIENT)
    store.commit(
        prepare_refresh(tables["product_feed"], tree, store, safeguards=LENIENT)
    )
    return store.overview("action")


def refresh_keeping_manual_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh while preserving manually entered fields, and return each product with its ``action`` and those fields."""
    tables = Tables(spark, data_dir)
    options = MappingOptions(keep_manual_fields=True)
    store = _bootstrap_store(tables)
    refresh(tables["product_feed"], tables["category_feed"], store, options, LENIENT)
    return store.overview(
        "if(action = 'replaced', 'updated', action) as action", *manual_fields(options)
    )


def reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with the prior tree, reload with the current one, and return products with remaining quarantine counts."""
    tables = Tables(spark, data_dir)
    store = _bootstrap_store(tables)
    refresh(
        tables["product_feed"], tables["prior_categories"], store, safeguards=LENIENT
    )
    reload.reload_quarantine(tables["category_feed"], store)
    products = with_product_key(
        store.overview(
            "if(action in ('inserted', 'replaced'), 'loaded', action) as action"
        )
    )
    quarantine_counts = (
        store.read(QUARANTINE_TABLE)
        .groupBy("product_key")
        .agg(F.count("*").alias("waiting_rows"))
    )
    return (
        products.join(quarantine_counts, "product_key", "left")
        .fillna(0, ["waiting_rows"])
        .drop("product_key")
    )


def refresh_catalog_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived feeds in order, rejecting any feed with an invalid row, and return the run report."""
    tables = Tables(spark, data_dir)
    store = CatalogStore.temporary(spark, "catalog")
    return build_run_report(
        backfill(tables["feed_history"], tables["category_feed"], store), store
    )


def replay_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog from all archived feeds and return each product with its first and last source feed."""
    tables = Tables(spark, data_dir)
    store = CatalogStore.temporary(spark, "catalog")
    replay(tables["feed_history"], tables["category_feed"], store)
    return store.overview("first_feed", "last_feed")


def rollback_catalog(
    spark: SparkSession, data_dir: str, last_good_feed_date: date = date(2025, 3, 10)
) -> DataFrame:
    """Load all archived feeds, roll back those after ``last_good_feed_date``, and return the catalog."""
    tables = Tables(spark, data_dir)
    store = CatalogStore.temporary(spark, "catalog")
    backfill(
        tables["feed_history"], tables["category_feed"], store, allow_bad_rows=True
    )
    roll_back(store, last_good_feed_date)
    return store.overview()


def fit_catalog_to_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's tags, attributes and materials truncated to the field limits, with a ``changed`` flag."""
    store = Store.temporary(spark, "fitted")
    fitting.truncate_to_limits(Tables(spark, data_dir)["stored_catalog"], store)
    with_violations = store.read(fitting.FITTED_TABLE).join(
        store.read(fitting.BROKEN_RULES_TABLE), "id", "left"
    )
    return with_violations.selectExpr(
        "id", "tags", "attributes", "materials", "rules is not null as changed"
    )
