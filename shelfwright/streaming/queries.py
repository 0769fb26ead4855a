"""Entry points that run each streaming job on a directory of input tables until all available data is processed.

Each returns the table that its job maintains. ``location`` is the store path; rerunning with the same path
resumes from the checkpoint and processes only new files. The default is a temporary store.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.sources.catalog_store import CatalogStore
from shelfwright.sources.file_archive import with_file_id, extract_files
from shelfwright.sources.scratch import create_scratch_dir
from shelfwright.sources.store import Store
from shelfwright.sources.tables import Tables
from shelfwright.streaming import catalog, monitors, trends


def stream_catalog_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the catalog from the feed stream and return it with each product's latest feed date."""
    tables = Tables(spark, data_dir)
    store = CatalogStore(spark, location or create_scratch_dir(spark, "catalog"))
    catalog.keep_catalog_current(
        tables.stream("feed_history"), tables["category_feed"], store
    ).awaitTermination()
    catalog.finalize_feeds(tables["category_feed"], store)
    return store.overview("last_feed as feed_date")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product files and return the staged and rejected record counts per file."""
    store = Store.temporary(spark, "staging")
    catalog.ingest_csv(
        extract_files(Tables(spark, data_dir)["feed_files"], "products"), store
    ).awaitTermination()
    return with_file_id(catalog.read_ingested_files(store))


def stream_feed_problems(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the number of affected rows per feed and data quality problem."""
    tables = Tables(spark, data_dir)
    store = Store(spark, location or create_scratch_dir(spark, "problems"))
    monitors.count_problems(
        tables.stream("feed_history"), tables["category_feed"], store
    ).awaitTermination()
    return store.read(monitors.PROBLEM_COUNTS_TABLE)


def stream_feed_arrivals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each feed's deliveries, flagging those that arrived after a newer feed."""
    tables = Tables(spark, data_dir)
    store = Store(spark, location or create_scratch_dir(spark, "arrivals"))
    monitors.monitor_deliveries(tables.stream("feed_history"), store).awaitTermination()
    return store.read(monitors.DELIVERIES_TABLE)


def stream_department_stock(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return counts of listings, sold-out listings and distinct products per week and department."""
    tables = Tables(spark, data_dir)
    store = Store(spark, location or create_scratch_dir(spark, "stock"))
    trends.track_department_stock(
        tables.stream("feed_history"), tables["category_feed"], store
    ).awaitTermination()
    return store.read(trends.WEEKLY_STOCK_TABLE)


def stream_product_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each product's price and availability changes between consecutive feeds that list it."""
    tables = Tables(spark, data_dir)
    store = Store(spark, location or create_scratch_dir(spark, "changes"))
    trends.track_product_changes(
        tables.stream("feed_history"), store
    ).awaitTermination()
    return store.read(trends.CHANGE_EVENTS_TABLE)
