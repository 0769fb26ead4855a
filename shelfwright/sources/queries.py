"""Read a shop's feed files and stored catalog from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.operators.taxonomy import resolve_tree
from shelfwright.schema import CATEGORY_COLUMNS, FEED_COLUMNS
from shelfwright.sources.catalog_store import CatalogStore
from shelfwright.sources.csv_files import with_line_number, read_csv
from shelfwright.sources.file_archive import with_file_id, extract_files
from shelfwright.sources.scratch import checkpoint
from shelfwright.sources.store import Store
from shelfwright.sources.tables import Tables


def _read_delivered_csv(
    spark: SparkSession, data_dir: str, kind: str, columns: Sequence[str]
) -> DataFrame:
    return read_csv(
        spark, extract_files(Tables(spark, data_dir)["feed_files"], kind), columns
    )


def _publish_records(records: DataFrame) -> DataFrame:
    return Store.temporary(records.sparkSession, "records").publish(
        "records", with_file_id(records)
    )


def scan_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all product feed records into a single table of raw string values."""
    return _publish_records(
        _read_delivered_csv(spark, data_dir, "products", FEED_COLUMNS)
    )


def scan_categories_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all category feed records into a single table of raw string values."""
    return _publish_records(
        _read_delivered_csv(spark, data_dir, "categories", CATEGORY_COLUMNS)
    )


def load_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the code-to-breadcrumb lookup table from the category feed files."""
    categories = checkpoint(
        with_line_number(
            _read_delivered_csv(spark, data_dir, "categories", CATEGORY_COLUMNS)
        )
    )
    record_counts = categories.groupBy("code").agg(F.expr("count(*) as records"))
    lookup_table = (
        resolve_tree(categories)
        .frame.join(record_counts, "code")
        .select(*CATEGORY_COLUMNS, "records", "path")
    )
    return Store.temporary(spark, "categories").publish("lookup", lookup_table)


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored catalog in a temporary store and return all of its rows as merge input."""
    store = CatalogStore.temporary(spark, "catalog")
    return store.stored_rows(
        store.adopt(Tables(spark, data_dir).location("stored_catalog"))
    )
