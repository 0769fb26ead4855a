"""Daily job that merges a full product feed into the catalog.

Products in the feed are upserted. Products missing from the feed stay in the catalog, marked out of stock,
so that references from past orders and clicks remain valid. If no catalog exists, the job performs the
initial load. The job is idempotent: rerunning it on the same feed produces the same catalog.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from shelfwright.errors import FeedValidationError, MassDelistingError
from shelfwright.functions.rules import count_rule_matches
from shelfwright.operators.feed import HAS_REASON, bad_rows, validate_feed
from shelfwright.operators.lookup import MeasuredFrame
from shelfwright.operators.mapping import require_mapping_columns
from shelfwright.operators.merge import merge_feed
from shelfwright.operators.taxonomy import resolve_tree
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.plans.tidy import set_aside_keyless
from shelfwright.schema import CATEGORY_COLUMNS, IN_STOCK
from shelfwright.session import run_concurrently
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    QUARANTINE_TABLE,
    CatalogStore,
)
from shelfwright.sources.csv_files import with_line_number, read_csv
from shelfwright.sources.scratch import checkpoint
from shelfwright.sources.store import Table, Version

log = logging.getLogger(__name__)

_ACTIONS = ("inserted", "replaced", "held", "delisted")
_REFRESH_METRICS = {
    **{action: f"action = '{action}'" for action in _ACTIONS},
    "in_stock_before": f"previous_availability = '{IN_STOCK}'",
    "delisted_in_stock": f"previous_availability = '{IN_STOCK}' and action = 'delisted'",
}


@dataclass(frozen=True)
class Safeguards:
    """Data quality settings that determine when an entire feed is rejected.

    Attributes:
        allow_bad_rows: Quarantine invalid rows and load the rest. By default, any invalid row rejects the feed.
        max_delisted_share: Reject a feed that would delist more than this fraction of in-stock products.
        allow_no_files: Treat a delivery with no files as an empty feed, which delists every product.
    """

    allow_bad_rows: bool = False
    max_delisted_share: float = 1.0
    allow_no_files: bool = False


STRICT = Safeguards()
LENIENT = Safeguards(allow_bad_rows=True)


def refresh_from_files(
    spark: SparkSession,
    products_path: str,
    categories_path: str,
    catalog_path: str,
    options: MappingOptions = DEFAULT_OPTIONS,
    safeguards: Safeguards = STRICT,
    feed_date: date | None = None,
) -> Version:
    """Refresh the catalog store at ``catalog_path`` from the CSV files at ``products_path`` and ``categories_path``.

    Products and categories are deduplicated by keeping the first record, with files ordered by path.
    The run fails if a required column is missing from any product file or, with ``allow_bad_rows``, from all of them.
    """
    column_requirement = (
        "in some file" if safeguards.allow_bad_rows else "in every file"
    )
    feed, tree = run_concurrently(
        spark,
        lambda: with_line_number(
            read_csv(
                spark,
                products_path,
                options.cells,
                column_requirement,
                safeguards.allow_no_files,
                parse_once=True,
            )
        ),
        lambda: resolve_tree(
            read_categories(spark, categories_path, safeguards.allow_no_files), options
        ),
    )
    store = CatalogStore(spark, catalog_path)
    return store.commit(
        prepare_refresh(feed, tree, store, options, safeguards, feed_date)
    )


def read_categories(
    spark: SparkSession, path: str, allow_no_files: bool = False
) -> DataFrame:
    """Read category CSV files into the schema expected by the catalog jobs."""
    return with_line_number(
        read_csv(
            spark,
            path,
            CATEGORY_COLUMNS,
            "in some file",
            allow_no_files,
            parse_once=True,
        )
    )


def refresh(
    feed: DataFrame,
    categories: DataFrame,
    store: CatalogStore,
    options: MappingOptions = DEFAULT_OPTIONS,
    safeguards: Safeguards = STRICT,
    feed_date: date | None = None,
) -> Version:
    """Refresh the catalog and return the new version, with row count metrics in its ``notes``.

    ``feed_date`` is only recorded as metadata, to look up the version by date and determine where a backfill resumes.
    """
    return store.commit(
        prepare_refresh(
            feed,
            resolve_tree(categories, options),
            store,
            options,
            safeguards,
            feed_date,
        )
    )


def prepare_refresh(
    feed: DataFrame,
    tree: MeasuredFrame,
    store: CatalogStore,
    options: MappingOptions = DEFAULT_OPTIONS,
    safeguards: Safeguards = STRICT,
    feed_date: date | None = None,
) -> Version:
    """Stage a refresh without committing. The returned version can be inspected but is not visible to other readers."""
    require_mapping_columns(feed, options)
    base_version = store.base_for_batch_job()
    validated = checkpoint(validate_feed(feed, tree))
    quarantine_table, invalid_count = _quarantine_invalid_rows(
        validated, store, safeguards
    )

    observation = Observation()
    merged = merge_feed(store.stored_rows(base_version), validated, options)
    catalog_table = store.write_catalog(
        merged.observe(observation, *count_rule_matches(_REFRESH_METRICS))
    )
    counts = observation.get
    if (
        counts["delisted_in_stock"]
        > safeguards.max_delisted_share * counts["in_stock_before"]
    ):
        raise MassDelistingError(counts["delisted_in_stock"], counts["in_stock_before"])

    metrics = {
        "bad_rows": invalid_count,
        **{action: counts[action] for action in _ACTIONS},
    }
    log.info("refresh of %s: %s", store.location, metrics)
    tables = {
        CATALOG_TABLE: catalog_table,
        QUARANTINE_TABLE: quarantine_table,
        **set_aside_keyless(store, base_version),
    }
    feed_metadata = (
        {"feed_date": feed_date.isoformat()}
        if feed_date
        else {"feed_date": None, "undated_feed": True}
    )
    return base_version.successor(tables, job="refresh", **feed_metadata, **metrics)


def _quarantine_invalid_rows(
    validated: DataFrame, store: CatalogStore, safeguards: Safeguards
) -> tuple[Table, int]:
    """Write invalid rows and their reasons to quarantine and count them. Raise if any exist, unless they are allowed."""
    observation = Observation()
    table = store.write(
        QUARANTINE_TABLE,
        bad_rows(validated).observe(
            observation, *count_rule_matches({"rows": "true", **HAS_REASON})
        ),
    )
    counts = observation.get
    if counts["rows"] and not safeguards.allow_bad_rows:
        reason_counts = {
            reason: counts[reason] for reason in HAS_REASON if counts[reason]
        }
        raise FeedValidationError(
            counts["rows"], reason_counts, store.addresses(table)[0]
        )
    return table, counts["rows"]
