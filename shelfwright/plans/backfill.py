"""Backfill daily feeds in batches, committing one catalog version per feed.

The resulting versions match those from running one refresh per feed. However, a month of feeds is validated together
and its snapshots are built in a single pass, which avoids reading each snapshot back to compute the next.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.errors import CatalogError
from shelfwright.functions import records
from shelfwright.functions.quoting import quote, quote_all
from shelfwright.functions.rules import count_rule_matches
from shelfwright.operators.calendar import FeedCalendar
from shelfwright.operators.catalog import deduplicate_catalog, product_struct
from shelfwright.operators.feed import (
    HAS_REASON,
    ROW_KEY_COLUMNS,
    bad_rows,
    validate_feed,
)
from shelfwright.operators.mapping import mapping_input_columns, require_mapping_columns
from shelfwright.operators.merge import resolve_merged_products
from shelfwright.operators.ranking import deduplicate_by_key
from shelfwright.operators.taxonomy import resolve_tree
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.plans.tidy import set_aside_keyless
from shelfwright.schema import IN_STOCK
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    QUARANTINE_TABLE,
    CatalogStore,
    get_feed_metadata,
)
from shelfwright.sources.store import EMPTY_VERSION, Table, Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedRun:
    """The result of processing one feed. ``version`` is the catalog version after the run, whether new or unchanged."""

    feed_date: date
    feed_rows: int
    bad_rows: int
    reasons: Mapping[str, int]
    quarantine: Table
    accepted: bool
    version: Version = EMPTY_VERSION


def backfill(
    history: DataFrame,
    categories: DataFrame,
    store: CatalogStore,
    options: MappingOptions = DEFAULT_OPTIONS,
    allow_bad_rows: bool = False,
    feeds_per_pass: int = 31,
) -> list[FeedRun]:
    """Apply archived feeds to the catalog in date order, starting after the last loaded feed.

    Rows are deduplicated on ``feed_date`` and ``line_no``. Unless ``allow_bad_rows`` is set, a feed with invalid rows
    is rejected: no version is committed for it, and the reasons are logged and returned. Raises CatalogError without
    loading anything if the last refresh had no feed date, because any archived feed could predate it.
    """
    require_mapping_columns(history, options)
    if options.keep_manual_fields:
        raise CatalogError(
            "a backfill cannot keep manual fields; refresh with each feed instead"
        )
    feed_metadata = get_feed_metadata(store.base_for_batch_job())
    if feed_metadata["undated_feed"]:
        raise CatalogError(
            "the last refresh has no feed date, so a backfill might undo it; repeat it with a date"
        )
    if last_feed_date := feed_metadata["feed_date"]:
        history = history.where(F.col("feed_date") > date.fromisoformat(last_feed_date))
    tree = resolve_tree(categories, options)
    runs = []
    for batch in FeedCalendar.of(history).in_groups_of(feeds_per_pass):
        validated = validate_feed(history.where(batch.holds_feed()), tree)
        batch_runs = _validate_feeds(history, validated, batch, store, allow_bad_rows)
        runs += _load_accepted_feeds(validated, batch_runs, store, options)
    return runs


def build_run_report(runs: Sequence[FeedRun], store: CatalogStore) -> DataFrame:
    """Return one row per run, with post-run row counts computed from the persisted catalog."""
    report_columns = {
        "feed_date": pa.array([run.feed_date for run in runs], pa.date32()),
        "feed_rows": pa.array([run.feed_rows for run in runs], pa.int64()),
        "bad_rows": pa.array([run.bad_rows for run in runs], pa.int64()),
        "committed": pa.array([run.accepted for run in runs], pa.bool_()),
        "version": pa.array([run.version.number for run in runs], pa.int32()),
    }
    versions = {run.version.number: run.version for run in runs} or {0: EMPTY_VERSION}
    snapshots = [
        store.stored_rows(version).selectExpr(
            f"{version_no} as version", "availability"
        )
        for version_no, version in versions.items()
    ]
    count_exprs = count_rule_matches(
        {"catalog_rows": "true", "in_stock_rows": f"availability = '{IN_STOCK}'"}
    )
    row_counts = reduce(DataFrame.union, snapshots).groupBy("version").agg(*count_exprs)
    return (
        store.spark.createDataFrame(pa.table(report_columns))
        .join(row_counts, "version", "left")
        .drop("version")
        .fillna(0)
    )


def _validate_feeds(
    history: DataFrame,
    validated: DataFrame,
    batch: FeedCalendar,
    store: CatalogStore,
    allow_bad_rows: bool,
) -> list[FeedRun]:
    """Quarantine and count each feed's invalid rows, and decide whether to accept the feed."""
    invalid_rows = deduplicate_by_key(bad_rows(validated), ROW_KEY_COLUMNS, "line_no")
    quarantine_table = store.write_by(
        QUARANTINE_TABLE, invalid_rows.withColumn("feed", F.col("feed_date")), "feed"
    )
    row_keys = history.where(batch.holds_feed()).select(*ROW_KEY_COLUMNS).distinct()
    validation_errors = store.rows(quarantine_table).select("feed_date", "reasons")
    count_exprs = count_rule_matches(
        {
            "feed_rows": "reasons is null",
            "bad_rows": "reasons is not null",
            **HAS_REASON,
        }
    )
    feed_stats = (
        row_keys.unionByName(validation_errors, allowMissingColumns=True)
        .groupBy("feed_date")
        .agg(*count_exprs)
    )
    return [
        FeedRun(
            feed_date=stats.feed_date,
            feed_rows=stats.feed_rows,
            bad_rows=stats.bad_rows,
            reasons={reason: stats[reason] for reason in HAS_REASON if stats[reason]},
            quarantine=quarantine_table.part(stats.feed_date),
            accepted=allow_bad_rows or not stats.bad_rows,
        )
        for stats in sorted(feed_stats.collect())
    ]


def _load_accepted_feeds(
    validated: DataFrame,
    runs: Sequence[FeedRun],
    store: CatalogStore,
    options: MappingOptions,
) -> list[FeedRun]:
    """Write a catalog snapshot for each accepted feed and commit the snapshots in order."""
    current_version = store.latest()
    accepted_feeds = FeedCalendar(tuple(run.feed_date for run in runs if run.accepted))
    snapshots = _build_catalog_snapshots(
        store.stored_rows(current_version), validated, accepted_feeds, options
    )
    snapshot_table = store.write_catalog(snapshots, by="feed")
    keyless_tables = set_aside_keyless(store, current_version)

    completed_runs = []
    for run in runs:
        if run.accepted:
            tables = {
                CATALOG_TABLE: snapshot_table.part(run.feed_date),
                QUARANTINE_TABLE: run.quarantine,
                **keyless_tables,
            }
            metadata = {
                "job": "backfill",
                "feed_date": run.feed_date.isoformat(),
                "bad_rows": run.bad_rows,
            }
            current_version = store.commit(
                current_version.successor(tables, **metadata)
            )
        else:
            log.warning(
                "feed %s is refused: %s; see %s",
                run.feed_date,
                run.reasons,
                *store.addresses(run.quarantine),
            )
        completed_runs.append(replace(run, version=current_version))
    return completed_runs


def _build_catalog_snapshots(
    catalog: DataFrame,
    validated: DataFrame,
    calendar: FeedCalendar,
    options: MappingOptions,
) -> DataFrame:
    """Return every ``product`` as of each ``feed`` date in the calendar, treating the stored catalog as feed 0.

    Each product comes from its latest valid row and is delisted if any subsequent feed omits it. The writer requires
    rows sorted by feed, so they are sorted while still flat and several times smaller.
    """
    feed_numbers_expr = f"sequence(0, {len(calendar)})"
    sentinel_feed_no = len(calendar) + 1
    snapshot_rows = (
        _collect_listings_by_feed(catalog, validated, calendar, options)
        .withColumn(
            "supplied_by",
            F.expr(f"filter({feed_numbers_expr}, feed -> not listings[feed].bad)"),
        )
        .withColumn(
            "absent_from",
            F.expr(f"filter({feed_numbers_expr}, feed -> listings[feed] is null)"),
        )
        .selectExpr(
            "stored",
            "supplied_by",
            "absent_from",
            "posexplode(listings) as (feed_no, listing)",
        )
        .where("not listing.bad")
        .selectExpr(
            "if(feed_no = 0, stored, null) as stored",
            "listing.incoming",
            "feed_no",
            f"coalesce(array_min(filter(supplied_by, feed -> feed > feed_no)), {sentinel_feed_no}) as replaced_at",
            f"coalesce(array_min(filter(absent_from, feed -> feed > feed_no)), {sentinel_feed_no}) as missed_at",
        )
        .withColumn("feed", F.expr("explode(sequence(feed_no, replaced_at - 1))"))
        .where("feed > 0")
        .select(
            "stored",
            "incoming",
            F.expr("feed >= missed_at as missed"),
            calendar.date_of("feed").alias("feed"),
        )
        .sortWithinPartitions("feed")
    )
    products = resolve_merged_products(snapshot_rows, options, "missed", "feed")
    return products.select(
        records.delisted("product", when="missed").alias("product"), "feed"
    )


def _collect_listings_by_feed(
    catalog: DataFrame,
    validated: DataFrame,
    calendar: FeedCalendar,
    options: MappingOptions,
) -> DataFrame:
    """Return one row per product key, with its ``stored`` product and ``listings`` indexed by feed number from 0.

    A listing holds the key's first valid row in that feed as ``incoming``. It is flagged ``bad`` if the feed has only
    invalid rows for the key, and is null if the key is absent. This needs a single shuffle, and map-side partial
    aggregation reduces each key to one row per task regardless of the number of duplicates.
    """
    input_columns = mapping_input_columns(options)
    feed_rows = validated.where(calendar.holds_feed()).select(
        *map(quote, input_columns),
        calendar.feed_no().alias("_feed"),
        F.expr("if(good, line_no, null) as _line"),
    )
    stored_products = deduplicate_catalog(catalog, _stored=product_struct()).withColumn(
        "_feed", F.lit(0)
    )
    incoming_expr = (
        f"if(_line is null, null, struct({quote_all(input_columns)})) as incoming"
    )
    listing_expr = f"struct(_line is null and _feed > 0 as bad, _line, {incoming_expr})"
    first_listing_exprs = ", ".join(
        f"min({listing_expr}) filter (where _feed = {feed_no})"
        for feed_no in range(len(calendar) + 1)
    )
    return (
        feed_rows.where("product_key is not null")
        .unionByName(stored_products, allowMissingColumns=True)
        .groupBy("product_key")
        .agg(
            F.expr("any_value(_stored, true) as stored"),
            F.expr(f"array({first_listing_exprs}) as listings"),
        )
    )
