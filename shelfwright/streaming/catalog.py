"""Streaming product ingestion: CSV files into a staging table, and dated feed rows into the catalog."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.functions.rules import count_rule_matches, matching_rule_names
from shelfwright.operators.calendar import FeedCalendar
from shelfwright.operators.feed import TYPED_COLUMNS, TYPING_RULES, with_typed_columns
from shelfwright.operators.lookup import MeasuredFrame
from shelfwright.operators.taxonomy import resolve_tree
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.plans.replay import prepare_incremental_merge, get_loaded_feeds
from shelfwright.schema import FEED_COLUMNS, LONG, STRING, struct_type
from shelfwright.session import stream_reader
from shelfwright.sources.catalog_store import (
    CATALOG_TABLE,
    QUARANTINE_TABLE,
    CatalogStore,
)
from shelfwright.sources.csv_files import read_csv
from shelfwright.sources.scratch import checkpoint
from shelfwright.sources.store import Store, Table, Version, create_empty_df
from shelfwright.sources.tables import TABLE_SCHEMAS
from shelfwright.streaming.sinks import commit_micro_batches

PENDING_TABLE = "pending"
STAGED_TABLE = "staged"
FILES_TABLE = "files"

_EMPTY_PENDING_TABLE = Table(TABLE_SCHEMAS["feed_history"].jsonValue(), [])
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_STATS_SCHEMA = struct_type(
    file=STRING, records=LONG, staged=LONG, rejected=LONG, products=LONG, in_stock=LONG
)


def keep_catalog_current(
    rows: DataFrame,
    categories: DataFrame,
    store: CatalogStore,
    options: MappingOptions = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of dated feed rows into the catalog, quarantining invalid rows.

    Micro-batches are buffered in the ``pending`` table. A feed is merged, and products missing from it are delisted,
    once a newer feed starts arriving. The catalog is thus rewritten once per feed and never exposes a partial load
    of the latest feed. Late rows are never dropped and never overwrite newer ones; they are merged with the next
    feed. Use :func:`finalize_feeds` to merge all pending rows at once.
    """
    category_tree = resolve_tree(categories, options)

    def process_batch(batch_df: DataFrame, base: Version) -> Version:
        incoming = store.write_by(
            PENDING_TABLE, batch_df.withColumn("feed", F.col("feed_date")), "feed"
        )
        version = base.successor(
            {PENDING_TABLE: incoming.appended_to(base.tables.get(PENDING_TABLE))},
            **base.notes,
        )
        pending_feeds = FeedCalendar.parse(version.tables[PENDING_TABLE].labels())
        loaded_feeds = get_loaded_feeds(base)
        complete_feeds = pending_feeds - (
            FeedCalendar((pending_feeds | loaded_feeds).dates[-1:]) - loaded_feeds
        )
        if complete_feeds - loaded_feeds:
            return replace(
                _merge_pending(complete_feeds, category_tree, store, version, options),
                number=version.number,
            )
        return version

    return commit_micro_batches(rows, store, process_batch, every)


def finalize_feeds(
    categories: DataFrame,
    store: CatalogStore,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> Version:
    """Treat all feeds as complete and merge any pending rows. Call this only while the stream is stopped."""
    base = store.latest()
    pending_feeds = FeedCalendar.parse(
        base.tables.get(PENDING_TABLE, _EMPTY_PENDING_TABLE).labels()
    )
    if not pending_feeds and CATALOG_TABLE in base.tables:
        return base
    return store.commit(
        _merge_pending(
            pending_feeds, resolve_tree(categories, options), store, base, options
        )
    )


def _merge_pending(
    feeds: FeedCalendar,
    category_tree: MeasuredFrame,
    store: CatalogStore,
    base: Version,
    options: MappingOptions,
) -> Version:
    pending = base.tables.get(PENDING_TABLE, _EMPTY_PENDING_TABLE)
    feed_dates = feeds.as_text()
    merged = prepare_incremental_merge(
        store.rows(pending.parts(lambda day: day in feed_dates)),
        feeds,
        category_tree,
        store,
        base,
        options,
    )
    tables = {
        **merged.tables,
        PENDING_TABLE: pending.parts(lambda day: day not in feed_dates),
    }
    return replace(merged, tables=tables, notes={**base.notes, **merged.notes})


def ingest_csv(
    input_dir: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest each product CSV file in ``input_dir`` exactly once. Files must be added atomically, e.g. by a rename.

    Each commit appends to three tables: ``staged`` for records whose key, prices and inventory can be parsed,
    ``quarantine`` for the rest with their source file and rejection reasons, and ``files`` for per-file counts.
    """

    def process_batch(files_df: DataFrame, base: Version) -> Version:
        # The stream only lists files, as Spark does before any read. Escape the paths so they are not read as globs.
        paths = [
            re.sub(r"([][{}*?\\])", r"\\\1", file.path)
            for file in files_df.select("path").collect()
        ]
        typed_df = with_typed_columns(read_csv(store.spark, paths, FEED_COLUMNS))
        records_df = checkpoint(
            typed_df.withColumn("reasons", matching_rule_names(TYPING_RULES))
        )
        dfs_to_append = {
            STAGED_TABLE: records_df.where("size(reasons) = 0").drop("reasons"),
            QUARANTINE_TABLE: records_df.where("size(reasons) > 0").drop(
                *TYPED_COLUMNS
            ),
            FILES_TABLE: _compute_file_stats(files_df.select("file"), records_df),
        }
        written = store.write_all(dfs_to_append)
        return base.successor(
            {
                name: table.appended_to(base.tables.get(name))
                for name, table in written.items()
            }
        )

    stream_df = stream_reader(store.spark).load(
        input_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return commit_micro_batches(
        stream_df.selectExpr("path", "_metadata.file_path as file"),
        store,
        process_batch,
        every,
    )


def read_ingested_files(store: Store) -> DataFrame:
    """Read the ``files`` table written by :func:`ingest_csv`. It is empty until the first file is ingested."""
    current = store.latest()
    return (
        store.read(FILES_TABLE, current)
        if FILES_TABLE in current.tables
        else create_empty_df(store.spark, _FILE_STATS_SCHEMA)
    )


def _compute_file_stats(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Compute ingestion counts per file, including files with no records."""
    is_valid = "size(reasons) = 0"
    counts_df = records_df.groupBy("file").agg(
        *count_rule_matches(
            {"records": "true", "staged": is_valid, "rejected": f"not {is_valid}"}
        ),
        F.expr(f"count(distinct if({is_valid}, product_key, null)) as products"),
        F.expr(f"count_if({is_valid} and quantity > 0) as in_stock"),
    )
    return files_df.join(counts_df, "file", "left").fillna(0)
