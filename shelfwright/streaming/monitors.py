"""Streaming jobs that monitor the data quality and delivery of incoming feeds.

Rows may be duplicated or arbitrarily late, so there is no watermark. Instead of keeping one state entry per
row, these jobs deduplicate with bitmaps of the line numbers seen so far. A duplicate sets a bit that is already
set, each row costs about one bit of state, and every task pre-aggregates its rows before the shuffle. The
bitmaps are partitioned by feed, and a micro-batch reads and rewrites only the affected partitions.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.functions import cells
from shelfwright.functions.rules import matching_rule_names
from shelfwright.operators.calendar import FeedCalendar
from shelfwright.operators.feed import TYPING_RULES, WARNING_RULES, with_typed_columns
from shelfwright.operators.lookup import lookup
from shelfwright.operators.taxonomy import resolve_departments
from shelfwright.sources.scratch import checkpoint
from shelfwright.sources.store import Store, Table, Version
from shelfwright.streaming.sinks import commit_micro_batches

PROBLEM_COUNTS_TABLE = "problem_counts"
DELIVERIES_TABLE = "deliveries"
SEEN_LINES_TABLE = "seen_lines"
TALLIES_TABLE = "tallies"


def count_problems(
    rows: DataFrame, categories: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``problem_counts``: the affected row count and first line number per feed and reason."""
    departments = resolve_departments(categories)

    def process_batch(batch_df: DataFrame, base: Version) -> Version:
        exploded_df = with_typed_columns(batch_df).select(
            "feed_date",
            "line_no",
            matching_rule_names({**TYPING_RULES, **WARNING_RULES}).alias("reasons"),
            F.explode(cells.category_codes()).alias("code"),
        )
        reasons_expr = "if(department is null, array_append(reasons, 'unresolved_category'), reasons)"
        enriched_df = lookup(exploded_df, departments, "code")
        problems_df = enriched_df.selectExpr(
            "feed_date", "line_no", f"explode({reasons_expr}) as reason"
        )
        tables = _update_feed_counts(
            problems_df, "reason", {"first_line_no": ("min", "line_no")}, store, base
        )
        counts_df = store.rows(tables[TALLIES_TABLE]).withColumnRenamed(
            "lines", "problem_rows"
        )
        return base.successor(
            {
                **tables,
                PROBLEM_COUNTS_TABLE: store.write(PROBLEM_COUNTS_TABLE, counts_df),
            }
        )

    validated_cols = (
        "productCode",
        "category",
        "categoryGallery",
        "salePrice",
        "listPrice",
        "inventory",
        "sizes",
    )
    return commit_micro_batches(
        rows.select("feed_date", "line_no", *validated_cols),
        store,
        process_batch,
        every,
    )


def monitor_deliveries(
    rows: DataFrame,
    store: Store,
    session_gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``deliveries`` by sessionizing each feed's arrivals on gaps longer than ``session_gap``.

    A delivery is ``overtaken`` if rows of a newer feed arrived before it started; loading it as a complete feed
    would then delist products incorrectly. State is kept per time slot of length ``session_gap``. A slot cannot
    span two deliveries, so sessions can be built from a few slot aggregates instead of from individual rows.
    """
    gap_micros = session_gap // timedelta(microseconds=1)
    slot = F.expr(
        f"unix_micros(received_at) - pmod(unix_micros(received_at), {gap_micros}) as slot"
    )
    agg_specs = {
        "first_received": ("min", "received_at"),
        "last_received": ("max", "received_at"),
        "first_line_no": ("min", "line_no"),
        "last_line_no": ("max", "line_no"),
    }

    def sessionize(slots_df: DataFrame) -> DataFrame:
        merge_aggs = [
            F.expr(f"{agg_func}({name}) as {name}")
            for name, (agg_func, _) in agg_specs.items()
        ]
        merge_aggs.append(F.expr("sum(lines) as lines"))
        slot_window = "over (partition by feed_date order by slot)"
        newer_feeds_window = "over (order by feed_date range between 1 following and unbounded following)"
        return (
            slots_df.selectExpr(
                "*",
                f"unix_micros(first_received) - lag(unix_micros(last_received)) {slot_window} as gap",
            )
            .selectExpr("*", f"count_if(gap > {gap_micros}) {slot_window} as delivery")
            .groupBy("feed_date", "delivery")
            .agg(*merge_aggs)
            .selectExpr(
                "feed_date",
                "first_received",
                "last_received",
                "lines as delivered_rows",
                "first_line_no",
                "last_line_no",
                f"coalesce(min(first_received) {newer_feeds_window} < first_received, false) as overtaken",
            )
        )

    def process_batch(batch_df: DataFrame, base: Version) -> Version:
        tables = _update_feed_counts(
            batch_df.select("*", slot), "slot", agg_specs, store, base
        )
        return base.successor(
            {
                **tables,
                DELIVERIES_TABLE: store.write(
                    DELIVERIES_TABLE, sessionize(store.rows(tables[TALLIES_TABLE]))
                ),
            }
        )

    return commit_micro_batches(
        rows.select("feed_date", "line_no", "received_at"), store, process_batch, every
    )


def _update_feed_counts(
    df: DataFrame,
    group_col: str,
    agg_specs: Mapping[str, tuple[str, str]],
    store: Store,
    base: Version,
) -> dict[str, Table]:
    """Merge rows into their feeds' bitmaps and update ``tallies``.

    ``tallies`` has one row per feed and ``group_col``, with the distinct line count in ``lines`` and one column per
    entry of ``agg_specs``, which maps each output column to a function ('min' or 'max') and an input column.
    """
    block_keys = ["feed_date", group_col, "block"]
    batch_aggs = [
        F.expr(f"{agg_func}({column}) as {name}")
        for name, (agg_func, column) in agg_specs.items()
    ]
    merge_aggs = [
        F.expr(f"{agg_func}({name}) as {name}")
        for name, (agg_func, _) in agg_specs.items()
    ]
    grouped = df.withColumn("block", F.expr("bitmap_bucket_number(line_no)")).groupBy(
        *block_keys
    )
    bitmaps_df = checkpoint(
        grouped.agg(
            F.expr("bitmap_construct_agg(bitmap_bit_position(line_no)) as seen"),
            *batch_aggs,
        )
    )

    feeds = FeedCalendar.of(bitmaps_df)
    unchanged = None
    if existing := base.tables.get(SEEN_LINES_TABLE):
        unchanged = existing.parts(lambda day: day not in feeds.as_text())
        combined_df = bitmaps_df.unionByName(
            store.rows(existing.parts(lambda day: day in feeds.as_text()))
        )
        bitmaps_df = combined_df.groupBy(*block_keys).agg(
            F.expr("bitmap_or_agg(seen) as seen"), *merge_aggs
        )
    updated = store.write_by(
        SEEN_LINES_TABLE, bitmaps_df.withColumn("feed", F.col("feed_date")), "feed"
    )

    counts_df = (
        store.rows(updated)
        .groupBy("feed_date", group_col)
        .agg(F.expr("sum(bitmap_count(seen)) as lines"), *merge_aggs)
    )
    if existing:
        counts_df = counts_df.unionByName(
            store.read(TALLIES_TABLE, base).where(~feeds.holds_feed())
        )
    return {
        SEEN_LINES_TABLE: updated.appended_to(unchanged),
        TALLIES_TABLE: store.write(TALLIES_TABLE, counts_df.hint("rebalance")),
    }
