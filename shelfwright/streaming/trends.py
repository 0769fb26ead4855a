"""Streaming jobs that track products across feeds.

Each feed is deduplicated to the lowest line number per product. That row may arrive last and invalidate earlier
results, so these jobs append a few columns per product and feed to a ``listings`` table and use it to
recompute only the results affected by each micro-batch.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.functions import cells
from shelfwright.operators.feed import deduplicate_feed
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.ranking import deduplicate_by_key
from shelfwright.operators.taxonomy import resolve_departments
from shelfwright.sources.scratch import checkpoint
from shelfwright.sources.store import Store, Table, Version
from shelfwright.streaming.sinks import commit_micro_batches

LISTINGS_TABLE = "listings"
WEEKLY_STOCK_TABLE = "weekly_stock"
CHANGE_EVENTS_TABLE = "change_events"
LAST_SEEN_TABLE = "last_seen"

# ``last_seen`` is partitioned by this hash of the product ID, and a micro-batch rewrites only the affected buckets.
_BUCKET_EXPR = "pmod(xxhash64(id), 32)"
_HAS_PRICE_AND_QUANTITY = "price is not null and quantity is not null"


def track_department_stock(
    rows: DataFrame, categories: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_stock``: counts of listings, sold-out listings and distinct products per week and department.

    A listing is a product's row in one feed, counted if its inventory is an integer and its first category code
    resolves. Only the weeks present in a micro-batch are recomputed.
    """
    departments = resolve_departments(categories)

    def process_batch(batch_df: DataFrame, base: Version) -> Version:
        deduped_df = deduplicate_feed(
            batch_df,
            per=["feed_date"],
            code=cells.first_code(),
            quantity=cells.parse_integer("inventory"),
        )
        enriched_df = lookup(deduped_df, departments, "code").drop("code")
        incoming = store.write(
            LISTINGS_TABLE,
            enriched_df.withColumn("week_start", F.trunc("feed_date", "week")),
        )
        listings = incoming.appended_to(base.tables.get(LISTINGS_TABLE))

        weeks = store.rows(incoming).select("week_start").distinct().collect()
        is_affected_week = F.col("week_start").isin(
            [week["week_start"] for week in weeks]
        )
        stock_df = _aggregate_weekly_stock(store.rows(listings).where(is_affected_week))
        if base.number:
            stock_df = stock_df.unionByName(
                store.read(WEEKLY_STOCK_TABLE, base).where(~is_affected_week)
            )
        return base.successor(
            {
                LISTINGS_TABLE: listings,
                WEEKLY_STOCK_TABLE: store.write(WEEKLY_STOCK_TABLE, stock_df),
            }
        )

    projected_df = rows.select(
        "feed_date",
        "line_no",
        "productCode",
        "category",
        "categoryGallery",
        "inventory",
    )
    return commit_micro_batches(projected_df, store, process_batch, every)


def track_product_changes(
    rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``change_events``: changes in a product's price or availability since its previous observation.

    Rows with an unparseable price or inventory are ignored, as is absence from a feed. ``last_seen`` holds each
    product's latest listing and the last valid observation before it. This state is sufficient unless a row is
    older than that listing. Only such late rows require reading the history, to correct or retract events.
    Events are partitioned by week, and a partition is rewritten only if it may contain stale events.
    """

    def process_batch(batch_df: DataFrame, base: Version) -> Version:
        deduped_df = deduplicate_feed(
            batch_df,
            per=["feed_date"],
            price=cells.parse_number("salePrice"),
            quantity=cells.parse_integer("inventory"),
        )
        incoming = store.write(LISTINGS_TABLE, deduped_df)
        listings = incoming.appended_to(base.tables.get(LISTINGS_TABLE))
        incoming_df = store.rows(incoming)
        if base.number:
            tables = _update_change_tables(store, base, incoming_df)
        else:
            tables = _write_changes(
                store,
                _detect_change_events(_extract_observations(incoming_df)),
                _prune_listing_state(incoming_df),
            )
        return base.successor({LISTINGS_TABLE: listings, **tables})

    projected_df = rows.select(
        "feed_date", "line_no", "productCode", "salePrice", "inventory"
    )
    return commit_micro_batches(projected_df, store, process_batch, every)


def _aggregate_weekly_stock(listings_df: DataFrame) -> DataFrame:
    return (
        deduplicate_by_key(listings_df, ["feed_date", "id"], "line_no")
        .where("department is not null and quantity is not null")
        .groupBy("week_start", "department")
        .agg(
            F.expr("count(*) as listings"),
            F.expr("count_if(quantity <= 0) as sold_out_listings"),
            F.expr("count(distinct id) as products"),
        )
    )


def _update_change_tables(
    store: Store, base: Version, incoming_df: DataFrame
) -> dict[str, Table]:
    """Apply the incoming listings and return the updated ``change_events`` and ``last_seen`` tables."""
    min_dates_df = incoming_df.groupBy("id").agg(F.expr("min(feed_date) as since"))
    affected = materialize_with_stats(
        min_dates_df, buckets=f"array_join(collect_set(string({_BUCKET_EXPR})), ' ')"
    )
    buckets = affected.metrics["buckets"].split()
    state_df = store.rows(
        base.tables[LAST_SEEN_TABLE].parts(lambda bucket: bucket in buckets)
    )
    affected_state_df = checkpoint(lookup(state_df, affected, "id", "inner"))

    # Find products with an incoming listing no newer than their latest stored one, as their events may be stale.
    latest_df = affected_state_df.groupBy("id", "since").agg(
        F.expr("max(feed_date) as newest")
    )
    stale = materialize_with_stats(
        latest_df.where("since <= newest"),
        since="min(since)",
        late="count_if(since < newest)",
    )
    listings_df = incoming_df.unionByName(affected_state_df.drop("since"))
    if stale.metrics["late"]:
        late_products = stale.where("since < newest")
        listings_df = listings_df.unionByName(
            lookup(store.read(LISTINGS_TABLE, base), late_products, "id", "left_semi")
        )
    listings_df = checkpoint(
        deduplicate_by_key(listings_df, ["feed_date", "id"], "line_no")
    )

    since = stale.metrics["since"] or date.max
    first_week = (since - timedelta(days=since.weekday())).isoformat()
    stored_events = base.tables[CHANGE_EVENTS_TABLE]
    recomputed_df = lookup(
        _detect_change_events(_extract_observations(listings_df)), affected, "id"
    ).where("feed_date >= since")
    existing_df = lookup(
        store.rows(stored_events.parts(lambda week: week >= first_week)), affected, "id"
    )
    events_df = recomputed_df.unionByName(
        existing_df.where("since is null or feed_date < since")
    ).drop("since")
    tables = _write_changes(
        store,
        events_df,
        _prune_listing_state(listings_df).unionByName(
            lookup(state_df, affected, "id", "left_anti")
        ),
    )
    return {
        CHANGE_EVENTS_TABLE: tables[CHANGE_EVENTS_TABLE].appended_to(
            stored_events.parts(lambda week: week < first_week)
        ),
        LAST_SEEN_TABLE: tables[LAST_SEEN_TABLE].appended_to(
            base.tables[LAST_SEEN_TABLE].parts(lambda bucket: bucket not in buckets)
        ),
    }


def _write_changes(
    store: Store, events_df: DataFrame, last_seen_df: DataFrame
) -> dict[str, Table]:
    bucketed_df = last_seen_df.withColumn("bucket", F.expr(_BUCKET_EXPR)).hint(
        "rebalance", "bucket"
    )
    return {
        CHANGE_EVENTS_TABLE: store.write_by(
            CHANGE_EVENTS_TABLE,
            events_df.withColumn("week", F.trunc("feed_date", "week")),
            "week",
        ),
        LAST_SEEN_TABLE: store.write_by(LAST_SEEN_TABLE, bucketed_df, "bucket"),
    }


def _prune_listing_state(listings_df: DataFrame) -> DataFrame:
    """Keep each product's latest listing and the last valid one before it. Expects one row per product and feed."""
    prior_valid_date = (
        f"if(feed_date < newest and {_HAS_PRICE_AND_QUANTITY}, feed_date, null)"
    )
    return (
        listings_df.selectExpr("*", "max(feed_date) over (partition by id) as newest")
        .selectExpr("*", f"max({prior_valid_date}) over (partition by id) as previous")
        .where("feed_date in (newest, previous)")
        .drop("newest", "previous")
    )


def _extract_observations(listings_df: DataFrame) -> DataFrame:
    valid_df = deduplicate_by_key(listings_df, ["feed_date", "id"], "line_no").where(
        _HAS_PRICE_AND_QUANTITY
    )
    return valid_df.select(
        "id", "feed_date", "price", cells.availability("quantity").alias("availability")
    )


def _detect_change_events(observations_df: DataFrame) -> DataFrame:
    previous_expr = "lag(struct(feed_date, price, availability)) over (partition by id order by feed_date)"
    return (
        observations_df.withColumn("old", F.expr(previous_expr))
        .where("old.price != price or old.availability != availability")
        .selectExpr(
            "id",
            "feed_date",
            "old.feed_date as previous_date",
            "old.price as old_price",
            "price as new_price",
            "old.availability as old_availability",
            "availability as new_availability",
        )
    )
