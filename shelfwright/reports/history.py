"""Reports on how feeds and products change across an archive of daily feeds.

Windows are partitioned by product or by value. Rows are first reduced to one per key and feed, so a window
partition never holds more rows than there are feed dates.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.operators.calendar import FeedCalendar
from shelfwright.operators.feed import deduplicate_feed
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.schema import ATTRIBUTE_COLUMNS, IN_STOCK, OUT_OF_STOCK
from shelfwright.sources.scratch import checkpoint

_FEED_WINDOW = "over (partition by id order by feed_no)"


def detect_mass_delisting(
    history: DataFrame, threshold: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Count the product keys added and missing in each feed relative to the previous feed.

    ``alarm`` is true when the missing fraction exceeds ``threshold``, which suggests an incomplete feed.
    The final window is unpartitioned, but processes only one row per feed.
    """
    calendar = FeedCalendar.of(history)
    keys = history.select(
        cells.parse_integer("productCode").alias("id"),
        calendar.feed_no().alias("feed_no"),
    )
    product_counts = (
        keys.where("id is not null")
        .distinct()
        .selectExpr(
            "feed_no", f"lag(feed_no) {_FEED_WINDOW} = feed_no - 1 as carried_over"
        )
        .groupBy("feed_no")
        .agg(F.expr("count(*) as products"), F.expr("count_if(carried_over) as kept"))
    )
    return (
        calendar.frame(history.sparkSession)
        .join(product_counts, "feed_no", "left")
        .fillna(0)
        .selectExpr("*", "lag(products, 1, 0) over (order by feed_no) as before")
        .selectExpr(
            "feed_date",
            "products",
            "products - kept as added",
            "before - kept as missing",
            "try_divide(before - kept, before) as missing_share",
            f"(before - kept) * {threshold.denominator} > before * {threshold.numerator} as alarm",
        )
    )


def feed_drift(
    history: DataFrame, columns: Sequence[str] = ("prod_categ", *ATTRIBUTE_COLUMNS)
) -> DataFrame:
    """Compute the share of blanks and the total variation ``distance`` from the previous feed, per feed and column.

    Shares sum to one in both feeds, so the distance equals the sum of the share increases. Values missing from
    the current feed therefore need no row.
    """
    distinct_rows = history.select("feed_date", "line_no", *columns).distinct()
    values = distinct_rows.select("feed_date", cells.unpivot_columns(columns, "value"))
    value_counts = checkpoint(
        values.groupBy("feed_date", "column_name", "value").count()
    )
    feed_totals = value_counts.groupBy("feed_date", "column_name").agg(
        F.expr("sum(count) as feed_rows")
    )
    feed_totals = feed_totals.selectExpr(
        "*",
        "row_number() over (partition by column_name order by feed_date) as feed_no",
    )
    last_seen_sql = "lag(struct(feed_no, share)) over (partition by column_name, value order by feed_no)"
    share_increase_sql = (
        "greatest(share - if(last_seen.feed_no = feed_no - 1, last_seen.share, 0), 0)"
    )
    return (
        lookup(
            value_counts,
            materialize_with_stats(feed_totals),
            ["feed_date", "column_name"],
        )
        .withColumn("share", F.expr("count / feed_rows"))
        .withColumn("last_seen", F.expr(last_seen_sql))
        .groupBy("feed_date", "column_name")
        .agg(
            F.expr("sum(if(value = '', share, 0)) as blank_share"),
            F.expr(
                f"if(max(feed_no) > 1, least(sum({share_increase_sql}), 1), null) as distance"
            ),
        )
    )


def product_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's title, price and availability.

    While a product is absent from the feeds it is not ``listed``, is out of stock, and keeps its title and price.
    """
    calendar = FeedCalendar.of(history)
    listings = deduplicate_feed(
        history,
        per=["feed_date"],
        title=F.col("summary"),
        price=cells.parse_number("salePrice"),
        in_stock=cells.has_stock(),
    )
    state_sql = "struct(listed, title, price, in_stock)"
    return (
        listings.withColumn("feed_no", calendar.feed_no())
        .selectExpr(
            "*",
            f"lead(feed_no, 1, {len(calendar) + 1}) {_FEED_WINDOW} > feed_no + 1 as then_absent",
        )
        .selectExpr(
            "*", "explode(if(then_absent, array(true, false), array(true))) as listed"
        )
        .withColumns(
            {
                "feed_no": F.expr("if(listed, feed_no, feed_no + 1)"),
                "in_stock": F.expr("listed and in_stock"),
            }
        )
        .selectExpr(
            "*", f"lag({state_sql}) {_FEED_WINDOW} <=> {state_sql} as unchanged"
        )
        .where("not unchanged")
        .select(
            "id",
            F.expr(f"row_number() {_FEED_WINDOW} as version"),
            calendar.date_of("feed_no").alias("valid_from"),
            calendar.date_of(f"lead(feed_no) {_FEED_WINDOW}").alias("valid_to"),
            "listed",
            "title",
            "price",
            F.expr(f"if(in_stock, '{IN_STOCK}', '{OUT_OF_STOCK}') as availability"),
        )
    )


def out_of_stock_spells(history: DataFrame) -> DataFrame:
    """Find each run of consecutive feeds in which a product was sold out or absent, with its restock date.

    This is a gaps-and-islands query: each in-stock row starts a new group for its product. The feeds between that
    row and the start of the next group form one out-of-stock period.
    """
    calendar = FeedCalendar.of(history)
    return (
        deduplicate_feed(history, per=["feed_date"], available=cells.has_stock())
        .withColumn("feed_no", calendar.feed_no())
        .selectExpr(
            "*",
            f"count_if(available) {_FEED_WINDOW} as stretch",
            f"lead(feed_no, 1, {len(calendar) + 1}) {_FEED_WINDOW} as next_listed",
        )
        .groupBy("id", "stretch")
        .agg(
            F.expr("min(feed_no + int(available)) as start"),
            F.expr("max(next_listed) as back"),
            F.expr("int(count_if(not available)) as sold_out_feeds"),
        )
        .where("back > start")
        .select(
            "id",
            calendar.date_of("start").alias("start_date"),
            calendar.date_of("back").alias("back_date"),
            F.expr("back - start as feeds"),
            F.expr("back - start - sold_out_feeds as delisted_feeds"),
        )
    )


def retirement_candidates(history: DataFrame, min_missed_feeds: int = 3) -> DataFrame:
    """Find products absent from all of the latest ``min_missed_feeds`` feeds. The catalog retains them indefinitely."""
    calendar = FeedCalendar.of(history)
    return (
        history.select(cells.parse_integer("productCode").alias("id"), "feed_date")
        .where("id is not null")
        .groupBy("id")
        .agg(
            F.expr("min(feed_date) as first_listed"),
            F.expr("max(feed_date) as feed_date"),
        )
        .withColumn("missed_feeds", len(calendar) - calendar.feed_no())
        .where(f"missed_feeds >= {min_missed_feeds:d}")
        .withColumnRenamed("feed_date", "last_listed")
    )
