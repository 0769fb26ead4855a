"""Summary statistics over a feed archive, computed from small, mergeable partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.functions.quoting import quote
from shelfwright.operators.feed import deduplicate_feed
from shelfwright.operators.lookup import MeasuredFrame, lookup
from shelfwright.schema import FEED_COLUMNS

# HyperLogLog sketches of 2**16 registers: at most 64 KB each, with a standard error of 0.4%.
_REGISTER_BITS = 16
# Quantiles are within 1/2000 of the requested rank.
_QUANTILE_ACCURACY = 2000


def estimate_column_cardinality(
    history: DataFrame, columns: Sequence[str] = FEED_COLUMNS
) -> DataFrame:
    """Estimate the number of distinct non-empty values in each column of each feed."""
    sketch_template = "hll_sketch_agg(if({cell} != '', xxhash64({cell}), null), {bits})"
    estimates = [
        F.hll_sketch_estimate(
            F.expr(sketch_template.format(cell=quote(column), bits=_REGISTER_BITS))
        ).alias(column)
        for column in columns
    ]
    return (
        history.groupBy("feed_date")
        .agg(*estimates)
        .unpivot("feed_date", None, "column_name", "distinct_values")
    )


def estimate_price_quantiles(
    history: DataFrame,
    departments: MeasuredFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate sale price percentiles per feed and department, using each product's first category code."""
    listings = deduplicate_feed(
        history,
        per=["feed_date"],
        code=cells.first_code(),
        price=cells.parse_number("salePrice"),
    )
    quantiles = F.percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lookup(listings.where("price is not null"), departments, "code", "inner")
        .groupBy("feed_date", "department")
        .agg(
            F.expr("count(*) as products"),
            quantiles.alias("price"),
            F.lit(list(percentiles)).alias("percent"),
        )
        .selectExpr(
            "feed_date", "department", "products", "inline(arrays_zip(percent, price))"
        )
        .select("feed_date", "department", "percent", "products", "price")
    )


def find_frequent_categories(history: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find category codes that appear in at least ``min_percent`` percent of all rows.

    The counts are exact. Each task shuffles one partial count per distinct code, which is cheaper in Spark than
    building a frequent-items sketch.
    """
    total_rows = history.count()
    return (
        history.select(
            F.explode(F.array_distinct(cells.category_codes())).alias("code")
        )
        .groupBy("code")
        .agg(
            F.expr("count(*) as estimated_rows"), F.expr(f"{total_rows}L as total_rows")
        )
        .where(f"code != '' and 100 * estimated_rows >= {min_percent:d} * total_rows")
    )


def estimate_catalog_growth(history: DataFrame) -> DataFrame:
    """Estimate the listed, cumulative and delisted product counts as of each feed.

    The catalog size comes from a running union of one sketch per feed, so the keys themselves are never shuffled.
    """
    keys = history.select("feed_date", cells.parse_integer("productCode").alias("id"))
    sketches = keys.groupBy("feed_date").agg(
        F.expr(f"hll_sketch_agg(id, {_REGISTER_BITS}) as sketch")
    )
    product_counts = sketches.selectExpr(
        "feed_date",
        "hll_sketch_estimate(sketch) as listed_products",
        "hll_sketch_estimate(hll_union_agg(sketch) over (order by feed_date)) as catalog_products",
    )
    return product_counts.selectExpr(
        "*", "greatest(catalog_products - listed_products, 0) as delisted_products"
    )
