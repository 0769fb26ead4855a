"""Data quality checks on a single product feed before it is loaded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.functions.rules import matching_rule_names
from shelfwright.operators.feed import FATAL_RULES, WARNING_RULES, deduplicate_feed
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.ranking import compute_lower_medians
from shelfwright.schema import ATTRIBUTE_COLUMNS, FEED_COLUMNS
from shelfwright.sources.scratch import checkpoint

# Common number formatting errors, each mapped to a full-match regex and the SQL that corrects the value.
# A comma before exactly three digits is a thousands separator only in a count or before a decimal point.
_PRICE_REPAIRS = {
    "currency_sign": (r"\$ *[0-9]+(\.[0-9]+)?", "trim(substr(cell, 2))"),
    "decimal_comma": ("[0-9]+,[0-9]{1,2}", "replace(cell, ',', '.')"),
    "thousands_mark": (r"[0-9]{1,3}(,[0-9]{3})++\.[0-9]+", "replace(cell, ',', '')"),
}
_COUNT_REPAIRS = {
    "thousands_mark": ("[0-9]{1,3}(,[0-9]{3})++", "replace(cell, ',', '')"),
    "zero_fraction": (r"[0-9]+\.0*", "substring_index(cell, '.', 1)"),
    "lower_bound": (r"[0-9]+\+", "replace(cell, '+', '')"),
}

# Publication date formats, each mapped to a full-match regex and the SQL that yields an ISO 8601 timestamp with offset.
_DATE_FORMATS = {
    "zoned_time": (
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)",
        "cell",
    ),
    "date_only": (r"\d{4}-\d\d-\d\d", "cell || 'T00:00:00Z'"),
    "day_first": (
        r"\d\d/\d\d/\d{4}",
        "array_join(reverse(split(cell, '/')), '-') || 'T00:00:00Z'",
    ),
}


def feed_problems(validated_feed: DataFrame) -> DataFrame:
    """Return one row per feed row and violated rule. A violation fails the load (``fatal``) or drops the row's sizes."""
    reason = F.explode(matching_rule_names({**FATAL_RULES, **WARNING_RULES}))
    problems = validated_feed.select("line_no", reason.alias("reason"), "productCode")
    return problems.withColumn("fatal", F.col("reason").isin(*FATAL_RULES))


def profile_columns(
    feed: DataFrame, columns: Sequence[str] = FEED_COLUMNS
) -> DataFrame:
    """Profile column completeness, numeric content and cardinality to help choose tags, attributes and materials."""
    value_counts = (
        feed.select(cells.unpivot_columns(columns, "value"))
        .groupBy("column_name", "value")
        .count()
    )
    placeholder_rows = feed.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))), F.lit(""), F.lit(0)
    )
    return (
        value_counts.union(placeholder_rows)
        .withColumns(
            {
                "number": cells.parse_number("value"),
                "filled": F.expr("if(value = '', 0, count)"),
            }
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(count - filled) as blank_rows"),
            F.expr("sum(filled) as filled_rows"),
            F.expr("sum(if(number is null, 0, count)) as numeric_rows"),
            F.expr("count_if(filled > 0) as distinct_values"),
            F.expr("max(length(value)) as max_length"),
            F.expr(
                "min(if(filled > 0, struct(-filled, value), null)).value as top_value"
            ),
            F.expr("max(filled) as top_rows"),
        )
    )


def find_spelling_variants(
    feed: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Find attribute values that differ only in case or spacing, which splits one facet value into several.

    ``preferred`` is the spelling that most products use.
    """
    spellings = checkpoint(
        deduplicate_feed(feed, *columns)
        .select(cells.unpivot_columns(columns, "spelling"))
        .where("trim(spelling) != ''")
        .groupBy("column_name", "spelling")
        .agg(F.expr("count(*) as products"))
        .withColumn(
            "normal_form", F.expr("regexp_replace(trim(lower(spelling)), ' +', ' ')")
        )
    )
    preferred = spellings.groupBy("column_name", "normal_form").agg(
        F.expr("min(struct(-products, spelling)).spelling as preferred"),
        F.expr("count(*) as spellings"),
    )
    variants = lookup(
        spellings,
        materialize_with_stats(preferred.where("spellings > 1")),
        ["column_name", "normal_form"],
        "inner",
    )
    return variants.select(
        "column_name", "spelling", "normal_form", "products", "preferred"
    )


def find_price_outliers(
    feed: DataFrame, factor: int = 8, min_prices: int = 5
) -> DataFrame:
    """Find products priced more than ``factor`` times above or below the median for their first category code.

    The median is exact and uses only positive prices. Codes with fewer than ``min_prices`` such prices are skipped.
    """
    listings = deduplicate_feed(
        feed, code=cells.first_code(), price=cells.parse_number("salePrice")
    )
    prices = checkpoint(listings.where("price is not null").drop("line_no"))
    medians = compute_lower_medians(prices.where("price > 0"), "code", "price").where(
        f"size >= {min_prices:d}"
    )
    direction_sql = f"case when price > median * {factor:d} then 'high' when price * {factor:d} < median then 'low' end"
    return (
        lookup(prices, materialize_with_stats(medians), "code", "inner")
        .selectExpr(
            "id",
            "code",
            "price",
            "median as median_price",
            f"{direction_sql} as direction",
        )
        .where("direction is not null")
    )


def repairable_cells(feed: DataFrame) -> DataFrame:
    """Propose corrections for malformed but unambiguous price and inventory values, such as '49,90'."""
    repair_sql = f"if(column_name = 'inventory', {_first_matching_format_sql(_COUNT_REPAIRS)}, {_first_matching_format_sql(_PRICE_REPAIRS)})"
    return (
        feed.select(
            "line_no",
            cells.unpivot_columns(("salePrice", "listPrice", "inventory"), "written"),
        )
        .withColumn("cell", F.trim("written"))
        .withColumn("repair", F.expr(repair_sql))
        .where("repair is not null")
        .selectExpr(
            "line_no",
            "column_name",
            "written",
            "repair.form as mistake",
            "repair.text as proposed",
        )
    )


def publication_times(feed: DataFrame) -> DataFrame:
    """Parse each product's ``date_published`` into a timestamp and report the detected format as ``form``.

    The mapping copies this value unparsed, so this previews what enabling the field would publish. Dates without
    a time default to midnight UTC. The timestamp is null when ``form`` is 'blank', 'unknown' or 'impossible'.
    """
    format_sql = """case when cell = '' then 'blank' when read is null then 'unknown'
                   when published_at is null then 'impossible' else read.form end"""
    return (
        deduplicate_feed(feed, cell=F.col("date_published"))
        .withColumn("read", F.expr(_first_matching_format_sql(_DATE_FORMATS)))
        .withColumn("published_at", F.expr("try_cast(read.text as timestamp_ltz)"))
        .selectExpr(
            "id", "cell as date_published", f"{format_sql} as form", "published_at"
        )
    )


def _first_matching_format_sql(formats: Mapping[str, tuple[str, str]]) -> str:
    """Build SQL returning the first format that ``cell`` matches (``form``) and its normalized ``text``, or null."""
    branches = [
        rf"when cell rlike r'\A(?:{pattern})\z' then named_struct('form', '{format_name}', 'text', {rewrite_sql})"
        for format_name, (pattern, rewrite_sql) in formats.items()
    ]
    return f"case {' '.join(branches)} end"


def repeated_deliveries(files: DataFrame) -> DataFrame:
    """Find archived files that duplicate an earlier file of the same kind. Content is hashed to avoid shuffling it."""
    digests = checkpoint(
        files.selectExpr("file_id", "file_name", "kind", "sha2(content, 256) as digest")
    )
    originals = digests.groupBy("kind", "digest").agg(
        F.expr("min(file_id) as first_file_id")
    )
    duplicates = lookup(
        digests, materialize_with_stats(originals), ["kind", "digest"]
    ).where("file_id > first_file_id")
    return duplicates.select("file_id", "file_name", "kind", "first_file_id")
