"""Data quality checks on nested product records before they are published to search and recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.limits import LIMIT_RULES
from shelfwright.functions.records import department_name
from shelfwright.functions.rules import count_rule_matches, matching_rule_names
from shelfwright.operators.catalog import deduplicate_catalog
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.sources.json_lines import parse_products
from shelfwright.sources.scratch import checkpoint

CONTENT_GAPS = {
    "no_title": "coalesce(title, '') = ''",
    "no_description": "coalesce(description, '') = ''",
    "no_uri": "coalesce(uri, '') = ''",
    "no_image": "exists(images.uri, address -> address != '') is not true",
    "no_price": "(priceInfo.price > 0 and priceInfo.price < double('inf')) is not true",
    "no_attributes": "(size(attributes.key) > 0) is not true",
}


def check_required_fields(lines: DataFrame) -> DataFrame:
    """Return one row per JSON line and validation ``problem`` that would cause the catalog to reject it."""
    return parse_products(lines).selectExpr(
        "line_no", "explode(problems) as problem", "product.id"
    )


def find_limit_violations(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog row and exceeded limit. Limits are inclusive."""
    return catalog.select(
        "row_no", F.explode(matching_rule_names(LIMIT_RULES)).alias("rule"), "id"
    )


def summarize_completeness(
    catalog: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count complete products and products with each content gap, per department."""
    products = deduplicate_catalog(
        catalog,
        department_name=department_name("categories", options.separator),
        **{gap: F.expr(condition) for gap, condition in CONTENT_GAPS.items()},
    )
    is_complete = f"not ({' or '.join(CONTENT_GAPS)})"
    count_rules = {
        "products": "true",
        **{gap: gap for gap in CONTENT_GAPS},
        "complete": is_complete,
    }
    return products.groupBy("department_name").agg(*count_rule_matches(count_rules))


def gtin_problems(catalog: DataFrame) -> DataFrame:
    """Find products whose manually entered GTIN is 'malformed', has a 'bad_check_digit', or is 'shared' with another.

    A GTIN has 8, 12, 13 or 14 digits and is zero-padded to 14 for comparison. The check digit is valid if the
    padded digits, weighted 3, 1, 3, ..., sum to a multiple of ten.
    """
    padded_gtin = F.expr(
        r"if(gtin rlike r'\A(\d{8}|\d{12,14})\z', lpad(gtin, 14, '0'), null)"
    )
    gtins = checkpoint(
        deduplicate_catalog(catalog, "gtin")
        .where("gtin is not null")
        .withColumn("padded", padded_gtin)
    )
    duplicates = gtins.groupBy("padded").count().where("count > 1")
    checksum_sql = " + ".join(
        f"{1 + 2 * (pos % 2)} * int(substr(padded, {pos}, 1))" for pos in range(1, 15)
    )
    problem_sql = f"""case when padded is null then 'malformed' when ({checksum_sql}) % 10 != 0 then 'bad_check_digit'
                       when count is not null then 'shared' end"""
    validated = lookup(gtins, materialize_with_stats(duplicates), "padded").selectExpr(
        "product_key as id", "gtin", f"{problem_sql} as problem"
    )
    return validated.where("problem is not null")
