"""Dry-run reports for a catalog refresh. Each report shuffles only the fields it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfwright.functions import cells
from shelfwright.functions.records import department_name
from shelfwright.functions.rules import matching_rule_names
from shelfwright.operators.mapping import product_fields
from shelfwright.operators.merge import match_by_product_key
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.schema import CATALOG_SCHEMA

# Fields compared for change detection, each mapped to its path in a catalog row and its column in a validated feed.
_COMPARED_FIELDS = {
    "title": ("title", "summary"),
    "description": ("description", "description"),
    "uri": ("uri", "product_global_url"),
    "categories": ("categories", "breadcrumbs"),
    "price": ("priceInfo.price", "sale_price"),
    "originalPrice": ("priceInfo.originalPrice", "list_price"),
    "availability": ("availability", "availability"),
    "availableQuantity": ("availableQuantity", "quantity"),
}


def find_changed_products(catalog: DataFrame, validated_feed: DataFrame) -> DataFrame:
    """Find stored products whose values differ in the feed, with their ``changed_fields``."""
    stored = F.expr(
        f"struct({', '.join(f'{path} as {name}' for name, (path, _) in _COMPARED_FIELDS.items())})"
    )
    incoming = validated_feed.withColumn("availability", cells.availability("quantity"))
    change_rules = {
        name: f"not stored.{name} <=> incoming.{column}"
        for name, (_, column) in _COMPARED_FIELDS.items()
    }
    return (
        match_by_product_key(
            catalog,
            stored,
            incoming,
            [column for _, column in _COMPARED_FIELDS.values()],
        )
        .withColumn("changed_fields", matching_rule_names(change_rules))
        .where("action = 'replaced' and size(changed_fields) > 0")
        .selectExpr(
            "product_key as id",
            "changed_fields",
            "stored.price as old_price",
            "incoming.sale_price as new_price",
            "stored.availableQuantity as old_quantity",
            "incoming.quantity as new_quantity",
        )
    )


def summarize_by_department(
    catalog: DataFrame,
    validated_feed: DataFrame,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Count products and sum their stock before and after the refresh, per resulting department and action."""
    stored = F.struct(
        department_name("categories", options.separator).alias("department_name"),
        "availableQuantity",
    )
    incoming = validated_feed.withColumn(
        "department_name", department_name("breadcrumbs", options.separator)
    )
    old_quantity_sql = "coalesce(stored.availableQuantity, 0)"
    return (
        match_by_product_key(catalog, stored, incoming, ["department_name", "quantity"])
        .groupBy(
            F.expr(
                "coalesce(incoming.department_name, stored.department_name) as department_name"
            ),
            "action",
        )
        .agg(
            F.expr("count(*) as products"),
            F.expr(f"sum({old_quantity_sql}) as quantity_before"),
            F.expr(
                f"sum(if(action = 'held', {old_quantity_sql}, coalesce(incoming.quantity, 0))) as quantity_after"
            ),
        )
    )


def find_lost_manual_fields(
    catalog: DataFrame,
    validated_feed: DataFrame,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one row per replaced product and manually entered ``field`` it would lose because no feed supplies it."""
    mapped_fields = product_fields(options)
    presence_rules = {
        field.name: (
            f"size({field.name}) > 0"
            if isinstance(field.dataType, ArrayType)
            else f"{field.name} is not null"
        )
        for field in CATALOG_SCHEMA
        if field.name not in mapped_fields
    }
    joined = match_by_product_key(
        catalog,
        F.struct(matching_rule_names(presence_rules).alias("fields")),
        validated_feed,
        ["good"],
    )
    return joined.where("action = 'replaced'").selectExpr(
        "product_key as id", "explode(stored.fields) as field"
    )
