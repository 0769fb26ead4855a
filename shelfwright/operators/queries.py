"""Run individual catalog load steps against a directory of input tables to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions import cells, fields
from shelfwright.operators import catalog, feed, mapping, merge, taxonomy
from shelfwright.operators.lookup import lookup
from shelfwright.operators.profiles import validate_profiles, apply_mapping_profiles
from shelfwright.options import MappingOptions
from shelfwright.sources.tables import Tables

# The fields that the mapping sets on a newly mapped product, including two that it always leaves empty.
_MAPPED_FIELDS = (
    "id type primaryProductId categories title description attributes tags priceInfo availability "
    "availableQuantity fulfillmentInfo uri images audience sizes materials"
).split()


def dedupe_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category code, flagging codes with conflicting duplicates."""
    return taxonomy.dedupe_categories(Tables(spark, data_dir)["category_feed"])


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breadcrumb, depth and department of every category that resolves to a root."""
    tree = taxonomy.resolve_tree(Tables(spark, data_dir)["category_feed"])
    return tree.frame.where("path is not null").select(
        "code", "path", "depth", "department"
    )


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every category with itself and each of its ancestors."""
    return taxonomy.explode_ancestors(
        taxonomy.resolve_ancestry(Tables(spark, data_dir)["category_feed"])
    )


def category_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's category code list, falling back to the gallery list when the main one is blank."""
    return Tables(spark, data_dir)["product_feed"].select(
        "line_no", cells.code_list().alias("code_list")
    )


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category code in the feed with its usage count and breadcrumb (null if unresolved)."""
    tables = Tables(spark, data_dir)
    codes = tables["product_feed"].select(
        F.explode(cells.category_codes()).alias("code")
    )
    code_counts = codes.groupBy("code").agg(F.expr("count(*) as uses"))
    return lookup(
        code_counts,
        taxonomy.resolve_tree(tables["category_feed"]).select("code", "path"),
        "code",
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's category assignments with their breadcrumbs (null if unresolved)."""
    tables = Tables(spark, data_dir)
    return taxonomy.placements(
        tables["product_feed"], taxonomy.resolve_tree(tables["category_feed"])
    )


def type_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key, prices and inventory of each feed row. Unparseable values become null."""
    typed = feed.with_typed_columns(Tables(spark, data_dir)["product_feed"])
    projected = typed.selectExpr(
        "line_no", "product_key as id", "sale_price", "list_price", "quantity"
    )
    return projected.withColumn("availability", cells.availability("quantity"))


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feed row per product key, listing the columns in which its duplicates conflict."""
    return feed.dedupe_products(Tables(spark, data_dir)["product_feed"])


def map_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid feed row to a nested product using the default options."""
    tables = Tables(spark, data_dir)
    validated_feed = feed.validate_feed(
        tables["product_feed"], taxonomy.resolve_tree(tables["category_feed"])
    )
    return mapping.map_products(validated_feed).selectExpr("line_no", *_MAPPED_FIELDS)


def custom_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags, attributes and materials per mapping profile. Log and skip profiles with unknown columns."""
    tables = Tables(spark, data_dir)
    products = tables["product_feed"]
    return apply_mapping_profiles(
        products, validate_profiles(tables["mapping_profiles"], products).accepted
    )


def available_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ``availableTime`` (its unparsed publication date) with that option enabled."""
    field_exprs = mapping.configured_fields(MappingOptions(available_time=True))
    products = feed.deduplicate_feed(
        Tables(spark, data_dir)["product_feed"],
        availableTime=field_exprs["availableTime"],
    )
    return products.drop("line_no")


def product_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's size labels and a status that distinguishes unsized products from malformed lists."""
    product_feed = Tables(spark, data_dir)["product_feed"]
    return product_feed.select(
        "line_no",
        fields.sizes_status().alias("status"),
        fields.size_labels().alias("labels"),
    )


def _preview_mapped_fields(
    spark: SparkSession, data_dir: str, *field_names: str
) -> DataFrame:
    """Return the given fields under the default mapping for every feed row, including invalid rows."""
    field_exprs = mapping.product_fields()
    typed = feed.with_typed_columns(Tables(spark, data_dir)["product_feed"])
    return typed.select(
        "line_no", *[field_exprs[name].alias(name) for name in field_names]
    )


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, type and primary product ID of each feed row."""
    return _preview_mapped_fields(spark, data_dir, "id", "type", "primaryProductId")


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass-through fields of each feed row under their catalog names."""
    return _preview_mapped_fields(
        spark, data_dir, "title", "description", "availableQuantity", "uri"
    )


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key/value attributes of each feed row."""
    return _preview_mapped_fields(spark, data_dir, "attributes")


def attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each populated attribute with its searchable and indexable flags and its feed row count."""
    entries = product_attributes(spark, data_dir).selectExpr("inline(attributes)")
    return entries.groupBy("key", "value.searchable", "value.indexable").agg(
        F.expr("count(*) as feed_rows")
    )


def product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags of each feed row."""
    return _preview_mapped_fields(spark, data_dir, "tags")


def product_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materials of each feed row."""
    return _preview_mapped_fields(spark, data_dir, "materials")


def price_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price struct of each feed row."""
    return _preview_mapped_fields(spark, data_dir, "priceInfo")


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock status and quantity of each feed row."""
    return _preview_mapped_fields(spark, data_dir, "availability", "availableQuantity")


def product_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image of each feed row."""
    return _preview_mapped_fields(spark, data_dir, "images")


def constant_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row's fulfillment and audience fields, which are cleared because a feed cannot supply them."""
    return map_products(spark, data_dir).select(
        "line_no", "fulfillmentInfo", "audience"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every stored row to the catalog schema, replacing null arrays with empty ones."""
    return catalog.conform_to_schema(
        Tables(spark, data_dir)["stored_catalog"], "row_no"
    )


def merge_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge key of each stored row, or null if it has no valid key."""
    return catalog.with_product_key(Tables(spark, data_dir)["stored_catalog"]).select(
        "row_no", "id", "product_key"
    )


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the keys of the stored catalog and the feed before a merge."""
    tables = Tables(spark, data_dir)
    return merge.reconcile_keys(tables["stored_catalog"], tables["product_feed"])


def delist_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored products missing from the feed, marked out of stock and otherwise unchanged."""
    tables = Tables(spark, data_dir)
    return merge.delist_missing(tables["stored_catalog"], tables["product_feed"])
