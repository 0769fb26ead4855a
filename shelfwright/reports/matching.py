"""Record linkage and similarity matching for related products with different keys."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.operators.catalog import deduplicate_catalog
from shelfwright.operators.chains import connected_components
from shelfwright.operators.feed import deduplicate_feed, with_typed_columns
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.merge import match_by_product_key
from shelfwright.operators.similarity import find_top_k_similar, find_similar_pairs
from shelfwright.schema import IN_STOCK, OUT_OF_STOCK
from shelfwright.sources.scratch import checkpoint

_URL_COLUMNS = ("product_global_url", "main_sq_gy_800X800")


def find_linked_listing_groups(feed: DataFrame) -> DataFrame:
    """Find connected components of products that share a page or image URL.

    Each product is linked only to the smallest id with the same URL, so a placeholder image on n products
    produces n edges rather than n squared.
    """
    join_keys = ["column_name", "address"]
    product_urls = deduplicate_feed(feed, *_URL_COLUMNS).select(
        "id", cells.unpivot_columns(_URL_COLUMNS, "address")
    )
    product_urls = checkpoint(product_urls.where("address != ''"))
    shared_urls = (
        product_urls.groupBy(*join_keys)
        .agg(F.expr("min(id) as hub"), F.expr("count(*) as users"))
        .where("users > 1")
    )
    edges = lookup(
        product_urls, materialize_with_stats(shared_urls), join_keys, "inner"
    ).selectExpr("id as a", "hub as b")
    members = checkpoint(
        connected_components(edges).selectExpr("node as id", "component as group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) as group_size"))
    return lookup(members, materialize_with_stats(group_sizes), "group_id").select(
        "id", "group_id", "group_size"
    )


def find_relisted_products(
    catalog: DataFrame, feed: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Match products missing from the feed to new products by title token similarity."""
    typed_feed = with_typed_columns(feed).withColumn("good", F.lit(True))
    titles = (
        match_by_product_key(catalog, F.struct("title"), typed_feed, ["summary"])
        .where("action != 'replaced'")
        .withColumn("title", F.coalesce("stored.title", "incoming.summary"))
        .selectExpr("product_key as id", "incoming is null as is_left", "title")
    )
    pairs = find_similar_pairs(
        titles.select("id", "is_left", cells.words("title").alias("elements")),
        threshold,
    )
    return pairs.toDF("old_id", "new_id", "similarity")


def find_substitutes(catalog: DataFrame, top_k: int = 5) -> DataFrame:
    """Find the ``top_k`` in-stock substitutes for each out-of-stock product, ranked by attribute similarity.

    The first breadcrumb is hashed into every (key, text) feature, so only products that share it can match.
    """
    feature_sql = "concat(hash(a.key), ':', xxhash64(get(categories, 0), a.key, text))"
    attribute_features_sql = (
        f"transform(array_compact(a.value.text), text -> {feature_sql})"
    )
    text_attributes_sql = (
        "filter(attributes, a -> a.key is not null and a.value.text is not null)"
    )
    product_features_sql = (
        f"flatten(transform({text_attributes_sql}, a -> {attribute_features_sql}))"
    )
    products = deduplicate_catalog(
        catalog,
        "availability",
        placed=F.expr("get(categories, 0) is not null"),
        elements=F.expr(product_features_sql),
    )
    feature_sets = products.where(
        f"placed and availability in ('{IN_STOCK}', '{OUT_OF_STOCK}')"
    ).selectExpr(
        "product_key as id", f"availability = '{OUT_OF_STOCK}' as is_left", "elements"
    )
    matches = find_top_k_similar(
        feature_sets, top_k, facet="substring_index(element, ':', 1)"
    )
    return matches.selectExpr(
        "left_id as id", "rank", "right_id as substitute_id", "similarity"
    )
