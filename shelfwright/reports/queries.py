"""Named queries that run each report on its input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.feed import validate_feed
from shelfwright.operators.lookup import MeasuredFrame
from shelfwright.operators.taxonomy import resolve_departments, resolve_tree
from shelfwright.reports import (
    catalog_quality,
    estimates,
    feed_quality,
    history,
    matching,
    refresh_preview,
    storefront,
    taxonomy,
)
from shelfwright.session import run_concurrently
from shelfwright.sources.store import Store
from shelfwright.sources.tables import Tables


def _load_validated_feed(tables: Tables) -> DataFrame:
    return validate_feed(tables["product_feed"], resolve_tree(tables["category_feed"]))


def _resolve_old_and_new_trees(tables: Tables) -> list[MeasuredFrame]:
    old_categories = tables["prior_categories"]
    new_categories = tables["category_feed"]
    return run_concurrently(
        tables.spark,
        lambda: resolve_tree(old_categories),
        lambda: resolve_tree(new_categories),
    )


def feed_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rule violations in today's feed that would fail the load or drop a row's sizes."""
    return feed_quality.feed_problems(_load_validated_feed(Tables(spark, data_dir)))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, numeric content and cardinality of each column in today's feed."""
    return feed_quality.profile_columns(Tables(spark, data_dir)["product_feed"])


def attribute_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute values that differ only in case or spacing, with their most common spelling."""
    return feed_quality.find_spelling_variants(Tables(spark, data_dir)["product_feed"])


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale prices more than eight times above or below their category's median."""
    return feed_quality.find_price_outliers(Tables(spark, data_dir)["product_feed"])


def repairable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for malformed but unambiguous price and inventory values."""
    return feed_quality.repairable_cells(Tables(spark, data_dir)["product_feed"])


def publication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's publication date into a timestamp and report its source format."""
    return feed_quality.publication_times(Tables(spark, data_dir)["product_feed"])


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate an earlier file."""
    return feed_quality.repeated_deliveries(Tables(spark, data_dir)["feed_files"])


def gtin_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products whose GTIN is malformed, has an invalid check digit or is shared with another product."""
    return catalog_quality.gtin_problems(Tables(spark, data_dir)["stored_catalog"])


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON records that are malformed or missing an id, title or image URI."""
    return catalog_quality.check_required_fields(
        Tables(spark, data_dir)["product_json"]
    )


def limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that exceed a limit on tags, attributes or materials."""
    return catalog_quality.find_limit_violations(
        Tables(spark, data_dir)["stored_catalog"]
    )


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored products missing content needed for search and recommendations, per department."""
    return catalog_quality.summarize_completeness(
        Tables(spark, data_dir)["stored_catalog"]
    )


def catalog_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products whose values differ in today's feed, with the changed fields."""
    tables = Tables(spark, data_dir)
    return refresh_preview.find_changed_products(
        tables["stored_catalog"], _load_validated_feed(tables)
    )


def refresh_preview_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what today's refresh would insert, replace, hold or delist, and the stock changes, per department."""
    tables = Tables(spark, data_dir)
    return refresh_preview.summarize_by_department(
        tables["stored_catalog"], _load_validated_feed(tables)
    )


def fields_lost_on_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered catalog fields that today's refresh would clear."""
    tables = Tables(spark, data_dir)
    return refresh_preview.find_lost_manual_fields(
        tables["stored_catalog"], _load_validated_feed(tables)
    )


def unresolved_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories with no path to a root, distinguishing orphans from cycles."""
    return taxonomy.unresolved_categories(Tables(spark, data_dir)["category_feed"])


def broken_category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the root causes of category errors, with the number of feed rows that each one blocks."""
    tables = Tables(spark, data_dir)
    return taxonomy.broken_category_impact(
        tables["product_feed"], tables["category_feed"]
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product count, stock and price range for each category, including its descendants."""
    tables = Tables(spark, data_dir)
    return taxonomy.category_rollup(tables["product_feed"], tables["category_feed"])


def ambiguous_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct categories that produce the same breadcrumb."""
    return taxonomy.ambiguous_breadcrumbs(
        resolve_tree(Tables(spark, data_dir)["category_feed"])
    )


def taxonomy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories added, removed, moved, renamed or otherwise affected since the prior tree."""
    return taxonomy.taxonomy_changes(
        *_resolve_old_and_new_trees(Tables(spark, data_dir))
    )


def taxonomy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose breadcrumbs change, or that stop or start loading, under today's tree."""
    tables = Tables(spark, data_dir)
    return taxonomy.taxonomy_change_impact(
        tables["product_feed"], *_resolve_old_and_new_trees(tables)
    )


def stale_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breadcrumbs in the stored catalog that today's tree no longer produces."""
    tables = Tables(spark, data_dir)
    tree = resolve_tree(tables["category_feed"])
    return taxonomy.stale_breadcrumbs(
        tables["stored_catalog"], tree, tables["product_feed"]
    )


def mass_delist_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added and missing keys per archived feed, flagging feeds that drop over 20% of the previous keys."""
    return history.detect_mass_delisting(Tables(spark, data_dir)["feed_history"])


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each mapped column's value distribution between consecutive archived feeds."""
    return history.feed_drift(Tables(spark, data_dir)["feed_history"])


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of each product's title, price and availability."""
    versions = history.product_versions(Tables(spark, data_dir)["feed_history"])
    return Store.temporary(spark, "history").publish("product_versions", versions)


def out_of_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long products stay sold out or absent, and when they are restocked."""
    return history.out_of_stock_spells(Tables(spark, data_dir)["feed_history"])


def retirement_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products absent from all of the three latest feeds."""
    return history.retirement_candidates(Tables(spark, data_dir)["feed_history"])


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of each archived feed."""
    return estimates.estimate_column_cardinality(
        Tables(spark, data_dir)["feed_history"]
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per archived feed and department."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_price_quantiles(
        tables["feed_history"], resolve_departments(tables["category_feed"])
    )


def approx_heavy_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all category codes, defined as those that appear in at least 1% of all archived rows."""
    return estimates.find_frequent_categories(Tables(spark, data_dir)["feed_history"])


def approx_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the catalog size and delisted count as of each feed, given that products are never deleted."""
    return estimates.estimate_catalog_growth(Tables(spark, data_dir)["feed_history"])


def flatten_catalog_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored products' attributes into a table of values."""
    return storefront.flatten_attributes(Tables(spark, data_dir)["stored_catalog"])


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored products per breadcrumb for every indexable attribute value, tag, size and material."""
    return storefront.facet_counts(Tables(spark, data_dir)["stored_catalog"])


def searchable_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of the stored products' searchable terms."""
    return storefront.build_inverted_index(Tables(spark, data_dir)["stored_catalog"])


def top_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten in-stock products with the largest price reduction under each breadcrumb."""
    return storefront.top_markdowns(_load_validated_feed(Tables(spark, data_dir)))


def linked_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that have different keys but share a page or image URL."""
    return matching.find_linked_listing_groups(Tables(spark, data_dir)["product_feed"])


def match_relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products missing from the feed to new products with near-duplicate titles."""
    tables = Tables(spark, data_dir)
    return matching.find_relisted_products(
        tables["stored_catalog"], tables["product_feed"]
    )


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five in-stock substitutes for each out-of-stock product."""
    return matching.find_substitutes(Tables(spark, data_dir)["stored_catalog"])
