"""Category tree reports: data quality checks, product rollups and change impact analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.operators.catalog import deduplicate_catalog
from shelfwright.operators.feed import deduplicate_feed, distinct_product_keys
from shelfwright.operators.lookup import (
    MeasuredFrame,
    lookup,
    materialize_with_stats,
    exclude_matching_keys,
)
from shelfwright.operators.taxonomy import (
    resolve_breadcrumbs,
    diagnose_tree,
    resolve_ancestry,
)
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions

_DISTINCT_CODES = "explode(array_distinct(split(code_list, ','))) as code"


def unresolved_categories(
    categories: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return non-root categories with no path to the top level, including the missing ancestor code for orphans."""
    unresolved = (
        diagnose_tree(categories, options)
        .where("reason is not null")
        .where(F.col("code") != options.root_code)
    )
    return unresolved.selectExpr(
        "code",
        "name",
        "reason",
        "if(reason = 'orphan', cause_code, null) as missing_code",
    )


def broken_category_impact(
    feed: DataFrame, categories: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the feed rows blocked by each root cause (a missing code or a cycle), and those blocked only by it."""
    causes = diagnose_tree(categories, options).select(
        "code", "reason", "cause_code", F.expr("true as known")
    )
    code_usage = (
        feed.groupBy(cells.code_list().alias("code_list"))
        .count()
        .selectExpr("*", _DISTINCT_CODES)
    )
    cause_kind_sql = "if(reason in ('cycle', 'below_cycle'), 'cycle', 'missing')"
    code_list_window = "over (partition by code_list)"
    return (
        lookup(code_usage, materialize_with_stats(causes), "code")
        .where("known is null or reason is not null")
        .withColumn(
            "cause",
            F.expr(
                f"struct({cause_kind_sql} as kind, coalesce(cause_code, code) as cause_code)"
            ),
        )
        .selectExpr(
            "*",
            "if(code = min(code) over (partition by code_list, cause), count, 0) as rows_once",
            f"min(cause) {code_list_window} = max(cause) {code_list_window} as sole_cause",
        )
        .groupBy("cause.kind", "cause.cause_code")
        .agg(
            F.expr("sum(rows_once) as blocked_rows"),
            F.expr("count(distinct code) as used_codes"),
            F.expr("sum(if(sole_cause, rows_once, 0)) as sole_cause_rows"),
        )
    )


def category_rollup(
    feed: DataFrame, categories: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Roll up product counts, in-stock counts and price ranges for every resolved category, including empty ones.

    A product is counted once per category, even if several of its codes roll up to it. Products are pre-aggregated
    by code list, so only the distinct lists are expanded to their ancestors.
    """
    ancestry = resolve_ancestry(categories, options).select("code", "chain")
    products = deduplicate_feed(
        feed,
        code_list=cells.code_list(),
        price=cells.parse_number("salePrice"),
        in_stock=cells.has_stock(),
    )
    metrics_sql = "struct(count(*) as products, count_if(in_stock) as in_stock, min(price) as low, max(price) as high)"
    code_list_metrics = products.groupBy("code_list").agg(
        F.expr(f"{metrics_sql} as figures")
    )
    ancestor_metrics = (
        lookup(
            code_list_metrics.selectExpr("code_list", "figures.*", _DISTINCT_CODES),
            ancestry,
            "code",
            "inner",
        )
        .selectExpr("* except (code, chain)", "posexplode(chain) as (distance, code)")
        .groupBy("code_list", "products", "in_stock", "low", "high", "code")
        .agg(F.expr("min(distance) = 0 as direct"))
    )
    return (
        ancestor_metrics.unionByName(
            ancestry.frame.select("code"), allowMissingColumns=True
        )
        .groupBy("code")
        .agg(
            F.expr("coalesce(sum(products), 0) as products"),
            F.expr("sum(if(direct, products, 0)) as direct_products"),
            F.expr("coalesce(sum(in_stock), 0) as in_stock_products"),
            F.expr("min(low) as min_price"),
            F.expr("max(high) as max_price"),
        )
    )


def ambiguous_breadcrumbs(tree: MeasuredFrame) -> DataFrame:
    """Return categories that share a breadcrumb and are therefore indistinguishable in the catalog."""
    paths = tree.frame.where("path is not null").select("code", "path")
    path_counts = paths.groupBy("path").agg(
        F.expr("count(*) as codes_sharing"), F.expr("min(code) as first_code")
    )
    duplicates = lookup(
        paths,
        materialize_with_stats(path_counts.where("codes_sharing > 1")),
        "path",
        "inner",
    )
    return duplicates.select("code", "path", "codes_sharing", "first_code")


def taxonomy_changes(old_tree: MeasuredFrame, new_tree: MeasuredFrame) -> DataFrame:
    """Return the codes that differ between two resolved trees. 'inherited' means that only an ancestor changed."""
    change_sql = """case when old is null then 'added'
                     when new is null then 'removed'
                     when old.super_category != new.super_category then 'moved'
                     when old.name != new.name then 'renamed'
                     when not old.path <=> new.path then 'inherited' end"""
    old_categories = old_tree.frame.selectExpr(
        "code", "struct(name, super_category, path) as old"
    )
    new_categories = new_tree.frame.selectExpr(
        "code", "struct(name, super_category, path) as new"
    )
    return (
        old_categories.join(new_categories, "code", "full")
        .selectExpr(
            "code",
            f"{change_sql} as change",
            "old.path as old_path",
            "new.path as new_path",
        )
        .where("change is not null")
    )


def taxonomy_change_impact(
    feed: DataFrame, old_tree: MeasuredFrame, new_tree: MeasuredFrame
) -> DataFrame:
    """Return products whose breadcrumbs change under the new tree, including those that start or stop loading."""
    old_breadcrumbs = resolve_breadcrumbs(
        feed.select(cells.code_list().alias("code_list")), old_tree
    )
    new_breadcrumbs = resolve_breadcrumbs(
        feed.select(cells.code_list().alias("code_list")), new_tree
    )
    changes = (
        old_breadcrumbs.withColumnRenamed("breadcrumbs", "old_categories")
        .join(
            new_breadcrumbs.withColumnRenamed("breadcrumbs", "new_categories"),
            "code_list",
        )
        .where("not old_categories <=> new_categories")
    )
    effect_sql = """case when new_categories is null then 'broken'
                     when old_categories is null then 'repaired'
                     else 'changed' end"""
    affected = lookup(
        deduplicate_feed(feed, code_list=cells.code_list()),
        materialize_with_stats(changes),
        "code_list",
        "inner",
    )
    return affected.selectExpr(
        "id", f"{effect_sql} as effect", "old_categories", "new_categories"
    )


def stale_breadcrumbs(
    catalog: DataFrame, tree: MeasuredFrame, feed: DataFrame
) -> DataFrame:
    """Return stored breadcrumbs that the tree no longer produces.

    Products missing from the feed would retain these breadcrumbs indefinitely.
    """
    breadcrumb_counts = (
        deduplicate_catalog(catalog, "categories")
        .join(
            distinct_product_keys(feed).withColumn("listed", F.lit(True)),
            "product_key",
            "left",
        )
        .selectExpr(
            "explode(array_distinct(array_compact(categories))) as breadcrumb", "listed"
        )
        .groupBy("breadcrumb")
        .agg(
            F.expr("count(*) as products"),
            F.expr("count_if(listed is null) as unlisted_products"),
        )
    )
    return exclude_matching_keys(
        breadcrumb_counts, tree.frame.selectExpr("path as breadcrumb"), ["breadcrumb"]
    )
