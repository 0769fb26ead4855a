"""Tables for the storefront and its reporting tools: attributes, facets, search terms and markdowns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.operators.catalog import deduplicate_catalog
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.ranking import deduplicate_by_key, top_rows
from shelfwright.schema import IN_STOCK
from shelfwright.sources.scratch import checkpoint

_LIST_FACETS = ("tags", "sizes", "materials")


def flatten_attributes(catalog: DataFrame) -> DataFrame:
    """Return one row per product, attribute and value, with text values numbered before numeric values.

    An attribute with no values produces a single row with ``value_no`` 0.
    """
    values_sql = """concat(
        transform(coalesce(value.text, array()), text -> struct(text, double(null) as number)),
        transform(coalesce(value.numbers, array()), number -> struct(string(null) as text, number)))"""
    return (
        deduplicate_catalog(catalog, "attributes")
        .selectExpr(
            "product_key as id", "posexplode(attributes) as (position, attribute)"
        )
        .selectExpr("id", "position + 1 as attribute_no", "attribute.*")
        .selectExpr(
            "* except (value)",
            "value.searchable",
            "value.indexable",
            f"posexplode_outer({values_sql})",
        )
        .selectExpr(
            "id",
            "attribute_no",
            "coalesce(pos + 1, 0) as value_no",
            "key as attribute_key",
            "col.text as text_value",
            "col.number as number_value",
            "searchable",
            "indexable",
        )
    )


def facet_counts(catalog: DataFrame) -> DataFrame:
    """Count total and in-stock products for each breadcrumb and facet value."""

    def build_facet_sql(source: str, facet_sql: str, values_sql: str) -> str:
        entry_sql = (
            f"named_struct('source', '{source}', 'facet', {facet_sql}, 'value', choice)"
        )
        return f"transform(coalesce({values_sql}, array()), choice -> {entry_sql})"

    filterable_sql = "filter(coalesce(attributes, array()), a -> a.value.indexable and a.key is not null)"
    facet_exprs = [
        f"flatten(transform(filterable, a -> {build_facet_sql('attributes', 'a.key', 'a.value.text')}))"
    ]
    facet_exprs += [
        build_facet_sql(field, f"'{field}'", field) for field in _LIST_FACETS
    ]
    in_stock = F.expr(f"availability = '{IN_STOCK}'")
    return (
        deduplicate_catalog(
            catalog,
            "categories",
            *_LIST_FACETS,
            filterable=F.expr(filterable_sql),
            in_stock=in_stock,
        )
        .selectExpr(
            "categories",
            "in_stock",
            f"inline(array_distinct(concat({', '.join(facet_exprs)})))",
        )
        .selectExpr("*", "explode(array_distinct(categories)) as breadcrumb")
        .where("value != '' and breadcrumb is not null")
        .groupBy("breadcrumb", "source", "facet", "value")
        .agg(
            F.expr("count(*) as products"),
            F.expr("count_if(in_stock) as in_stock_products"),
        )
    )


def build_inverted_index(catalog: DataFrame) -> DataFrame:
    """Build an inverted index over titles and searchable attributes, including the product count for each term."""
    searchable_sql = """flatten(transform(coalesce(attributes, array()), a ->
        if(a.value.searchable, coalesce(a.value.text, array()), array())))"""
    postings = checkpoint(
        deduplicate_catalog(
            catalog, texts=F.expr(f"concat(array(title), {searchable_sql})")
        )
        .selectExpr("product_key as id", "posexplode(texts) as (position, text)")
        .withColumn("term", F.explode(cells.words("text")))
        .groupBy("term", "id")
        .agg(
            F.expr("count_if(position = 0) as title_hits"),
            F.expr("count_if(position > 0) as attribute_hits"),
        )
    )
    return lookup(
        postings,
        materialize_with_stats(
            postings.groupBy("term").agg(F.expr("count(*) as term_products"))
        ),
        "term",
    )


def top_markdowns(validated_feed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` in-stock products with the largest price reduction for each breadcrumb."""
    offers = validated_feed.where("good").selectExpr(
        "product_key as id",
        "line_no",
        "breadcrumbs",
        "quantity",
        "summary as title",
        "sale_price as price",
        "try_cast(round(list_price * 100) - round(sale_price * 100) as bigint) as saving_cents",
    )
    markdowns = (
        deduplicate_by_key(offers, ["id"], "line_no")
        .where("quantity > 0 and price > 0 and saving_cents > 0")
        .selectExpr(
            "explode(array_distinct(breadcrumbs)) as breadcrumb",
            "id",
            "title",
            "price",
            "saving_cents",
        )
    )
    ranked = top_rows(markdowns, ["breadcrumb"], "saving_cents desc, id", limit)
    return ranked.select("breadcrumb", "rank", "id", "title", "price", "saving_cents")
