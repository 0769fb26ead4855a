"""Resolve the category hierarchy and map product category codes to breadcrumbs.

The input tree has columns ``line_no``, ``code``, ``name`` and ``super_category``. A code's *ancestor chain* runs
from the code itself up to the first category whose parent is the root, which is its *department*. A code is
*unresolved* if its chain reaches a missing parent or a cycle. Codes are compared as exact strings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.functions.quoting import literal
from shelfwright.operators import chains
from shelfwright.operators.lookup import MeasuredFrame, lookup, materialize_with_stats
from shelfwright.operators.ranking import deduplicate_by_key
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.schema import CATEGORY_COLUMNS


def deduplicate_categories(categories: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the first row per code, filling nulls with '' and computing any ``aggregates`` over all the code's rows."""
    return deduplicate_by_key(
        categories.select("line_no", *CATEGORY_COLUMNS).fillna(""),
        ["code"],
        "line_no",
        *aggregates,
    )


def dedupe_categories(categories: DataFrame) -> DataFrame:
    """Keep the first row per code, adding its row count (``copies``) and flags for conflicting names or parents."""
    return deduplicate_categories(
        categories,
        F.expr("count(*) as copies"),
        F.expr("min(name) != max(name) as name_conflict"),
        F.expr("min(super_category) != max(super_category) as parent_conflict"),
    )


def _traverse_ancestors(
    categories: DataFrame,
    options: MappingOptions,
    aggregations: Mapping[str, tuple[str, chains.Combine]],
    around_cycles: bool = False,
) -> MeasuredFrame:
    """Traverse the ancestors of each ``code`` and flag whether it is ``resolved``.

    ``aggregations`` maps each output column to its per-category SQL expression and its combine function.
    """
    root = literal(options.root_code)
    edges = deduplicate_categories(categories).selectExpr(
        "code as node",
        "super_category as next",
        f"super_category != {root} as open",
        *[
            f"{initial_expr} as {name}"
            for name, (initial_expr, _) in aggregations.items()
        ],
    )
    traversals = chains.follow_chains(
        edges,
        {name: combine for name, (_, combine) in aggregations.items()},
        around_cycles,
    )
    return traversals.select(
        "node as code",
        f"next = {root} as resolved",
        "next",
        "open",
        "length",
        *aggregations,
    )


def resolve_tree(
    categories: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> MeasuredFrame:
    """Return one row per ``code``, with ``name``, ``super_category``, ``path``, ``depth`` and ``department``.

    The path joins the chain's non-empty names from the department down, and may be ''. The last three columns are
    null for unresolved codes. Each category is resolved once, regardless of how many products use it.
    """

    def build_path_expr(names: Sequence[str]) -> str:
        return f"nullif(concat_ws({literal(options.separator)}, {', '.join(reversed(names))}), '')"

    aggregations = {
        "name": ("name", chains.from_start),
        "super_category": ("super_category", chains.from_start),
        "path": ("nullif(name, '')", build_path_expr),
        "top": ("code", chains.from_end),
    }
    return _traverse_ancestors(categories, options, aggregations).select(
        *CATEGORY_COLUMNS,
        "if(resolved, coalesce(path, ''), null) as path",
        "if(resolved, length, null) as depth",
        "if(resolved, top, null) as department",
    )


def resolve_departments(
    categories: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> MeasuredFrame:
    """Map each resolved ``code`` to its ``department``. Omitting names makes this much smaller than the full tree."""
    traversals = _traverse_ancestors(
        categories, options, {"department": ("code", chains.from_end)}
    )
    return traversals.where("resolved").select("code", "department")


def resolve_ancestry(
    categories: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> MeasuredFrame:
    """Return the codes (``chain``) and ``names`` from each resolved ``code`` up to its department, inclusive."""
    aggregations = {
        "chain": ("array(code)", chains.concatenated),
        "names": ("array(name)", chains.concatenated),
    }
    return (
        _traverse_ancestors(categories, options, aggregations)
        .where("resolved")
        .select("code", "chain", "names")
    )


def diagnose_tree(
    categories: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per ``code``, with ``name``, ``super_category`` and diagnostics for unresolved codes.

    ``reason`` is null, 'orphan', 'cycle' or 'below_cycle'. ``cause_code`` is the missing parent, or the
    smallest code in the cycle. ``break_code`` is the last category before the missing parent, or again the
    smallest code in the cycle: assigning it a valid parent would resolve the code.
    """
    aggregations = {
        "name": ("name", chains.from_start),
        "super_category": ("super_category", chains.from_start),
        "top": ("code", chains.from_end),
        "lowest": ("code", chains.smallest),
    }
    traversals = _traverse_ancestors(
        categories, options, aggregations, around_cycles=True
    )
    acyclic = traversals.frame.where("not open").selectExpr(
        *CATEGORY_COLUMNS,
        "if(resolved, null, 'orphan') as reason",
        "if(resolved, null, next) as cause_code",
        "if(resolved, null, top) as break_code",
    )
    # Every unterminated traversal stops on a node in its cycle, and together they cover all nodes in that cycle.
    unterminated = traversals.where("open")
    cycle_nodes = unterminated.frame.selectExpr(
        "next as code", "'cycle' as reason"
    ).distinct()
    cyclic = (
        lookup(
            unterminated.frame,
            unterminated.select("code as next", "lowest as cause_code"),
            "next",
        )
        .join(cycle_nodes, "code", "left")
        .selectExpr(
            *CATEGORY_COLUMNS,
            "coalesce(reason, 'below_cycle')",
            "cause_code",
            "cause_code",
        )
    )
    return acyclic.union(cyclic)


def resolve_breadcrumbs(code_lists: DataFrame, tree: MeasuredFrame) -> DataFrame:
    """Return ``breadcrumbs`` for each distinct ``code_list``: one path per code, or null if any code is unresolved."""
    codes = code_lists.select("code_list").distinct()
    codes = codes.selectExpr(
        "code_list", "posexplode(split(code_list, ',')) as (position, code)"
    )
    ordered_paths_expr = "sort_array(collect_list(struct(position, path))).path"
    return (
        lookup(codes, tree.select("code", "path"), "code")
        .groupBy("code_list")
        .agg(
            F.expr(
                f"if(count(path) = count(*), {ordered_paths_expr}, null) as breadcrumbs"
            )
        )
    )


def with_breadcrumbs(feed: DataFrame, tree: MeasuredFrame) -> DataFrame:
    """Add ``breadcrumbs`` to each feed row: one path per code, in order, or null if any code is unresolved.

    Only the distinct code lists are exploded and aggregated, then joined back to the wide feed rows. If the lists
    are too large to broadcast but the tree is not, single-code rows (the majority) still avoid a shuffle.
    """
    keyed_feed = feed.withColumn("code_list", cells.code_list())
    breadcrumbs = materialize_with_stats(resolve_breadcrumbs(keyed_feed, tree))
    if breadcrumbs.fits_broadcast or not tree.fits_broadcast:
        return lookup(keyed_feed, breadcrumbs, "code_list").drop("code_list")

    has_multiple_codes = "contains(code_list, ',')"
    single_code_breadcrumbs = tree.where("path is not null").select(
        "code as code_list", "array(path) as breadcrumbs"
    )
    return (
        lookup(
            keyed_feed.where(f"not {has_multiple_codes}"),
            single_code_breadcrumbs,
            "code_list",
        )
        .unionByName(
            lookup(
                keyed_feed.where(has_multiple_codes),
                breadcrumbs.where(has_multiple_codes),
                "code_list",
            )
        )
        .drop("code_list")
    )


def placements(feed: DataFrame, tree: MeasuredFrame) -> DataFrame:
    """Explode each feed row into one row per category code, with its ``position`` and ``path`` (null if unresolved)."""
    codes = feed.select(
        "line_no",
        F.expr("coalesce(category, '') = '' as from_gallery"),
        F.posexplode(cells.category_codes()).alias("offset", "code"),
    )
    with_paths = lookup(codes, tree.select("code", "path"), "code")
    return with_paths.selectExpr(
        "line_no", "offset + 1 as position", "code", "from_gallery", "path"
    )


def explode_ancestors(ancestry: MeasuredFrame) -> DataFrame:
    """Return one row per resolved code and ancestor (including itself), so a single join can select a subtree."""
    return ancestry.frame.selectExpr(
        "code", "posexplode(arrays_zip(chain, names)) as (distance, link)"
    ).selectExpr(
        "code", "link.chain as ancestor", "distance", "link.names as ancestor_name"
    )
