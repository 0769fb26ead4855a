"""Propose new parents for the broken branches of a category tree.

A branch is broken if it descends from a missing parent or from a cycle. Reparenting one category per branch is
enough: either its topmost orphan or one category in its cycle. Every proposed parent already resolves, so all
categories resolve once the proposals are applied.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.functions.quoting import literal
from shelfwright.learning.examples import attribute_tokens
from shelfwright.operators.feed import deduplicate_feed
from shelfwright.operators.lookup import MeasuredFrame, lookup, materialize_with_stats
from shelfwright.operators.ranking import top_rows
from shelfwright.operators.taxonomy import (
    explode_ancestors,
    diagnose_tree,
    resolve_ancestry,
    resolve_tree,
)
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.session import run_concurrently
from shelfwright.sources.scratch import checkpoint

_FEATURE_COLUMNS = ("prod_categ", "sap_silhouette")
# A feature's vote weight is its concentration in one department raised to this power.
_VOTE_EXPONENT = 4


def propose_parents(
    categories: DataFrame,
    prior_categories: DataFrame,
    feed: DataFrame,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one proposal per broken branch, with the number of categories and product placements it fixes.

    ``evidence`` is the first of the following sources to yield a candidate, and ``score`` is its strength from 0 to 1.

    - 'prior_tree': the category's nearest ancestor in the prior tree that still resolves.
    - 'similar_content': the category whose branch has the most similar names, titles and product types.
    - 'none': the root, which makes the branch its own department.
    """
    tree, diagnosis, ancestry = run_concurrently(
        feed.sparkSession,
        lambda: resolve_tree(categories, options),
        lambda: diagnose_tree(categories, options),
        lambda: resolve_ancestry(prior_categories, options),
    )
    resolved = tree.where("path is not null")
    errors = diagnosis.where("reason is not null").where(
        F.col("code") != options.root_code
    )
    broken = materialize_with_stats(errors.withColumnRenamed("break_code", "branch"))
    features = checkpoint(_extract_category_features(tree, feed))

    branch_sizes = (
        lookup(features, broken.select("code", "branch"), "code", "inner")
        .groupBy("branch")
        .agg(
            F.expr("count_if(not is_product) as categories"),
            F.expr("count_if(is_product) as placements"),
        )
    )
    root = literal(options.root_code)
    sources = {
        "prior_tree": _candidates_from_prior_tree(ancestry, broken, resolved),
        "similar_content": _candidates_from_content(features, broken, resolved),
        "none": branch_sizes.selectExpr(
            "branch", "branch as code", f"{root} as parent", "0d as score"
        ),
    }
    ranked = [
        source.selectExpr("*", f"{priority} as priority", f"'{evidence}' as evidence")
        for priority, (evidence, source) in enumerate(sources.items())
    ]
    proposals = reduce(DataFrame.unionByName, ranked)
    best = checkpoint(
        top_rows(proposals, ["branch"], "priority, score desc, code, parent", 1).join(
            branch_sizes, "branch"
        )
    )
    enriched = lookup(
        best, broken.select("code", "name", "reason", "super_category"), "code"
    )
    return lookup(
        enriched, resolved.select("code as parent", "path as parent_path"), "parent"
    ).selectExpr(
        "code",
        "name",
        "reason",
        "super_category as current_parent",
        "parent as proposed_parent",
        "parent_path",
        "evidence",
        "score",
        "categories",
        "placements",
    )


def apply_proposals(categories: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the categories with ``super_category`` set to the proposed parent, where there is one."""
    joined = lookup(
        categories.fillna("", "code"),
        materialize_with_stats(proposals.select("code", "proposed_parent")),
        "code",
    )
    parent = F.coalesce("proposed_parent", "super_category")
    return joined.withColumn("super_category", parent).select(categories.columns)


def _extract_category_features(tree: MeasuredFrame, feed: DataFrame) -> DataFrame:
    """Extract feature tokens (``clues``) for each ``code`` from its name and from each product placed in it."""
    tokens = F.array_distinct(
        F.concat(cells.words("summary"), attribute_tokens(_FEATURE_COLUMNS))
    )
    products = deduplicate_feed(feed, codes=cells.category_codes(), clues=tokens)
    names = tree.frame.select(
        "code", F.array_distinct(cells.words("name")), F.lit(False)
    )
    return products.selectExpr(
        "explode(array_distinct(codes)) as code", "clues", "true as is_product"
    ).union(names)


def _candidates_from_prior_tree(
    ancestry: MeasuredFrame, broken: MeasuredFrame, resolved: MeasuredFrame
) -> DataFrame:
    """Return the prior ancestors that still resolve, for each category that can be reparented to fix its branch."""
    movable = broken.where("code = branch or reason = 'cycle'").select("code", "branch")
    prior_ancestors = lookup(explode_ancestors(ancestry), movable, "code", "inner")
    valid_ancestors = lookup(
        prior_ancestors, resolved.select("code as ancestor"), "ancestor", "left_semi"
    )
    return valid_ancestors.selectExpr(
        "branch", "code", "ancestor as parent", "1 / distance as score"
    )


def _candidates_from_content(
    features: DataFrame, broken: MeasuredFrame, resolved: MeasuredFrame
) -> DataFrame:
    """Select a department for each branch, then a parent within it, by a weighted vote of the branch's features.

    Each feature votes for the parent under which it occurs most often, weighted by its concentration in that
    department, so product types outweigh colours. One parent per feature avoids a cross join of branches and parents.
    """
    occurrences = features.selectExpr("code", "explode(clues) as clue")
    parents = resolved.select(
        "code", "if(depth = 1, code, super_category) as parent", "department"
    )
    feature_parents = (
        lookup(occurrences, parents, "code", "inner")
        .groupBy("clue", "department", "parent")
        .count()
        .groupBy("clue", "department")
        .agg(
            F.expr("min(struct(-count, parent)).parent as parent"),
            F.expr("sum(count) as count"),
        )
        .groupBy("clue")
        .agg(
            F.expr("min(struct(-count, department, parent)) as home"),
            F.expr(f"pow(max(count) / (sum(count) + 1), {_VOTE_EXPONENT}) as weight"),
        )
        .selectExpr("clue", "home.department", "home.parent", "weight")
    )
    votes = lookup(
        lookup(occurrences, broken.select("code", "branch"), "code", "inner"),
        materialize_with_stats(feature_parents),
        "clue",
        "inner",
    )
    return (
        votes.groupBy("branch", "department", "parent")
        .agg(F.expr("sum(cast(weight as decimal(8, 7))) as weight"))
        .groupBy("branch", "department")
        .agg(
            F.expr("min(struct(-weight, parent)).parent as parent"),
            F.expr("sum(weight) as weight"),
        )
        .groupBy("branch")
        .agg(
            F.expr("min(struct(-weight, parent)).parent as parent"),
            F.expr(
                "coalesce(try_divide(double(max(weight)), sum(weight)), 0) as score"
            ),
        )
        .selectExpr("branch", "branch as code", "parent", "score")
    )
