"""Jaccard similarity joins that scale linearly with the number of sets.

Product titles and attribute lists have a small vocabulary, so joining on single elements produces a quadratic number
of pairs. Instead, candidates are generated from multi-element signatures or capped at a fixed number per set.
Candidates are then scored exactly: false negatives are possible, but every reported similarity is exact.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.operators.ranking import top_rows
from shelfwright.session import ROWS_PER_TASK, get_setting
from shelfwright.sources.scratch import checkpoint

# For a pair exactly at the threshold: the approximate probability of colliding in a given band, and in no band at all.
_BAND_COLLISION_PROBABILITY = 0.1
_FALSE_NEGATIVE_RATE = 1e-4
_MAX_HASHES_PER_BAND = 16

# LSH forest parameters for :func:`find_top_k_similar`: number of trees, tree depth, prefixes probed per left set, and
# candidates scored per requested match.
_NUM_TREES = 48
_TREE_DEPTH = 12
_MAX_PREFIXES = 96
_CANDIDATES_PER_MATCH = 20


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of left and right sets whose Jaccard ``similarity`` is at least the threshold.

    The false negative rate is 1 in 10,000 at the threshold, and much lower for more similar pairs.

    Args:
        sets: Rows with ``id``, ``is_left`` and an ``elements`` array. Empty and null arrays never match.
        threshold: Minimum Jaccard similarity (intersection size divided by union size).

    Returns:
        A DataFrame with ``left_id``, ``right_id`` and ``similarity``.
    """
    normalized = checkpoint(_normalize_sets(sets))
    # Deduplicate identical sets so each is matched only once, represented by its smallest id.
    distinct_sets = checkpoint(
        normalized.groupBy("is_left", "elements").agg(F.expr("min(id) as id"))
    )
    matches = _score_pairs(
        generate_banded_candidates(distinct_sets, threshold), distinct_sets
    ).drop("left_id", "right_id")
    matches = matches.where(
        f"shared * {threshold.denominator} >= either * {threshold.numerator}"
    )
    left, right = _split_left_right(normalized, "id", "elements")
    with_left_ids = lookup(
        left, materialize_with_stats(matches), "left_elements", "inner"
    ).drop("left_elements")
    return _salted_join(with_left_ids, right, "right_elements").selectExpr(
        "left_id", "right_id", "shared / either as similarity"
    )


def generate_banded_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct ``left_id``, ``right_id`` pairs whose MinHash signatures match in at least one LSH band."""
    hashes_per_band, num_bands = _MAX_HASHES_PER_BAND, 1
    if threshold < 1:
        hashes_per_band = min(
            hashes_per_band,
            max(1, round(math.log(_BAND_COLLISION_PROBABILITY, threshold))),
        )
        num_bands = math.ceil(
            math.log(_FALSE_NEGATIVE_RATE, 1 - threshold**hashes_per_band)
        )
    minhash_exprs = [
        f"array_min(transform(codes, code -> xxhash64(code, band * {hashes_per_band} + {i})))"
        for i in range(hashes_per_band)
    ]
    signatures = sets.selectExpr(
        "is_left", "id", "transform(elements, element -> xxhash64(element)) as codes"
    )
    signatures = signatures.selectExpr(
        "*", f"explode(sequence(1, {num_bands})) as band"
    )
    signatures = checkpoint(
        signatures.selectExpr(
            "is_left", "id", f"xxhash64({', '.join(minhash_exprs)}) as signature"
        )
    )
    return (
        _salted_join(
            *_split_left_right(signatures, "id", shared=("signature",)), "signature"
        )
        .drop("signature")
        .distinct()
    )


def find_top_k_similar(sets: DataFrame, k: int, facet: str = "element") -> DataFrame:
    """Return the approximate top ``k`` right sets for each left set, among those that share an element with it.

    Args:
        sets: Rows with ``id``, ``is_left`` and an ``elements`` array.
        k: Number of matches per left set. Ties between candidates are broken by smallest id.
        facet: SQL expression for the part of an ``element`` shared by its alternatives, such as an attribute key.

    Returns:
        A DataFrame with ``left_id``, ``right_id``, ``similarity`` and ``rank``.
    """
    normalized = checkpoint(_normalize_sets(sets))
    # Deduplicate identical left sets. Among identical right sets, only the first k can appear in the result.
    pruned = checkpoint(
        top_rows(normalized, ["is_left", "elements"], "id", k).where(
            "rank = 1 or not is_left"
        )
    )
    candidates = generate_forest_candidates(pruned, k, facet)
    top_candidates = top_rows(
        candidates,
        ["left_id"],
        "at_least desc, meetings desc, right_id",
        _CANDIDATES_PER_MATCH * k,
    )
    scored = _score_pairs(top_candidates, pruned).selectExpr(
        "left_id",
        "left_elements as elements",
        "right_id",
        "shared / either as similarity",
    )
    top_matches = top_rows(scored, ["left_id"], "similarity desc, right_id", k).drop(
        "left_id"
    )
    left, _ = _split_left_right(normalized, "id", shared=("elements",))
    return lookup(left, materialize_with_stats(top_matches), "elements", "inner").drop(
        "elements"
    )


def generate_forest_candidates(sets: DataFrame, k: int, facet: str) -> DataFrame:
    """Return candidate id pairs with their collision count (``meetings``) and similarity lower bound (``at_least``).

    Each tree in the LSH forest applies its own random permutation of the facets and indexes a set by the prefixes of
    its elements in that order. Each set is also indexed by its individual elements. Sets in the same bucket share
    that subset, and the smallest have the highest similarity bound. So each bucket keeps only its ``k`` smallest right
    sets, and each left set probes only its highest-ranked prefixes. This caps its candidates regardless of input size.
    For a rare element whose right sets fit within the candidate limit, all are kept, including large ones. If a left
    set contains only rare elements, its lower bounds are therefore exact and no better match is missed.
    """
    permutation_expr = f"sort_array(transform(elements, element -> struct(xxhash64(tree, {facet}), xxhash64(element) as code)))"
    prefixes_expr = f"""aggregate(slice({permutation_expr}.code, 1, {_TREE_DEPTH}), array(named_struct('subset', 0L, 'shared', 0)),
        (so_far, code) -> array_append(so_far, named_struct(
            'subset', element_at(so_far, -1).subset ^ code, 'shared', size(so_far))))"""
    singletons_expr = "transform(elements, element -> named_struct('subset', xxhash64(element), 'shared', 1))"
    bucket_keys_expr = f"concat({singletons_expr}, flatten(transform(sequence(1, {_NUM_TREES}), tree -> slice({prefixes_expr}, 3, {_TREE_DEPTH}))))"
    indexed = checkpoint(
        sets.selectExpr(
            "is_left", "id", "size(elements) as size", f"inline({bucket_keys_expr})"
        ).distinct()
    )
    left, right = _split_left_right(indexed, "id", "size", shared=("subset", "shared"))
    smallest_sets = top_rows(right, ["subset"], "right_size, right_id", k).drop("rank")
    element_index = right.where("shared = 1")
    rare_elements = (
        element_index.groupBy("subset")
        .count()
        .where(f"count <= {_CANDIDATES_PER_MATCH * k}")
        .select("subset")
    )
    by_subset = smallest_sets.unionByName(
        lookup(
            element_index, materialize_with_stats(rare_elements), "subset", "left_semi"
        )
    ).groupBy("subset")
    buckets = by_subset.agg(
        F.expr("sort_array(collect_set(struct(right_size, right_id))) as partners")
    )
    bucket_matches = lookup(left, materialize_with_stats(buckets), "subset", "inner")
    prefix_order = "shared / (left_size + partners[0].right_size - shared) desc, subset"
    top_prefixes = top_rows(
        bucket_matches.where("shared > 1"), ["left_id"], prefix_order, _MAX_PREFIXES
    ).drop("rank")
    min_overlap_expr = "greatest(max(shared), count_if(shared = 1))"
    return (
        top_prefixes.unionByName(bucket_matches.where("shared = 1"))
        .selectExpr("left_id", "left_size", "shared", "inline(partners)")
        .groupBy("left_id", "right_id")
        .agg(
            F.expr(
                f"{min_overlap_expr} / (max(left_size + right_size) - {min_overlap_expr}) as at_least"
            ),
            F.expr("count(*) as meetings"),
        )
    )


def _normalize_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate and sort ``elements`` so that equal sets compare equal, and drop empty sets."""
    # The generator blocks predicate pushdown, which would otherwise evaluate the elements expression twice.
    sorted_elements = F.expr("explode(array(sort_array(array_distinct(elements))))")
    return sets.withColumn("elements", sorted_elements).where("size(elements) > 0")


def _split_left_right(
    df: DataFrame, *columns: str, shared: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split rows on ``is_left``, prefixing ``columns`` with their side and keeping ``shared`` columns unchanged."""
    return (
        df.where("is_left").selectExpr(
            *shared, *[f"{column} as left_{column}" for column in columns]
        ),
        df.where("not is_left").selectExpr(
            *shared, *[f"{column} as right_{column}" for column in columns]
        ),
    )


def _score_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each id pair to both sets and compute their intersection size (``shared``) and union size (``either``)."""
    left, right = _split_left_right(sets, "id", "elements")
    joined = lookup(
        checkpoint(pairs.select("left_id", "right_id").join(left, "left_id")),
        materialize_with_stats(right),
        "right_id",
    )
    return joined.selectExpr(
        "*",
        "size(array_intersect(left_elements, right_elements)) as shared",
        "size(left_elements) + size(right_elements) - shared as either",
    )


def _salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many join, salting both sides to spread skewed keys across tasks."""
    rows_per_bucket = math.isqrt(get_setting(left.sparkSession, ROWS_PER_TASK))
    by_key = (
        left.selectExpr(key, "true as is_left")
        .union(right.selectExpr(key, "false"))
        .groupBy(key)
    )
    num_left_buckets, num_right_buckets = (
        F.expr(f"ceil(count_if({condition}) / {rows_per_bucket})")
        for condition in ("is_left", "not is_left")
    )
    bucket_counts = materialize_with_stats(
        by_key.agg(
            num_left_buckets.alias("down"), num_right_buckets.alias("across")
        ).where("down > 0 and across > 0")
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = lookup(df, bucket_counts, key, "inner").withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), salt_col)
        )
        return salted.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {replica_col} - 1))")
        )

    join_keys = [key, "down", "across"]
    return (
        add_salt(left, "down", "across")
        .join(add_salt(right, "across", "down"), join_keys)
        .drop("down", "across")
    )
