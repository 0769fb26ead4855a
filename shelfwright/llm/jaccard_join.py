"""Exact metric-space self-join of documents on the Jaccard similarity of their word shingles.

Pivots partition the sets into Voronoi regions, sets near a boundary are replicated to neighbouring regions, and each
region is split recursively until it is small enough to join directly (Jacox and Samet, "Metric Space Similarity
Joins", 2008). Spark splits regions that are too large for one task; further splitting happens within the task.

Pivots alone cannot separate unrelated texts, which are all at distance 1 from each other. The initial regions are
therefore the connected components of sets that share their rarest shingles; no matching pair spans two of them.
Identical sets are deduplicated before the join.

Within a region, ``resides`` marks the left side of the join (sets whose matches are counted there), and ``visits``
marks the right side (their match candidates). A set can be on both sides.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.documents import row_key, unused_column_name
from shelfwright.llm.shingles import build_shingle_sets
from shelfwright.llm.token_blocks import BLOCK_BYTES
from shelfwright.llm.voronoi import (
    NUM_PIVOTS,
    Sets,
    join_region,
    merge_components,
    partition_region,
)
from shelfwright.llm.workspace import Stored
from shelfwright.operators.chains import connected_components

_MEMBER_SCHEMA = "region long, node long, copies long, size long, elements binary, resides boolean, visits boolean"
_SET_COLUMNS = ["node", "copies", "size", "elements"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches rows whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``words`` words is a single shingle.
    Null texts and texts without words match nothing. Each row is treated separately, so duplicates match each other.

    Attributes:
        task_sets: Approximate maximum number of sets per task on each side of the join.
        task_shingles: The equivalent limit on shingles. Neither limit, nor ``block_bytes``, affects the result.
    """

    words: int = 5
    percent: int = 80
    task_sets: int = 1_500
    task_shingles: int = 1_500_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent between 1 and 100")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a connected component of near-duplicates.

        The columns are ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``row_key`` and ``is_first``.
        ``component_id`` is the smallest non-null ``doc_id`` in the component, including the row's own.
        ``n_links`` is the number of other rows that the row matches directly. ``is_first`` marks the row with the
        component's id, with ties broken by the smallest row key.
        """
        shingle_sets = build_shingle_sets(
            docs, self.words, self.percent, self.block_bytes
        ).rows
        nodes = _deduplicate_sets(shingle_sets)
        joined = Stored(self._join(self._divide(_build_initial_regions(nodes)))).rows

        components = connected_components(joined.selectExpr("node as a", "root as b"))
        labelled = nodes.select("digest", "node", "copies", "first").join(
            components, "node", "left"
        )
        labelled = Stored(
            labelled.withColumn("component", F.coalesce("component", "node"))
        ).rows
        set_results = (
            labelled.join(
                Stored(
                    labelled.groupBy("component").agg(F.min("first").alias("head"))
                ).rows,
                "component",
            )
            .join(
                joined.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .selectExpr("digest", "head", "coalesce(links, 0) + copies - 1 as n_links")
        )
        shingle_sets = shingle_sets.select("row_key", "doc_id", "size", "digest")
        doc_results = shingle_sets.join(Stored(set_results).rows, "digest")
        return doc_results.unionByName(
            shingle_sets.where("digest is null"), allowMissingColumns=True
        ).selectExpr(
            "doc_id",
            "size as n_shingles",
            "coalesce(head.doc_id, doc_id) as component_id",
            "coalesce(n_links, 0) as n_links",
            "row_key",
            "coalesce(head.row_key = row_key, true) as is_first",
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping a single unchanged copy of the first row of each component."""
        key_column = unused_column_name(docs)
        canonical_keys = (
            self.groups(docs)
            .where("is_first")
            .select(F.col("row_key").alias(key_column))
            .distinct()
        )
        return (
            docs.withColumn(key_column, row_key())
            .dropDuplicates([key_column])
            .join(canonical_keys, key_column)
            .drop(key_column)
        )

    def _divide(self, members: DataFrame) -> DataFrame:
        """Split regions until the left side fits in one task or splitting no longer shrinks the right side enough.

        Adds the number of task-sized buckets for each final region's left (``down``) and right (``across``) sides.
        """
        current = Stored(
            members.withColumn("visitors_before", F.lit(float("inf")))
        ).rows
        leaf_regions = []
        while True:
            region_stats = current.groupBy("region").agg(
                F.expr("double(count_if(visits)) as visitors"),
                F.max("visitors_before").alias("visitors_before"),
                self._loads("resides").alias("down"),
                self._loads("visits").alias("across"),
            )
            should_split = F.expr("down > 1 and visitors < 0.9 * visitors_before")
            region_stats = Stored(
                region_stats.where("down > 0")
                .withColumn("open", should_split)
                .drop("visitors_before")
            ).rows
            members_with_stats = current.drop("visitors_before").join(
                region_stats, "region"
            )
            leaf_regions.append(members_with_stats.where("not open"))
            if region_stats.where("open").isEmpty():
                return reduce(DataFrame.unionByName, leaf_regions)
            current = Stored(
                self._split(Stored(members_with_stats.where("open")).rows)
            ).rows

    def _loads(self, role_column: str) -> Column:
        num_sets = F.count_if(role_column)
        num_shingles = F.sum(F.when(F.col(role_column), F.length("elements") / 8))
        return F.least(
            num_sets,
            F.ceil(
                F.greatest(num_sets / self.task_sets, num_shingles / self.task_shingles)
            ),
        )

    def _split(self, members: DataFrame) -> DataFrame:
        """Split each region once, replicating its pivots so that its hash buckets can be processed independently."""
        percent = self.percent

        def assign_subregions(pivots: pa.Table, bucket: pa.Table) -> pa.Table:
            row_indices = []
            subregion_ids = []
            left_flags = []
            right_flags = []
            if len(bucket):
                pivot_sets = _decode_sets(pivots.sort_by("slot"))
                for subregion_id, left_mask, right_mask in partition_region(
                    _decode_sets(bucket), *_get_role_masks(bucket), pivot_sets, percent
                ):
                    member_indices = np.flatnonzero(left_mask | right_mask)
                    row_indices += member_indices.tolist()
                    subregion_ids += [subregion_id] * len(member_indices)
                    left_flags += left_mask[member_indices].tolist()
                    right_flags += right_mask[member_indices].tolist()
            assigned = bucket.select(["region", *_SET_COLUMNS, "visitors"]).take(
                pa.array(row_indices, pa.int64())
            )
            assigned = assigned.append_column(
                "resides", pa.array(left_flags, pa.bool_())
            )
            assigned = assigned.append_column(
                "visits", pa.array(right_flags, pa.bool_())
            )
            return assigned.append_column("number", pa.array(subregion_ids, pa.int64()))

        slot = F.pmod(F.xxhash64("region", "node"), F.lit(NUM_PIVOTS)).alias("slot")
        sampled_pivot = F.expr(
            "min_by(struct(size, elements), xxhash64(node, region)) as drawn"
        )
        pivot_candidates = Stored(
            members.where("resides")
            .groupBy("region", "across", slot)
            .agg(sampled_pivot)
        ).rows
        replicated_pivots = pivot_candidates.selectExpr(
            "region", "slot", "drawn.*", "explode(sequence(0, across - 1)) as lane"
        )
        bucketed_members = members.selectExpr(
            "*", "pmod(xxhash64(node), across) as lane"
        )
        cogrouped = replicated_pivots.groupBy("region", "lane").cogroup(
            bucketed_members.groupBy("region", "lane")
        )
        assigned = cogrouped.applyInArrow(
            assign_subregions, f"{_MEMBER_SCHEMA}, visitors double, number long"
        )
        output_columns = [
            *_SET_COLUMNS,
            "resides",
            "visits",
            "visitors as visitors_before",
        ]
        return assigned.selectExpr(
            "xxhash64(region, number) as region", *output_columns
        )

    def _join(self, members: DataFrame) -> DataFrame:
        """Return one row per ``node`` and task, with its match count (``links``) and local component ``root``.

        A dense cluster that no pivot can split is distributed as a grid of left buckets by right buckets.
        Tasks emit counts and roots, never individual pairs.
        """
        percent = self.percent

        def join_cell(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by("node")
            nodes = cell["node"].to_numpy()
            copies = cell["copies"].to_numpy()
            roots = np.arange(len(cell))
            match_counts = np.zeros(len(cell), np.int64)
            for left_indices, right_indices, match_matrix in join_region(
                _decode_sets(cell), *_get_role_masks(cell), percent
            ):
                match_counts[left_indices] += match_matrix @ copies[right_indices]
                left, right = np.nonzero(match_matrix)
                merge_components(roots, left_indices[left], right_indices[right])
            return pa.table(
                {"node": nodes, "root": nodes[roots], "links": match_counts}
            )

        row_cells_sql = "if(resides, sequence(own_row * across, own_row * across + across - 1), array())"
        column_cells_sql = (
            "if(visits, sequence(own_column, down * across - 1, across), array())"
        )
        cells = (
            members.withColumn("own_row", F.expr("pmod(xxhash64(node), down)"))
            .withColumn("own_column", F.expr("pmod(xxhash64(node), across)"))
            .selectExpr(
                "*",
                f"explode(array_union({row_cells_sql}, {column_cells_sql})) as cell",
            )
            .withColumn("resides", F.expr("resides and cell div across = own_row"))
            .withColumn("visits", F.expr("visits and cell % across = own_column"))
            .select("region", "cell", *_SET_COLUMNS, "resides", "visits")
        )
        return cells.groupBy("region", "cell").applyInArrow(
            join_cell, "node long, root long, links long"
        )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per distinct set that may have a match, with a ``node`` id and its row count (``copies``)."""
    set_aggs = [
        F.any_value(name, ignoreNulls=True).alias(name)
        for name in ("size", "elements", "rarest")
    ]
    duplicate_aggs = [
        F.count("*").alias("copies"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first"),
    ]
    distinct_sets = (
        shingle_sets.where("digest is not null")
        .groupBy("digest")
        .agg(*set_aggs, *duplicate_aggs)
    )
    return Stored(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    ).rows


def _build_initial_regions(nodes: DataFrame) -> DataFrame:
    """Build the initial regions as connected components of sets that share their rarest shingles.

    For each such shingle, a set gets one edge to the smallest node indexed under it, rather than to all of them.
    """
    postings = nodes.selectExpr("node", "explode(rarest) as shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("first"), F.count("*").alias("holders")
    )
    edges = postings.join(
        Stored(shingle_stats.where("holders > 1")).rows, "shingle"
    ).selectExpr("node as a", "first as b")
    labelled = nodes.join(connected_components(edges), "node")
    return labelled.selectExpr(
        "component as region", *_SET_COLUMNS, "true as resides", "true as visits"
    )


def _decode_sets(members: pa.Table) -> Sets:
    return Sets(
        members["size"].to_numpy(),
        [
            np.frombuffer(buffer, np.uint64)
            for buffer in members["elements"].to_pylist()
        ],
    )


def _get_role_masks(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return members["resides"].to_numpy(), members["visits"].to_numpy()
