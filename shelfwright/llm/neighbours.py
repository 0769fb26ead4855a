"""Approximate nearest neighbours by cosine similarity, using greedy search over an NN-descent graph."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import run_ids_from_lengths, places
from shelfwright.llm.exchange import PARTITION_SCHEMA
from shelfwright.llm.graph_search import GraphSearch
from shelfwright.llm.nn_descent import NO_NEIGHBOUR, NNDescent
from shelfwright.llm.running_totals import with_running_totals
from shelfwright.llm.workspace import Stored
from shelfwright.operators.ranking import top_rows

# Queries run in batches of this many per graph partition, which bounds the message volume of each task.
_QUERIES_PER_PARTITION = 128


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest-neighbour index over a table of ``vec_id`` and ``embedding``.

    Rows with a null id, and vectors that are null, empty, zero or have a null or non-finite component, are ignored.
    Shorter vectors are zero-padded. Identical vectors are deduplicated into a single node.
    An id with several rows is returned once, scored by its nearest vector.

    Attributes:
        members: Each ``vec_id`` with the ``digest`` of its vector.
        nodes: Each distinct ``embedding`` with its ``digest`` and its ``node`` id.
        graph: The graph partitions, as returned by :meth:`NNDescent.run`.
    """

    shape: NNDescent
    dimensions: int
    members: DataFrame
    nodes: DataFrame
    graph: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 48,
        max_passes: int = 12,
        part_values: int = 1 << 18,
    ) -> Self:
        """Build an approximate ``degree``-nearest-neighbour graph with ``part_values`` vector components per partition."""
        valid_df = _filter_valid_vectors(vectors)
        nodes_df = _assign_sequential_ids(
            valid_df.drop("vec_id").dropDuplicates(["digest"]), "node"
        )
        num_nodes, dimensions = nodes_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        nn_descent = NNDescent(
            num_nodes,
            max(1, min(num_nodes, -(-num_nodes * dimensions // part_values))),
            degree,
        )

        def init_partition(key: tuple, rows: pa.Table) -> pa.Table:
            payload, neighbourhoods = nn_descent.start(
                key[0].as_py(), _unit_vectors(rows.sort_by("node"), dimensions)
            )
            return pa.table(
                {
                    "part": [key[0].as_py()],
                    "payload": [payload],
                    "circles": [neighbourhoods],
                }
            )

        partitions = nodes_df.withColumn(
            "part", F.col("node") % nn_descent.parts
        ).groupBy("part")
        initial_df = partitions.applyInArrow(
            init_partition, f"{PARTITION_SCHEMA}, circles binary"
        )
        members_df = Stored(valid_df.select("vec_id", "digest").distinct()).rows
        return cls(
            nn_descent,
            dimensions,
            members_df,
            nodes_df,
            nn_descent.run(initial_df, max_passes) if num_nodes else initial_df,
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 5,
        width: int = 96,
        skip_own_id: bool = False,
    ) -> DataFrame:
        """Return the top ``count`` neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same schema and validity rules as the indexed table. A larger beam ``width`` improves recall.
        A query that is in the index uses its own node as an entry point in addition to random ones. The final beam is
        reranked by exact double-precision cosine similarity of the original vectors, with ties to the smaller ``vec_id``.
        """
        valid_queries_df = Stored(_filter_valid_vectors(queries)).rows
        distinct_queries_df = _assign_sequential_ids(
            valid_queries_df.drop("vec_id").dropDuplicates(["digest"]), "query"
        )
        candidates_df = (
            self._beams(distinct_queries_df, max(width, count + 1))
            .join(
                distinct_queries_df.selectExpr(
                    "query", "digest as asked", "embedding as sought"
                ),
                "query",
            )
            .join(self.nodes, "node")
            .select(
                "asked",
                "digest",
                _cosine_similarity(F.col("sought"), F.col("embedding")).alias("score"),
            )
        )
        # Keep one extra id in case the query's own id is skipped. Larger ids of the same vector can never rank.
        scores_df = candidates_df.join(
            top_rows(self.members, ["digest"], "vec_id", count + 1), "digest"
        )
        scores_df = scores_df.groupBy("asked", "vec_id").agg(
            F.max("score").alias("score")
        )
        nearest_df = top_rows(scores_df, ["asked"], "score desc, vec_id", count + 1)
        pairs_df = valid_queries_df.selectExpr(
            "vec_id as query_id", "digest as asked"
        ).join(Stored(nearest_df).rows, "asked")
        if skip_own_id:
            pairs_df = pairs_df.where("vec_id != query_id")
        pairs_df = pairs_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return top_rows(pairs_df, ["query_id"], "score desc, vec_id", count).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _beams(self, queries: DataFrame, width: int) -> DataFrame:
        search = GraphSearch(self.shape, width)
        num_partitions = self.shape.parts
        dimensions = self.dimensions

        def init_partition(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("query")
            entry_points = rows["node"].fill_null(NO_NEIGHBOUR).to_numpy()
            payload = search.start(
                rows["query"].to_numpy(), _unit_vectors(rows, dimensions), entry_points
            )
            return pa.table({"part": [key[0].as_py()], "payload": [payload]})

        query_nodes_df = queries.join(self.nodes.drop("embedding"), "digest", "left")
        query_nodes_df = query_nodes_df.withColumn(
            "part", F.col("query") % num_partitions
        )
        beam_dfs = [query_nodes_df.select("query", "node").limit(0)]
        batch_size = num_partitions * _QUERIES_PER_PARTITION
        for batch_start in range(
            0, queries.count() if self.shape.count else 0, batch_size
        ):
            batch_df = query_nodes_df.where(
                F.col("query").between(batch_start, batch_start + batch_size - 1)
            )
            beam_dfs.append(
                search.run(
                    self.graph,
                    batch_df.groupBy("part").applyInArrow(
                        init_partition, PARTITION_SCHEMA
                    ),
                )
            )
        return reduce(DataFrame.unionByName, beam_dfs)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.withColumn(
        "digest", F.expr("concat(xxhash64(embedding), ':', xxhash64(1, embedding))")
    )


def _assign_sequential_ids(distinct_df: DataFrame, id_col: str) -> DataFrame:
    """Assign 0-based ids in digest order, which is deterministic and independent of vector similarity."""
    return with_running_totals(
        distinct_df, [F.col("digest")], **{id_col: F.lit(1)}
    ).withColumn(id_col, F.col(id_col) - 1)


def _to_scaled_matrix(embeddings: pa.Array, min_width: int) -> np.ndarray:
    """Return one row per vector, scaled by a power of two to avoid overflow and underflow in squares without rounding."""
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(embeddings), max(min_width, lengths.max())))
    vectors[run_ids_from_lengths(lengths), places(lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors(rows: pa.Table, dimensions: int) -> np.ndarray:
    vectors = _to_scaled_matrix(rows["embedding"].combine_chunks(), dimensions)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[
        :, :dimensions
    ].astype(np.float32)


def _cosine_similarity(left: Column, right: Column) -> Column:
    @F.arrow_udf("double")
    def cosine_udf(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        width = max(
            vectors.value_lengths().to_numpy().max()
            for vectors in (left_vectors, right_vectors)
        )
        left_matrix = _to_scaled_matrix(left_vectors, width)
        right_matrix = _to_scaled_matrix(right_vectors, width)
        return pa.array(
            (left_matrix * right_matrix).sum(axis=1)
            / np.sqrt((left_matrix**2).sum(axis=1) * (right_matrix**2).sum(axis=1))
        )

    return cosine_udf(left, right)
