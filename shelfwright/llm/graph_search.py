"""Batched greedy beam search over a partitioned nearest-neighbour graph.

Each query keeps a beam of its best nodes so far. Every iteration looks up the neighbours of the nodes newly added to
the beam, scores them against the query in their own partitions, and merges the better candidates into the beam.
A search ends when its frontier is empty. No task ever holds more than one partition of the graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import chain_hash, factorize, run_starts, hash_to_bucket
from shelfwright.llm.exchange import (
    PARTITION_SCHEMA,
    Exchange,
    ShuffleInput,
    PartitionState,
    map_partitions,
    pack_arrays,
    unpack_arrays,
)
from shelfwright.llm.nn_descent import (
    NO_NEIGHBOUR,
    NNDescent,
    NodePartition,
    top_k_per_row,
    merge_neighbour_lists,
)
from shelfwright.llm.workspace import Stored

# Each shuffle record carries one query vector and up to this many nodes of the target partition.
_NODES_PER_RECORD = 32
_RECORDS_PER_BATCH = 1_024


class BeamState(NamedTuple):
    """State of one query partition: query ids (``numbers``), unit ``vectors``, beams, and the nodes to expand next."""

    numbers: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray
    scores: np.ndarray
    frontier: np.ndarray


@dataclass(frozen=True)
class GraphSearch:
    """Beam search with ``width`` nodes per beam over a graph whose layout is given by ``shape``."""

    shape: NNDescent
    width: int

    def start(
        self, query_ids: np.ndarray, vectors: np.ndarray, entry_points: np.ndarray
    ) -> bytes:
        """Serialise empty beams, seeding each frontier with random nodes and its entry point unless ``NO_NEIGHBOUR``."""
        beam_shape = (len(query_ids), self.width)
        frontier = hash_to_bucket(
            chain_hash(query_ids[:, None], np.arange(self.width)), self.shape.count
        )
        frontier[:, 0] = np.where(
            entry_points == NO_NEIGHBOUR, frontier[:, 0], entry_points
        )
        return pack_arrays(
            *BeamState(
                query_ids,
                vectors,
                np.full(beam_shape, NO_NEIGHBOUR),
                np.full(beam_shape, -np.inf, np.float32),
                frontier,
            )
        )

    def run(self, graph: DataFrame, start: DataFrame) -> DataFrame:
        """Return one row per ``query`` id and ``node`` in its final beam.

        ``start`` must not have more partitions than the graph.
        """
        exchange = Exchange(self.shape.parts)
        beams = Stored(start)
        while True:
            frontier = exchange.send(self._advance, beams.rows)
            candidates = exchange.send(
                self._expand, graph.select("part", "circles"), frontier
            )
            scored = exchange.send(
                self._score, graph.select("part", "payload"), candidates
            )
            beams = beams.replaced_by(
                map_partitions(
                    self._narrow, f"{PARTITION_SCHEMA}, open long", beams.rows, scored
                )
            )
            if not beams.rows.agg(F.sum("open")).first()[0]:
                return map_partitions(
                    _iter_search_results, "query long, node long", beams.rows
                )

    def _advance(self, row: PartitionState) -> tuple[np.ndarray, ...]:
        beams = BeamState(*unpack_arrays(row.payload))
        queries, slots = np.nonzero(beams.frontier != NO_NEIGHBOUR)
        query_keys = np.full(len(beams.numbers), row.part << 32) + np.arange(
            len(beams.numbers)
        )
        return self._bundled(
            queries,
            beams.frontier[queries, slots],
            query_keys,
            beams.vectors,
            beams.scores[:, -1],
        )

    def _expand(
        self, row: PartitionState, shuffle_input: ShuffleInput
    ) -> tuple[np.ndarray, ...]:
        (adjacency,), (nodes, query_keys, *query_columns) = (
            unpack_arrays(row.circles),
            shuffle_input.columns,
        )
        unique_indices, query_codes = factorize(query_keys)
        records, slots = np.nonzero(nodes != NO_NEIGHBOUR)
        neighbours = adjacency[nodes[records, slots] // self.shape.parts]
        queries = np.broadcast_to(
            unique_indices[query_codes[records], None], neighbours.shape
        )
        return self._bundled(
            queries[neighbours != NO_NEIGHBOUR],
            neighbours[neighbours != NO_NEIGHBOUR],
            query_keys,
            *query_columns,
        )

    def _score(
        self, row: PartitionState, shuffle_input: ShuffleInput
    ) -> tuple[np.ndarray, ...]:
        node_vectors, (nodes, query_keys, query_vectors, thresholds) = (
            NodePartition(*unpack_arrays(row.payload)).vectors,
            shuffle_input.columns,
        )
        scores = np.empty(nodes.shape, np.float32)
        for start in range(0, len(nodes), _RECORDS_PER_BATCH):
            batch = slice(start, start + _RECORDS_PER_BATCH)
            scores[batch] = np.einsum(
                "rnd,rd->rn",
                node_vectors[nodes[batch] // self.shape.parts],
                query_vectors[batch],
            )
        records, slots = np.nonzero(
            (nodes != NO_NEIGHBOUR) & (scores > thresholds[:, None])
        )
        top_indices, _ = top_k_per_row(
            factorize(query_keys)[1][records],
            nodes[records, slots],
            scores[records, slots],
            self.width,
        )
        records = records[top_indices]
        slots = slots[top_indices]
        return (
            query_keys[records] >> 32,
            query_keys[records] & 0xFFFFFFFF,
            nodes[records, slots],
            scores[records, slots],
        )

    def _narrow(
        self, row: PartitionState, shuffle_input: ShuffleInput
    ) -> Iterator[tuple]:
        """Merge scored candidates into the beams and compute the next frontier.

        A beam's score threshold never decreases, so an evicted node cannot re-enter and no visited set is needed.
        """
        beams = BeamState(*unpack_arrays(row.payload))
        nodes, scores = merge_neighbour_lists(
            beams.nodes, beams.scores, *shuffle_input.columns
        )
        frontier = np.where(
            (nodes[:, :, None] != beams.nodes[:, None, :]).all(axis=2),
            nodes,
            NO_NEIGHBOUR,
        )
        updated_beams = beams._replace(nodes=nodes, scores=scores, frontier=frontier)
        yield row.part, pack_arrays(*updated_beams), int(
            (frontier != NO_NEIGHBOUR).sum()
        )

    def _bundled(
        self, queries: np.ndarray, nodes: np.ndarray, *query_columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Deduplicate (query, node) pairs and batch them into shuffle records by query and node partition."""
        num_partitions = self.shape.parts
        rows_per_partition = -(-self.shape.count // num_partitions)
        keys = np.sort(
            (queries * num_partitions + nodes % num_partitions) * rows_per_partition
            + nodes // num_partitions
        )
        group_keys, local_rows = np.divmod(keys[run_starts(keys)], rows_per_partition)
        positions = np.arange(len(group_keys))
        slots = (
            positions - np.maximum.accumulate(positions * run_starts(group_keys))
        ) % _NODES_PER_RECORD
        query_indices, target_partitions = np.divmod(
            group_keys[slots == 0], num_partitions
        )
        node_batches = np.full((len(query_indices), _NODES_PER_RECORD), NO_NEIGHBOUR)
        node_batches[np.cumsum(slots == 0) - 1, slots] = (
            local_rows * num_partitions + group_keys % num_partitions
        )
        return (
            target_partitions,
            node_batches,
            *(column[query_indices] for column in query_columns),
        )


def _iter_search_results(row: PartitionState) -> Iterator[tuple]:
    beams = BeamState(*unpack_arrays(row.payload))
    queries, slots = np.nonzero(beams.nodes != NO_NEIGHBOUR)
    return zip(beams.numbers[queries].tolist(), beams.nodes[queries, slots].tolist())
