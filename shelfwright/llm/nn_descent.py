"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

The algorithm assumes that a neighbour's neighbour is likely to be a neighbour. Every node starts with random
neighbours. Its *neighbourhood* (the ``circles`` column) is the node itself, its neighbours, and its nearest reverse
neighbours. Each pass compares all pairs within every neighbourhood, and each member's best matches become candidates.

Node ``n`` is row ``n // parts`` of partition ``n % parts``. A pass is three Spark joins between partitions: edges with
reverse edges, neighbourhoods with their members' vectors, and candidates with the neighbour lists they may improve.
Neighbourhoods have a fixed size, so a hub node costs no more than any other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    chain_hash,
    find,
    factorize,
    run_starts,
    hash_to_bucket,
)
from shelfwright.llm.exchange import (
    PARTITION_SCHEMA,
    Exchange,
    ShuffleInput,
    PartitionState,
    map_partitions,
    pack_arrays,
    unpack_arrays,
)
from shelfwright.llm.workspace import Stored

NO_NEIGHBOUR = -1

_CANDIDATES_PER_NEIGHBOURHOOD = 2
_NEIGHBOURHOODS_PER_BATCH = 128
# Stop iterating when a pass replaces at most this fraction of the edges.
_CONVERGENCE_THRESHOLD = 0.1


class NodePartition(NamedTuple):
    """A partition's unit ``vectors``, their ``neighbours`` (nearest first), and the neighbours' similarity ``scores``."""

    vectors: np.ndarray
    neighbours: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class NNDescent:
    """Builds a graph of ``count`` nodes in ``parts`` partitions, with ``degree`` neighbours per node."""

    count: int
    parts: int
    degree: int

    def start(self, partition_id: int, vectors: np.ndarray) -> tuple[bytes, bytes]:
        """Return a partition's initial payload, with empty neighbour lists, and its random initial neighbourhoods."""
        node_ids = self._numbers(partition_id, len(vectors))[:, None]
        offsets = np.arange(2 * self.degree + 1)
        if self.count > len(offsets):
            offsets = (offsets > 0) * hash_to_bucket(
                chain_hash(node_ids, offsets), self.count
            )
        shape = (len(vectors), self.degree)
        nodes = NodePartition(
            vectors, np.full(shape, NO_NEIGHBOUR), np.full(shape, -np.inf, np.float32)
        )
        return pack_arrays(*nodes), pack_arrays(
            _deduplicate_neighbourhoods((node_ids + offsets) % self.count)
        )

    def run(self, start: DataFrame, max_passes: int) -> DataFrame:
        """Refine the graph until it converges or ``max_passes`` is reached.

        ``start`` has the columns ``part``, ``payload`` (a packed :class:`NodePartition`) and ``circles``.
        """
        exchange = Exchange(self.parts)
        graph = Stored(start)
        for _ in range(max_passes):
            nodes = graph.rows.select("part", "payload")
            neighbourhoods = graph.rows.select("part", "circles")
            member_vectors = exchange.send(
                self._supply, nodes, exchange.send(self._request, neighbourhoods)
            )
            candidates = exchange.send(self._compare, neighbourhoods, member_vectors)
            updated = graph.replaced_by(
                map_partitions(
                    self._accept,
                    f"{PARTITION_SCHEMA}, replaced long",
                    nodes,
                    candidates,
                )
            )
            num_replaced = updated.rows.agg(F.sum("replaced")).first()[0]
            reverse_edges = exchange.send(self._reverse, updated.rows)
            graph = updated.replaced_by(
                map_partitions(
                    self._encircle,
                    f"{PARTITION_SCHEMA}, circles binary",
                    updated.rows,
                    reverse_edges,
                )
            )
            if num_replaced <= _CONVERGENCE_THRESHOLD * self.count * self.degree:
                break
        return graph.rows

    def _numbers(self, partition_id: int, num_rows: int) -> np.ndarray:
        return np.arange(num_rows) * self.parts + partition_id

    def _request(self, row: PartitionState) -> tuple[np.ndarray, ...]:
        """Request each vector once per partition, however many neighbourhoods need it."""
        requested_ids = np.setdiff1d(unpack_arrays(row.circles)[0], [NO_NEIGHBOUR])
        return requested_ids % self.parts, requested_ids

    def _supply(
        self, row: PartitionState, shuffle_input: ShuffleInput
    ) -> tuple[np.ndarray, ...]:
        """Return each requested vector with its node's lowest neighbour score, which a candidate must exceed."""
        nodes, (node_ids,) = (
            NodePartition(*unpack_arrays(row.payload)),
            shuffle_input.columns,
        )
        return (
            shuffle_input.senders,
            node_ids,
            nodes.vectors[node_ids // self.parts],
            nodes.scores[node_ids // self.parts, -1],
        )

    def _compare(
        self, row: PartitionState, shuffle_input: ShuffleInput
    ) -> tuple[np.ndarray, ...]:
        node_ids, vectors, thresholds = shuffle_input.columns
        (neighbourhoods,), sort_order = unpack_arrays(row.circles), np.argsort(node_ids)
        members = sort_order[
            find(node_ids[sort_order], neighbourhoods.ravel())
        ].reshape(neighbourhoods.shape)
        candidate_edges = []
        diagonal = np.arange(neighbourhoods.shape[1])
        for start in range(0, len(neighbourhoods), _NEIGHBOURHOODS_PER_BATCH):
            batch = members[start:][:_NEIGHBOURHOODS_PER_BATCH]
            is_valid = (
                neighbourhoods[start:][:_NEIGHBOURHOODS_PER_BATCH] != NO_NEIGHBOUR
            )
            batch_vectors = vectors[batch]
            scores = batch_vectors @ batch_vectors.transpose(0, 2, 1).copy()
            scores += np.where(is_valid, 0, -np.inf).astype(np.float32)[:, None, :]
            scores[:, diagonal, diagonal] = -np.inf
            for _ in range(_CANDIDATES_PER_NEIGHBOURHOOD):
                best = scores.argmax(axis=2, keepdims=True)
                best_scores = np.take_along_axis(scores, best, axis=2)[..., 0]
                np.put_along_axis(scores, best, -np.inf, axis=2)
                is_better = is_valid & (best_scores > thresholds[batch])
                candidate_edges.append(
                    (
                        batch[is_better],
                        np.take_along_axis(batch, best[..., 0], axis=1)[is_better],
                        best_scores[is_better],
                    )
                )
        sources, candidates, scores = map(np.concatenate, zip(*candidate_edges))
        top_k, _ = top_k_per_row(sources, candidates, scores, self.degree)
        return (
            node_ids[sources[top_k]] % self.parts,
            node_ids[sources[top_k]],
            node_ids[candidates[top_k]],
            scores[top_k],
        )

    def _accept(
        self, row: PartitionState, shuffle_input: ShuffleInput
    ) -> Iterator[tuple]:
        nodes, (sources, candidates, scores) = (
            NodePartition(*unpack_arrays(row.payload)),
            shuffle_input.columns,
        )
        neighbours, scores = merge_neighbour_lists(
            nodes.neighbours, nodes.scores, sources // self.parts, candidates, scores
        )
        is_new = (neighbours[:, :, None] != nodes.neighbours[:, None, :]).all(axis=2)
        yield row.part, pack_arrays(
            *NodePartition(nodes.vectors, neighbours, scores)
        ), int(is_new.sum())

    def _reverse(self, row: PartitionState) -> tuple[np.ndarray, ...]:
        nodes = NodePartition(*unpack_arrays(row.payload))
        rows, slots = np.nonzero(nodes.neighbours != NO_NEIGHBOUR)
        targets = nodes.neighbours[rows, slots]
        scores = nodes.scores[rows, slots]
        top_k, _ = top_k_per_row(factorize(targets)[1], rows, scores, self.degree)
        return (
            targets[top_k] % self.parts,
            targets[top_k],
            rows[top_k] * self.parts + row.part,
            scores[top_k],
        )

    def _encircle(
        self, row: PartitionState, shuffle_input: ShuffleInput
    ) -> Iterator[tuple]:
        """Rebuild the neighbourhoods. Each also includes the next node by id, so tight clusters are not isolated."""
        nodes, (targets, sources, scores) = (
            NodePartition(*unpack_arrays(row.payload)),
            shuffle_input.columns,
        )
        empty_lists = np.full_like(nodes.neighbours, NO_NEIGHBOUR)
        reverse_neighbours, _ = merge_neighbour_lists(
            empty_lists, nodes.scores, targets // self.parts, sources, scores
        )
        node_ids = self._numbers(row.part, len(empty_lists))
        neighbourhoods = np.column_stack(
            [
                node_ids,
                (node_ids + 1) % self.count,
                nodes.neighbours,
                reverse_neighbours,
            ]
        )
        yield row.part, row.payload, pack_arrays(
            _deduplicate_neighbourhoods(neighbourhoods)
        )


def top_k_per_row(
    rows: np.ndarray, items: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and 0-based ranks of each row's top ``k`` distinct items, by row and then descending score."""
    unique_indexes, _ = factorize(items * (int(rows.max(initial=0)) + 1) + rows)
    # Cosine similarities lie in [-1, 1], so a single sort key can order by both row and score.
    sorted_indexes = unique_indexes[
        np.argsort(4.0 * rows[unique_indexes] - scores[unique_indexes])
    ]
    positions = np.arange(len(sorted_indexes))
    ranks = positions - np.maximum.accumulate(
        positions * run_starts(rows[sorted_indexes])
    )
    return sorted_indexes[ranks < k], ranks[ranks < k]


def merge_neighbour_lists(
    neighbours: np.ndarray,
    neighbour_scores: np.ndarray,
    rows: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidates into fixed-width neighbour lists and return each row's best neighbours and their scores."""
    is_filled = neighbours != NO_NEIGHBOUR
    rows = np.append(np.nonzero(is_filled)[0], rows)
    candidates = np.append(neighbours[is_filled], candidates)
    scores = np.append(neighbour_scores[is_filled], scores)
    top_k, ranks = top_k_per_row(rows, candidates, scores, neighbours.shape[1])
    merged = np.full_like(neighbours, NO_NEIGHBOUR)
    merged_scores = np.full_like(neighbour_scores, -np.inf)
    merged[rows[top_k], ranks], merged_scores[rows[top_k], ranks] = (
        candidates[top_k],
        scores[top_k],
    )
    return merged, merged_scores


def _deduplicate_neighbourhoods(neighbourhoods: np.ndarray) -> np.ndarray:
    neighbourhoods = np.sort(neighbourhoods, axis=1)
    neighbourhoods[:, 1:][
        neighbourhoods[:, 1:] == neighbourhoods[:, :-1]
    ] = NO_NEIGHBOUR
    return neighbourhoods
