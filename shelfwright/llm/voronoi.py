"""Task-local Jaccard similarity join: pivot selection, Voronoi partitioning, and an exact join per region.

Jaccard distance (1 - similarity) is a metric. A region's *inner* sets are those whose nearest pivot is the region's
pivot. Its *outer* sets are all those that the triangle inequality cannot rule out as a match for some inner set.
Every set is inner to one region and is compared with all its matches there, so no result is duplicated or missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfwright.llm.arrays import find, factorize, run_ids_from_lengths

NUM_PIVOTS = 16

# Outliers are assigned to a virtual pivot at this distance from every set. No distance exceeds 1, so the triangle
# inequality still holds. Otherwise they would be equidistant from all pivots and be replicated to every region.
_OUTLIER_THRESHOLD = 0.5
# Widens the windows to allow for floating-point error. Matches themselves are decided with integer arithmetic.
_EPSILON = 1e-9
_LEAF_PAIRS = 64 * 64
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Sets:
    """A batch of sets with their full ``sizes``. ``elements`` may omit values that occur in no other set."""

    sizes: np.ndarray
    elements: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, rows: np.ndarray) -> "Sets":
        return Sets(self.sizes[rows], [self.elements[row] for row in rows])

    def overlaps(self, others: "Sets") -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise intersection and union sizes with ``others`` by multiplying incidence matrices."""
        right_elements = np.concatenate(others.elements)
        unique_indexes, right_columns = factorize(right_elements)
        left_columns = find(
            right_elements[unique_indexes], np.concatenate(self.elements)
        )
        intersection = np.zeros((len(self), len(others)), np.int64)
        width = max(
            1, min(len(unique_indexes), _MATRIX_CELLS // max(intersection.shape))
        )
        for start in range(0, len(unique_indexes), width):
            left = self._incidence(left_columns - start, width)
            right = others._incidence(right_columns - start, width)
            intersection += (left @ right.T).astype(np.int64)
        return intersection, self.sizes[:, None] + others.sizes - intersection

    def distances(self, others: "Sets") -> np.ndarray:
        """Compute pairwise Jaccard distances to ``others``."""
        intersection, union = self.overlaps(others)
        return 1 - intersection / union

    def _incidence(self, columns: np.ndarray, width: int) -> np.ndarray:
        in_range = (columns >= 0) & (columns < width)
        matrix = np.zeros((len(self), width), np.float32)
        matrix[
            run_ids_from_lengths(np.array([len(values) for values in self.elements]))[
                in_range
            ],
            columns[in_range],
        ] = 1
        return matrix


def partition_region(
    members: Sets,
    is_inner: np.ndarray,
    is_outer: np.ndarray,
    candidates: Sets,
    percent: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Partition a region by nearest pivot, yielding each subregion's id and its inner and outer masks.

    If x is assigned to pivot p and y is within radius r of x, then d(y, p) <= d(x, p) + r <= d(x, q) + r
    <= d(y, q) + 2r for every pivot q. Within that window, y must be replicated to p's region. Candidates within 2r
    of an earlier pivot are skipped, because their windows would cover each other.
    """
    radius = 1 - percent / 100 + _EPSILON
    is_separated = candidates.distances(candidates) > 2 * radius
    pivots: list[int] = []
    for candidate in range(len(candidates)):
        if is_separated[candidate, pivots].all():
            pivots.append(candidate)
    distances = np.column_stack(
        [
            members.distances(candidates[np.array(pivots)]),
            np.full(len(members), _OUTLIER_THRESHOLD),
        ]
    )
    nearest_pivot = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    in_window = (distances <= min_distance + 2 * radius) & (
        distances <= _OUTLIER_THRESHOLD + radius
    )
    for region_id in range(len(pivots) + 1):
        yield region_id, is_inner & (nearest_pivot == region_id), is_outer & in_window[
            :, region_id
        ]


def join_region(
    members: Sets, is_inner: np.ndarray, is_outer: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Recursively partition a region and yield each leaf's inner indexes, outer indexes and match matrix.

    A region is split only if that eliminates at least 10% of its comparisons.
    """
    inner_rows = np.flatnonzero(is_inner)
    outer_rows = np.flatnonzero(is_outer)
    num_pairs = len(inner_rows) * len(outer_rows)
    if num_pairs > _LEAF_PAIRS:
        candidates = np.random.default_rng(num_pairs).permutation(inner_rows)[
            :NUM_PIVOTS
        ]
        subregions = [
            masks
            for _, *masks in partition_region(
                members, is_inner, is_outer, members[candidates], percent
            )
        ]
        if (
            sum(int(inner.sum()) * int(outer.sum()) for inner, outer in subregions)
            <= 0.9 * num_pairs
        ):
            for inner, outer in subregions:
                rows = np.flatnonzero(inner | outer)
                for left, right, matches in join_region(
                    members[rows], inner[rows], outer[rows], percent
                ):
                    yield rows[left], rows[right], matches
            return
    if num_pairs:
        intersection, union = members[inner_rows].overlaps(members[outer_rows])
        yield inner_rows, outer_rows, (100 * intersection >= percent * union) & (
            inner_rows[:, None] != outer_rows
        )


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge connected components along the given edges, setting ``roots`` in place to each component's lowest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
