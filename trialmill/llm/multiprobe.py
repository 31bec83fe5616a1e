"""Multiprobe LSH (Lv et al., 2007) over p-stable projections (Datar et al., 2004).

Each hash quantizes a Gaussian projection into slots, and a bucket key combines the slots of several
hashes. A neighbour outside the query's own bucket most likely lies across the slot boundaries
closest to the query, so those buckets are probed first.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from trialmill.llm.arrays import concat_ranges, prefix_sums

# Cells per item in the bucket array. A low load factor keeps collisions between buckets rare.
_CELLS_PER_ITEM = 8


@dataclass(frozen=True)
class LshSettings:
    """LSH parameters: number of `tables`, `hashes` per table, slot `width`, `probes` per table."""

    tables: int
    hashes: int
    width: float
    probes: int
    seed: int = 0


def generate_perturbations(n_hashes: int, limit: int) -> np.ndarray:
    """Return up to `limit` perturbation sets as rows of a binary matrix, most likely first.

    Column `j` marks crossing the query's `j`-th nearest slot boundary. The smaller the sum of
    expected squared distances to a set's boundaries, the more likely it is to yield a neighbour.
    """
    ranks = np.arange(1, n_hashes + 1)
    near_sq_distances = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    sq_distances = [
        *near_sq_distances,
        *(1 - ranks / (n_hashes + 1) + near_sq_distances)[::-1],
    ]
    selected, heap = [()], [(sq_distances[0], (0,))]
    while heap and len(selected) < limit:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * n_hashes - 1 - j in boundaries for j in boundaries):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * n_hashes:
            for candidate in (*boundaries[:-1], next_boundary), (
                *boundaries,
                next_boundary,
            ):
                heapq.heappush(
                    heap, (sum(sq_distances[j] for j in candidate), candidate)
                )
    perturbations = np.zeros((len(selected), 2 * n_hashes))
    for row, boundaries in zip(perturbations, selected):
        row[list(boundaries)] = 1
    return perturbations


class HashFamily:
    """The LSH functions defined by `settings`, for points with the given number of `dimensions`."""

    def __init__(self, settings: LshSettings, dimensions: int):
        rng = np.random.default_rng(settings.seed)
        self.shape = settings.tables, settings.hashes
        self._axes = rng.normal(size=(dimensions, np.prod(self.shape))) / settings.width
        self._shifts = rng.random(self.shape)
        # A bucket key is linear in its slots, so crossing a boundary adds or subtracts one step.
        self._steps = rng.integers(1 << 40, size=self.shape)
        self._crossed = generate_perturbations(settings.hashes, settings.probes)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        return (np.floor(self._positions(points)).astype(np.int64) * self._steps).sum(
            axis=2
        )

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the probe sequence per point and table, starting with the point's own bucket."""
        offsets = self._positions(points) % 1
        boundary_order = np.argsort(
            np.concatenate([offsets, 1 - offsets], axis=2), axis=2
        )
        steps = np.hstack([-self._steps, self._steps]).astype(np.float64)[None]
        key_deltas = np.take_along_axis(steps, boundary_order, axis=2) @ self._crossed.T
        return self.keys(points)[:, :, None] + key_deltas.astype(np.int64)

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return (points @ self._axes).reshape(-1, *self.shape) + self._shifts


class HashTables:
    """An index from buckets to rows, built from each row's bucket key in each table."""

    def __init__(self, keys: np.ndarray):
        self._n_rows, n_tables = keys.shape
        n_cells = 1 << (self._n_rows * _CELLS_PER_ITEM).bit_length()
        self._mask = n_cells - 1
        self._origins = np.arange(n_tables) * n_cells
        cells = ((keys & self._mask) + self._origins).ravel()
        self._rows = np.argsort(cells) // n_tables
        sizes = np.bincount(cells, minlength=n_tables * n_cells)
        self._is_filled = sizes > 0
        self._starts = prefix_sums(sizes).astype(np.int32)

    def rows_in(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct row indices matched by one query's `probes` across all tables."""
        cells = ((probes & self._mask) + self._origins[:, None]).ravel()
        cells = cells[self._is_filled[cells]]
        starts = self._starts[cells]
        is_candidate = np.zeros(self._n_rows, bool)
        is_candidate[
            self._rows[concat_ranges(starts, self._starts[cells + 1] - starts)]
        ] = True
        return np.flatnonzero(is_candidate)
