"""Executor-side exact search over one shard of an inverted multi-index.

For each half of a vector, the score is at most `dot(query, centroid) + norm(query) * radius`, so
the sum over both halves is an upper bound for the whole cell. A heap yields each query's cells in
descending order of bound (Babenko and Lempitsky, "The inverted multi-index", 2012). A score window
is final once the bound drops below both its lower limit and its k-th best score. A query terminates
when all its windows are final.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

Codebooks = tuple[np.ndarray, np.ndarray]

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_ROWS_PER_BATCH = 1024
_CANDIDATES_PER_BATCH = 1 << 19
_INITIAL_STRIDE = 4
# Relative margin added to the bounds; much larger than their floating-point rounding error.
_TOLERANCE = 1e-9


def to_padded_matrix(
    lists: pa.Array, values: np.ndarray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Arrange the flattened `values` into one matrix row per list, right-padded to `width`."""
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert integer vectors to matrix rows. Raise if a norm risks overflowing an int64 score."""
    matrix = to_padded_matrix(vectors, vectors.flatten().to_numpy(), dimensions)
    if np.linalg.norm(matrix, axis=1).max(initial=0) > 3e9:
        raise ValueError(
            "A vector is too long to be scored in 64 bits; choose a smaller scale."
        )
    return matrix


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def assign_cells(vectors: np.ndarray, codebooks: Codebooks) -> np.ndarray:
    """Return each vector's cell id, the row-major index of its pair of centroids."""
    first_codes, second_codes = map(nearest, np.hsplit(vectors, 2), codebooks)
    return first_codes * len(codebooks[1]) + second_codes


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield every (bound, cell) pair by descending bound, given the bounds for both halves."""
    rows = np.argsort(-first)
    columns = np.argsort(-second)
    row_costs = (-first[rows]).tolist()
    column_costs = (-second[columns]).tolist()
    row_offsets = (rows * len(second)).tolist()
    columns = columns.tolist()
    heap = [(row_costs[0] + column_costs[0], 0, 0)]
    while heap:
        cost, row, column = heapq.heappop(heap)
        yield -cost, row_offsets[row] + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                heap, (row_costs[row] + column_costs[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_offsets):
            heapq.heappush(heap, (row_costs[row + 1] + column_costs[0], row + 1, 0))


class _TopKTracker:
    """Tracks each window's top k rows and the minimum score (`floors`) a new candidate needs."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors, self._k = min_scores, k
        self._offers = [np.zeros((3, 0), np.int64)]
        self._unsettled = 0

    def offer(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self._offers.append(np.stack([windows, scores, ids]))
        self._unsettled += len(ids)
        if self._unsettled > _CANDIDATES_PER_BATCH:
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune to the top k per window, update `floors`, and return windows, scores and ids."""
        candidates = np.hstack(self._offers)
        candidates = candidates[
            :, np.lexsort((candidates[2], -candidates[1], candidates[0]))
        ]
        ranks = np.arange(candidates.shape[1]) - np.searchsorted(
            candidates[0], candidates[0]
        )
        full_windows, kth_scores, _ = candidates[:, ranks == self._k - 1]
        self.floors.flat[full_windows] = kth_scores
        self._offers, self._unsettled = [candidates[:, ranks < self._k]], 0
        return self._offers[0]


class Shard:
    """Index rows (`vec_id`, `label`, `vector`, `cell`) sorted by cell, with each centroid's radius.

    `scored` counts the query-row pairs scored across all searches so far.
    """

    def __init__(self, rows: pa.Table, codebooks: Codebooks):
        rows = rows.sort_by("cell")
        self.dimensions = 2 * codebooks[0].shape[1]
        self.scored = 0
        self._codebooks = codebooks
        self._ids, self._labels, cells = (
            rows[c].to_numpy() for c in ("vec_id", "label", "cell")
        )
        self._vectors = as_matrix(rows["vector"].combine_chunks(), self.dimensions)
        self._longest = np.linalg.norm(self._vectors, axis=1).max(initial=0)
        cell_count = len(codebooks[0]) * len(codebooks[1])
        self._starts = np.searchsorted(cells, np.arange(cell_count + 1)).tolist()
        self._radii = [np.zeros(len(centroids)) for centroids in codebooks]
        codes = np.divmod(cells, len(codebooks[1]))
        for half, points in enumerate(np.hsplit(self._vectors, 2)):
            distances = np.linalg.norm(points - codebooks[half][codes[half]], axis=1)
            np.maximum.at(self._radii[half], codes[half], distances)

    def _half_bounds(self, half: int, queries: np.ndarray) -> np.ndarray:
        centroids = self._codebooks[half]
        radii = self._radii[half]
        padded_radii = radii + _TOLERANCE * (radii + np.linalg.norm(centroids, axis=1))
        return (
            queries @ centroids.T
            + np.linalg.norm(queries, axis=1)[:, None] * padded_radii
        )

    def search(
        self,
        queries: np.ndarray,
        labels: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        same_label: bool,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the query, window, score and id of the top k rows in each score window.

        Ties go to the smaller id. `lows` and `highs` are indexed by query and window. All active
        queries probe their next cells together, doubling the number of cells each round, so a cell
        can be scored with a single matrix multiplication.
        """
        cell_iterators = list(
            map(multi_sequence, *map(self._half_bounds, (0, 1), np.hsplit(queries, 2)))
        )
        # Matrix multiplication is much faster in float64 than in int64, and is exact up to 2**53.
        fits_float64 = np.linalg.norm(queries, axis=1).max() * self._longest < 2**52
        query_matrix = queries.astype(np.float64) if fits_float64 else queries
        top_k = _TopKTracker(np.where(lows <= highs, lows, HIGHEST), k)

        def score_batch(query_indices: np.ndarray, rows: slice) -> None:
            scores = (query_matrix[query_indices] @ self._vectors[rows].T).astype(
                np.int64
            )
            label_mask = (
                labels[query_indices, None] == self._labels[rows]
            ) == same_label
            is_candidate = scores[:, None] >= top_k.floors[query_indices, :, None]
            is_candidate &= (
                scores[:, None] <= highs[query_indices, :, None]
            ) & label_mask[:, None]
            query, window, row = np.unravel_index(
                np.flatnonzero(is_candidate), is_candidate.shape
            )
            windows = query_indices[query] * lows.shape[1] + window
            top_k.offer(windows, scores[query, row], self._ids[rows][row])
            self.scored += scores.size

        upper_bounds = np.full(len(queries), np.inf)
        stride = _INITIAL_STRIDE
        results = top_k.settle()
        while len(
            active_queries := np.flatnonzero(upper_bounds >= top_k.floors.min(axis=1))
        ):
            queries_by_cell = defaultdict(list)
            for query in active_queries.tolist():
                cells = list(islice(cell_iterators[query], stride))
                upper_bounds[query] = cells[-1][0] if len(cells) == stride else -np.inf
                for _, cell in cells:
                    queries_by_cell[cell].append(query)
            for cell, query_indices in queries_by_cell.items():
                end = self._starts[cell + 1]
                for start in range(self._starts[cell], end, _ROWS_PER_BATCH):
                    score_batch(
                        np.array(query_indices),
                        slice(start, min(start + _ROWS_PER_BATCH, end)),
                    )
            stride, results = 2 * stride, top_k.settle()
        return *np.divmod(results[0], lows.shape[1]), results[1], results[2]
