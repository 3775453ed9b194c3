"""In-memory components of the nearest-neighbour index: balanced clustering and graph search."""

import math
from typing import NamedTuple

import numpy as np

from cohortlens.llm.words import sizes_to_offsets, positions_in_runs

GRAPH_DEGREE = 12
# The search expands centroids within this ratio of the best distance to escape local minima.
SEARCH_SLACK = 1.2
_SPLIT_STEPS = 6
_VALUES_PER_CHUNK = 1 << 18


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise squared distances with one matrix product, subject to rounding error."""
    norms = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return norms - 2 * left @ right.T


def pair_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the exact Euclidean distance for each given pair of rows."""
    sq_dists = np.empty(len(left_rows))
    chunk_size = _VALUES_PER_CHUNK // left.shape[1] + 1
    for i in range(0, len(sq_dists), chunk_size):
        diffs = (
            left[left_rows[i : i + chunk_size]] - right[right_rows[i : i + chunk_size]]
        )
        sq_dists[i : i + chunk_size] = np.square(diffs, out=diffs).sum(axis=1)
    return np.sqrt(sq_dists)


def balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Compute centroids of equal-sized clusters by recursive 2-means splits at a fixed rank."""
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    n_low = n_clusters // 2
    split_idx = len(points) * n_low // n_clusters
    direction = points[0] - points.mean(axis=0)
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return np.vstack(
        [balanced_centroids(low, n_low), balanced_centroids(high, n_clusters - n_low)]
    )


class Matches(NamedTuple):
    """Pairs of vector row index and centroid index, with their distances."""

    rows: np.ndarray
    centroids: np.ndarray
    distances: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        """Select matches by index array or boolean mask."""
        return Matches(*(column[indexer] for column in self))

    def sorted(self) -> "Matches":
        """Return the matches sorted by row, then by ascending distance."""
        return self.take(np.lexsort((self.distances, self.rows)))

    @property
    def ranks(self) -> np.ndarray:
        """The 0-based rank of each match within its row. Assumes the matches are sorted."""
        return positions_in_runs(np.bincount(self.rows))


class CentroidGraph:
    """A proximity graph linking each centroid to its nearest neighbours and nearest entry point."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, n = centroids, len(centroids)
        self._entries = np.arange(0, n, math.isqrt(n))
        adjacency = []
        for chunk in np.array_split(centroids, n * n // _VALUES_PER_CHUNK + 1):
            dists = squared_distances(chunk, centroids)
            nearest = np.argpartition(dists, min(GRAPH_DEGREE, n - 1))[
                :, : GRAPH_DEGREE + 1
            ]
            adjacency.append(
                np.c_[nearest, self._entries[dists[:, self._entries].argmin(axis=1)]]
            )
        nodes = np.arange(n)[:, None]
        targets = np.vstack(adjacency)
        sources, self._links = np.divmod(
            np.unique([nodes * n + targets, targets * n + nodes]), n
        )
        self._first_link = sizes_to_offsets(np.bincount(sources, minlength=n))

    def search(
        self, vectors: np.ndarray, ratio: float, beam: float = math.inf
    ) -> Matches:
        """Find the centroids within ``ratio`` times the best distance found for each vector.

        Uses beam search: each step expands the ``beam`` nearest centroids from the previous step.
        """
        n = len(self.centroids)
        visited = np.zeros(len(vectors) * n, dtype=bool)
        best = np.full(len(vectors), np.inf)
        frontier = (np.arange(len(vectors))[:, None] * n + self._entries).ravel()
        results = []
        while len(frontier):
            visited[frontier] = True
            rows, nodes = np.divmod(frontier, n)
            distances = pair_distances(vectors, rows, self.centroids, nodes)
            np.minimum.at(best, rows, distances)
            in_range = distances / max(ratio, SEARCH_SLACK) <= best[rows]
            results.append(Matches(rows, nodes, distances).take(in_range).sorted())
            rows, nodes, _ = results[-1].take(results[-1].ranks < beam)
            degrees = self._first_link[nodes + 1] - self._first_link[nodes]
            links = self._links[
                self._first_link[nodes].repeat(degrees) + positions_in_runs(degrees)
            ]
            reached = np.zeros_like(visited)
            reached[rows.repeat(degrees) * n + links] = True
            frontier = np.flatnonzero(reached & ~visited)
        candidates = Matches(*map(np.concatenate, zip(*results)))
        return candidates.take(
            candidates.distances / ratio <= best[candidates.rows]
        ).sorted()

    def assign(self, vectors: np.ndarray, ratio: float, max_replicas: int) -> Matches:
        """Assign vectors to their nearest centroid, replicating those near a cluster boundary."""
        candidates = self.search(vectors, ratio, beam=max_replicas)
        return candidates.take(candidates.ranks < max_replicas)
