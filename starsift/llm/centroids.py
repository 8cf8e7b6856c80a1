"""Balanced clustering and an in-memory graph for approximate nearest-centroid search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starsift.llm.arrays import positions_in_runs, run_start_mask, sorted_distinct

_MAX_DENSE_CELLS = 1 << 21
_NEAR_LINKS, _FAR_LINKS, _SPARE_LINKS = 24, 4, 4
_ENTRIES, _BEAM = 16, 32
_SEARCH_BATCH_SIZE = 256


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the squared Euclidean distance matrix in blocks of rows."""
    block_size = max(1, _MAX_DENSE_CELLS // len(centres))
    centre_sq_norms = np.square(centres).sum(axis=1)
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        yield np.maximum(
            np.square(block).sum(axis=1)[:, None]
            - 2 * block @ centres.T
            + centre_sq_norms,
            0,
        )


def nearest_centres(
    points: np.ndarray, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to ``k`` nearest centres per point, nearest first."""
    k, results = min(k, len(centres)), []
    for sq_distances in _squared_distances(points, centres):
        top_k = (
            sq_distances.argmin(axis=1)[:, None]
            if k == 1
            else np.argpartition(sq_distances, k - 1)[:, :k]
        )
        nearest = np.take_along_axis(
            top_k, np.take_along_axis(sq_distances, top_k, 1).argsort(axis=1), 1
        )
        results.append((nearest, np.sqrt(np.take_along_axis(sq_distances, nearest, 1))))
    indices, distances = zip(*results)
    return np.concatenate(indices), np.concatenate(distances)


def _bisect(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the means of ``n_clusters`` equal-sized clusters, using bisecting k-means with rank-based splits."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    split_idx = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(4):
        order = np.argpartition(points @ direction, split_idx)
        lower = points[order[:split_idx]]
        upper = points[order[split_idx:]]
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return _bisect(lower, n_clusters // 2, rng) + _bisect(
        upper, n_clusters - n_clusters // 2, rng
    )


def fit_balanced_centres(points: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centres with similar cluster sizes. Adjacent centres in the result tend to be close."""
    centres = np.array(
        _bisect(points, min(n_clusters, len(points)), np.random.default_rng(seed))
    )
    for _ in range(4):
        assignments = nearest_centres(points, centres, 1)[0][:, 0]
        order = np.argsort(assignments, kind="stable")
        cluster_starts = np.flatnonzero(run_start_mask(assignments[order]))
        sizes = np.diff(cluster_starts, append=len(points)).astype(np.float32)
        centres = np.add.reduceat(points[order], cluster_starts) / sizes[:, None]
    return centres


class CentroidGraph:
    """A nearest-neighbour graph of centres, with a few random edges and a ring to keep every centre reachable.

    ``cluster_sizes`` holds the number of vectors nearest to each centre.
    """

    def __init__(self, centres: np.ndarray, cluster_sizes: np.ndarray, seed: int):
        self.centres = centres
        self._residents = cluster_sizes
        n_centres = len(centres)
        random_links = np.random.default_rng(seed).integers(
            n_centres, size=(n_centres, _FAR_LINKS)
        )
        ring_links = (np.arange(n_centres)[:, None] + 1) % n_centres
        self._links = np.hstack(
            [
                nearest_centres(centres, centres, _NEAR_LINKS + 1)[0],
                random_links,
                ring_links,
            ]
        )
        self._entries = np.arange(0, n_centres, -(-n_centres // _ENTRIES))
        self._link_islands()

    def _link_islands(self) -> None:
        """Search for each centre and, if it is missed, add an edge to it from the closest centre found.

        A tight cluster, such as one formed by near-duplicates, has no incoming nearest-neighbour edges.
        """
        missed = np.arange(len(self.centres))
        for _ in range(_SPARE_LINKS):
            point_idx, centre_idx = self.select(self.centres[missed], 1.0, 1)
            closest_found = centre_idx[run_start_mask(point_idx)]
            missed, closest_found = (
                missed[closest_found != missed],
                closest_found[closest_found != missed],
            )
            if not len(missed):
                return
            extra_links = np.arange(len(self.centres))
            extra_links[closest_found] = missed
            self._links = np.column_stack([self._links, extra_links])

    def distances(
        self, points: np.ndarray, point_idx: np.ndarray, centre_idx: np.ndarray
    ) -> np.ndarray:
        """Return the Euclidean distance for each pair of point and centre indices."""
        sq_distances = np.zeros(len(point_idx), np.float32)
        block_size = max(1, (1 << 17) // points.shape[1])
        for start in range(0, len(point_idx), block_size):
            block = slice(start, start + block_size)
            diffs = points.take(point_idx[block], axis=0) - self.centres.take(
                centre_idx[block], axis=0
            )
            sq_distances[block] = np.einsum("ij,ij->i", diffs, diffs)
        return np.sqrt(sq_distances)

    def select(
        self, points: np.ndarray, ratio: float, min_vectors: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point and centre indices for pairs within ``ratio`` times the point's ``radius``, nearest first."""
        batch_starts = range(0, len(points), _SEARCH_BATCH_SIZE)
        results = [
            self._walk(points[start : start + _SEARCH_BATCH_SIZE], ratio, min_vectors)
            for start in batch_starts
        ]
        n_centres = len(self.centres)
        return np.divmod(
            np.concatenate(
                [
                    start * n_centres + pairs
                    for start, pairs in zip(batch_starts, results)
                ]
            ),
            n_centres,
        )

    def radius(self, points: np.ndarray, min_vectors: int) -> np.ndarray:
        """Return the radius each point needs to reach centres whose cluster sizes total at least ``min_vectors``.

        This is a much more stable reference than the distance to the single nearest centre.
        """
        point_idx, centre_idx = self.select(points, 1.0, min_vectors)
        return np.maximum.reduceat(
            self.distances(points, point_idx, centre_idx),
            np.flatnonzero(run_start_mask(point_idx)),
        )

    def _walk(self, points: np.ndarray, ratio: float, min_vectors: int) -> np.ndarray:
        """Run a beam search for all points at once, expanding the selected centres and the next-best candidates."""
        n_centres = len(self.centres)
        visited = np.zeros(len(points) * n_centres, bool)
        frontier = (np.arange(len(points))[:, None] * n_centres + self._entries).ravel()
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0, np.float32)
        selected = np.zeros(0, bool)
        while len(frontier):
            visited[frontier], n_previous = True, len(candidates)
            candidates = np.append(candidates, frontier)
            distances = np.append(
                distances, self.distances(points, *np.divmod(frontier, n_centres))
            )
            # Non-negative floats sort in the same order as their bit patterns.
            order = np.argsort(
                candidates // n_centres << 32 | distances.view(np.int32), kind="stable"
            )
            candidates = candidates[order]
            distances = distances[order]

            point_idx = candidates // n_centres
            cluster_sizes = self._residents[candidates % n_centres]
            point_starts = np.flatnonzero(run_start_mask(point_idx))
            preceding_vectors = np.cumsum(cluster_sizes) - cluster_sizes
            required = (
                preceding_vectors - preceding_vectors[point_starts][point_idx]
                < min_vectors
            )
            selected = (
                distances
                <= ratio
                * np.maximum.reduceat(distances * required, point_starts)[point_idx]
            )
            keep_mask = selected | (positions_in_runs(point_idx) < _BEAM)
            point_idx, centre_idx = np.divmod(
                candidates[keep_mask & (order >= n_previous)], n_centres
            )
            neighbours = (
                point_idx[:, None] * n_centres + self._links[centre_idx]
            ).ravel()
            frontier = sorted_distinct(neighbours[~visited[neighbours]])
            candidates = candidates[keep_mask]
            distances = distances[keep_mask]
            selected = selected[keep_mask]
        return candidates[selected]
