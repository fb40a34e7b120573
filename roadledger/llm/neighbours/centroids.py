"""Balanced k-means centroids and a proximity graph for approximate nearest-centroid search."""

import math
from dataclasses import dataclass

import numpy as np

BRANCHING_FACTOR = 16
KMEANS_ITERATIONS = 8

# Edges per centroid, and the number of candidate neighbours, near and far, that they are selected from.
GRAPH_DEGREE = 24
EDGE_CANDIDATES = 160

_MAX_BLOCK_ELEMENTS = 1 << 21


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between points and targets, subject to rounding error."""
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + (targets**2).sum(axis=1)
        - 2 * points @ targets.T,
        0,
    )


def _rowwise_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from ``points[i]`` to each vector in ``targets[i]``."""
    differences = targets - points[:, None]
    return np.sqrt(np.einsum("ijk,ijk->ij", differences, differences))


def balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the centroids of ``n_clusters`` similarly sized clusters, using capacity-constrained hierarchical k-means.

    The points should be in random order. Centroids from the same branch are adjacent in the result.
    """
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    leaf_counts = np.diff(
        np.linspace(0, n_clusters, min(n_clusters, BRANCHING_FACTOR) + 1).astype(int)
    )
    capacities = np.diff(len(points) * np.cumsum(leaf_counts) // n_clusters, prepend=0)
    centroids = points[: len(leaf_counts)]
    for _ in range(KMEANS_ITERATIONS):
        labels = _assign_with_capacity(squared_distances(points, centroids), capacities)
        centroids = np.stack(
            [
                points[labels == branch].mean(axis=0)
                for branch in range(len(leaf_counts))
            ]
        )
    return np.vstack(
        [
            balanced_centroids(points[labels == branch], n_leaves)
            for branch, n_leaves in enumerate(leaf_counts)
        ]
    )


def _assign_with_capacity(distances: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Iteratively assign each point to its nearest cluster with spare capacity, giving closer points priority."""
    labels = np.full(len(distances), -1)
    remaining_capacity = capacities.copy()
    while len(unassigned := np.flatnonzero(labels < 0)):
        nearest_cluster = np.where(
            remaining_capacity > 0, distances[unassigned], np.inf
        ).argmin(axis=1)
        for cluster in np.unique(nearest_cluster):
            candidates = unassigned[nearest_cluster == cluster]
            assigned = candidates[
                np.argsort(distances[candidates, cluster], kind="stable")[
                    : remaining_capacity[cluster]
                ]
            ]
            labels[assigned] = cluster
            remaining_capacity[cluster] -= len(assigned)
    return labels


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph of centroids and their outgoing ``edges``, supporting batched best-first search."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build a relative neighbourhood graph, pruning candidates closer to a selected neighbour than to the source."""
        n_centroids, dimension = centroids.shape
        ranks = (
            np.unique(np.geomspace(1, n_centroids, EDGE_CANDIDATES).round().astype(int))
            - 1
        )
        batch_size = max(
            _MAX_BLOCK_ELEMENTS // max(n_centroids, len(ranks) * dimension), 1
        )
        edges = []
        for nodes in np.split(
            np.arange(n_centroids), range(batch_size, n_centroids, batch_size)
        ):
            candidates = squared_distances(centroids[nodes], centroids).argsort(axis=1)[
                :, ranks
            ]
            distances = _rowwise_distances(centroids[nodes], centroids[candidates])
            eligible = candidates != nodes[:, None]
            neighbours = []
            for _ in range(GRAPH_DEGREE):
                # Pad unused edge slots with self-loops.
                neighbours.append(
                    np.where(
                        eligible.any(axis=1),
                        candidates[nodes - nodes[0], eligible.argmax(axis=1)],
                        nodes,
                    )
                )
                eligible &= (
                    _rowwise_distances(centroids[neighbours[-1]], centroids[candidates])
                    >= distances
                )
                eligible &= candidates != neighbours[-1][:, None]
            edges.append(np.stack(neighbours, axis=1))
        return cls(centroids, np.vstack(edges))

    def points_at_once(self) -> int:
        """Return a search batch size that keeps the intermediate arrays small."""
        return max(
            _MAX_BLOCK_ELEMENTS
            // max(len(self.centroids), self.edges.shape[1] * self.centroids.shape[1]),
            1,
        )

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``beam_width`` nearest centroids found per point, nearest first."""
        n_centroids = len(self.centroids)
        beam_width = min(beam_width, len(self.centroids))
        # Seed the beam with the nearest of a few entry points spread across the clustering tree.
        entry_ids = np.arange(
            0,
            n_centroids,
            max(n_centroids // max(beam_width, 2 * math.isqrt(n_centroids)), 1),
        )
        distances = np.sqrt(squared_distances(points, self.centroids[entry_ids]))
        top_idx = distances.argsort(axis=1, kind="stable")[:, :beam_width]
        beam = entry_ids[top_idx]
        distances = np.take_along_axis(distances, top_idx, axis=1)
        visited = np.zeros((len(points), n_centroids), bool)
        in_frontier = np.full(beam.shape, len(entry_ids) < n_centroids)
        visited[:, entry_ids] = True
        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            best_idx = np.where(in_frontier[active], distances[active], np.inf).argmin(
                axis=1
            )
            in_frontier[active, best_idx] = False
            neighbours = self.edges[beam[active, best_idx]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_distances = np.full(neighbours.shape, np.inf)
            new_distances[is_new] = _rowwise_distances(
                points[active[is_new.nonzero()[0]]],
                self.centroids[neighbours[is_new], None],
            )[:, 0]
            top_idx = np.hstack([distances[active], new_distances]).argsort(
                axis=1, kind="stable"
            )[:, :beam_width]
            for state, added in (
                (beam, neighbours),
                (distances, new_distances),
                (in_frontier, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], added]), top_idx, axis=1
                )
        return beam, distances

    def closure(
        self, points: np.ndarray, beam_width: int, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, list) indices for each point's nearest list, then others within ``ratio`` times its distance."""
        beam, distances = (
            result[:, :replicas]
            for result in self.nearest(points, max(beam_width, replicas))
        )
        selected = distances <= ratio * distances[:, :1]
        return selected.nonzero()[0], beam[selected]

    def select(
        self,
        points: np.ndarray,
        beam_width: int,
        ratio: float,
        sizes: np.ndarray,
        spreads: np.ndarray,
        min_items: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, list) indices to probe: lists within ``ratio`` of the nearest or needed to cover ``min_items``.

        Item counts come from ``sizes``. The mean squared distance to a list's vectors is the squared centroid distance
        plus its ``spreads`` entry, so a compact list beyond the ratio is also probed if that mean is below the nearest's.
        """
        beam, distances = self.nearest(points, beam_width)
        selected = (distances <= ratio * distances[:, :1]) | (
            np.cumsum(sizes[beam], axis=1) - sizes[beam] < min_items
        )
        max_spread = distances[:, :1] ** 2 + spreads[beam[:, :1]] - distances**2
        # If the last beam entry qualifies, or would with the minimum spread, lists outside the beam may qualify too.
        needs_wider_beam = selected[:, -1] | (spreads.min() < max_spread[:, -1])
        selected |= spreads[beam] < max_spread
        retry_idx = np.flatnonzero(
            needs_wider_beam & (beam_width < len(self.centroids))
        )
        if not len(retry_idx):
            return selected.nonzero()[0], beam[selected]
        selected[retry_idx] = False
        point_idx, list_ids = self.select(
            points[retry_idx], 4 * beam_width, ratio, sizes, spreads, min_items
        )
        return np.append(selected.nonzero()[0], retry_idx[point_idx]), np.append(
            beam[selected], list_ids
        )
