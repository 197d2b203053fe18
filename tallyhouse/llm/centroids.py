"""The part of a vector index that every task holds in memory: centroids and their graph.

All points here have unit length, so the largest inner product is the smallest distance.
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 16

# A search expands the neighbours of at least this many centroids to escape local minima.
SEARCH_BEAM = 16

_ITERATIONS = 6
_BLOCK_ROWS = 512


def l2_normalize(points: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return points / np.linalg.norm(points, axis=-1, keepdims=True).clip(1e-300)


def augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors with norm at most ``radius`` onto the unit sphere by adding one dimension."""
    scaled = vectors / radius
    extra_dim = np.sqrt((1 - np.sum(scaled**2, axis=-1, keepdims=True)).clip(0))
    return np.concatenate([scaled, extra_dim], axis=-1)


def augment_queries(queries: np.ndarray) -> np.ndarray:
    """Normalise queries and append a zero, so a larger inner product means a smaller distance."""
    return np.concatenate(
        [l2_normalize(queries), np.zeros((*queries.shape[:-1], 1))], axis=-1
    )


def inner_products_to_distances(products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to distances, clipped above zero to allow ratios."""
    return np.sqrt((2 - 2 * products).clip(1e-14))


def fit_balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit centroids with roughly equal cluster sizes. Requires at least ``n_clusters`` points.

    Centroids are initialised by recursive 2-means splits of fixed size, then refined by Lloyd's
    algorithm with a per-cluster penalty that grows while the cluster is oversized.
    """
    centroids = np.array(_bisect_recursively(points, n_clusters))
    penalties = np.zeros(n_clusters)
    for _ in range(_ITERATIONS):
        blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
        labels = np.concatenate(
            [np.argmax(block @ centroids.T - penalties, axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = l2_normalize(sums[sizes > 0])
        dispersion = 1 - np.linalg.norm(sums, axis=1).sum() / len(points)
        penalties += 0.02 * dispersion * np.log((sizes + 1) / (sizes.mean() + 1))
    return centroids


def shelves(centroids: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return a group id per posting list, grouping nearby lists whose sizes fit in ``capacity``."""
    group_ids = np.zeros(len(centroids), int)
    pending = [np.arange(len(centroids))]
    while pending:
        list_ids = pending.pop()
        n_groups = min(math.ceil(sizes[list_ids].sum() / capacity), len(list_ids))
        if n_groups <= 1:
            group_ids[list_ids] = list_ids[0]
        else:
            pending += [
                list_ids[half]
                for half in _split_two_means(centroids[list_ids], n_groups)
            ]
    return group_ids


def _bisect_recursively(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    if n_clusters == 1:
        return [l2_normalize(points.sum(axis=0))]
    low, high = _split_two_means(points, n_clusters)
    return _bisect_recursively(points[low], n_clusters // 2) + _bisect_recursively(
        points[high], n_clusters - n_clusters // 2
    )


def _split_two_means(points: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices of two clusters, sized for ``n_parts // 2`` parts and the rest."""
    split_index = len(points) * (n_parts // 2) // n_parts
    direction = points[0] - points[np.argmin(points @ points[0])]
    for _ in range(_ITERATIONS):
        low, high = np.split(
            np.argpartition(points @ direction, split_index), [split_index]
        )
        direction = points[high].mean(axis=0) - points[low].mean(axis=0)
    return low, high


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids, stored as adjacency lists of centroid indices."""

    centroids: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Add undirected edges from each centroid to its nearest neighbours and nearest predecessors.

        Centroids are shuffled, so predecessor edges add long-range links and keep the graph connected.
        """
        centroids = np.random.default_rng(0).permutation(centroids)
        links: list[set[int]] = [set() for _ in centroids]
        for node, centroid in enumerate(centroids):
            order = np.argsort(-(centroids @ centroid))
            for neighbour in [
                *order[: GRAPH_DEGREE + 1],
                *order[order < node][:GRAPH_DEGREE],
            ]:
                links[node].add(neighbour)
                links[neighbour].add(node)
        return cls(centroids, [np.array(sorted(neighbours)) for neighbours in links])

    def closure(self, points: np.ndarray, replicas: int, ratio: float) -> np.ndarray:
        """Assign each point to its nearest posting list and others at most ``ratio`` times as far.

        Unused replica slots are padded with -1. A centroid is pruned if it is closer to a selected
        centroid than to the point, since queries that probe it tend to probe the selected one too.
        """
        blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
        return np.concatenate(
            [self._block_closure(block, replicas, ratio) for block in blocks]
        )

    def _block_closure(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> np.ndarray:
        products = points @ self.centroids.T
        rows = np.arange(len(points))
        n_candidates = min(4 * replicas, len(self.centroids))
        candidate_ids = np.argpartition(products, -n_candidates, axis=1)[
            :, -n_candidates:
        ]
        distances = inner_products_to_distances(products[rows[:, None], candidate_ids])
        candidates = self.centroids[candidate_ids]
        eligible = distances <= ratio * distances.min(axis=1, keepdims=True)
        assignments = np.empty((len(points), replicas), np.int32)
        for replica in range(replicas):
            best = np.where(eligible, distances, np.inf).argmin(axis=1)
            assignments[:, replica] = np.where(
                eligible[rows, best], candidate_ids[rows, best], -1
            )
            eligible &= (
                inner_products_to_distances(
                    np.vecdot(candidates, candidates[rows, best, None])
                )
                >= distances
            )
            eligible[rows, best] = False
        return assignments

    def search(
        self,
        query: np.ndarray,
        ratio: float,
        is_sufficient: Callable[[list[int]], bool],
    ) -> list[int]:
        """Return the centroids at most ``ratio`` times as far as the nearest, nearest first.

        Uses best-first search, and adds more distant centroids until ``is_sufficient`` returns true.
        """
        seen = np.zeros(len(self.centroids), bool)
        frontier: list[tuple[float, int]] = []
        visited: dict[int, float] = {}
        new_nodes, best_distance, stalled_steps = np.zeros(1, int), np.inf, 0
        while len(new_nodes) or frontier:
            seen[new_nodes] = True
            for entry in zip(
                inner_products_to_distances(self.centroids[new_nodes] @ query).tolist(),
                new_nodes.tolist(),
            ):
                heapq.heappush(frontier, entry)
            distance, node = heapq.heappop(frontier)
            if (
                distance > ratio * best_distance
                and stalled_steps >= SEARCH_BEAM
                and is_sufficient(list(visited))
            ):
                break
            visited[node] = distance
            best_distance, stalled_steps = (
                (distance, 0)
                if distance < best_distance
                else (best_distance, stalled_steps + 1)
            )
            new_nodes = self.links[node][~seen[self.links[node]]]
        order = sorted(visited, key=visited.get)
        n_selected = sum(
            distance <= ratio * best_distance for distance in visited.values()
        )
        while n_selected < len(order) and not is_sufficient(order[:n_selected]):
            n_selected += 1
        return order[:n_selected]
