"""The in-memory part of the posting-list index: balanced centroids and their search graph.

All vectors are unit length, and all distances are cosine distances (1 minus cosine similarity).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gravamen.llm.arrays import (
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
)
from gravamen.llm.vectors import paired_dot_products

_SPLIT_STEPS, _REFINE_STEPS = 6, 4
_DEGREE, _BEAM, _STEP, _ENTRIES = 16, 24, 8, 16
_MAX_SEARCH_CELLS = 2**17


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero rows stay zero."""
    matrix = matrix.astype(float)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, seed: int = 0
) -> np.ndarray:
    """Fit the centroids of ``n_clusters`` clusters of roughly equal size.

    The sample is recursively bisected by 2-means with a forced even split. A few k-means
    iterations then refine the centroids, with a penalty that keeps large clusters from growing.
    """
    centroids = normalize_rows(
        np.array(
            list(_bisect_clusters(sample, n_clusters, np.random.default_rng(seed)))
        )
    )
    penalty, batch_size = np.zeros(n_clusters), max(1, 2**22 // n_clusters)
    for _ in range(_REFINE_STEPS):
        batches = (
            sample[start : start + batch_size]
            for start in range(0, len(sample), batch_size)
        )
        labels = np.concatenate(
            [(batch @ centroids.T - penalty).argmax(axis=1) for batch in batches]
        )
        sums = centroids.copy()
        np.add.at(sums, labels, sample)
        centroids = normalize_rows(sums)
        mean_distance = (
            1
            - paired_dot_products(
                sample, centroids, np.arange(len(sample)), labels
            ).mean()
        )
        relative_sizes = (
            np.bincount(labels, minlength=n_clusters) * n_clusters / len(sample)
        )
        penalty = 0.02 * mean_distance * np.minimum(relative_sizes, 3)
    return centroids


class CentroidGraph:
    """An undirected nearest-neighbour graph of centroids, with a ring to ensure connectivity."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids.astype(np.float32)
        n_nodes = len(centroids)
        neighbours = [
            np.argsort(-self.centroids[row_slice] @ self.centroids.T, axis=1)[
                :, : _DEGREE + 1
            ]
            for row_slice in self.batches(n_nodes)
        ]
        targets = np.column_stack(
            [np.vstack(neighbours), (np.arange(n_nodes) + 1) % n_nodes]
        )
        sources = np.arange(n_nodes)[:, None]
        edges = sorted_distinct(
            np.stack([sources * n_nodes + targets, targets * n_nodes + sources])
        )
        self.links = build_list_array(
            edges % n_nodes, lengths_to_offsets(np.bincount(edges // n_nodes))
        )

    def __len__(self) -> int:
        return len(self.centroids)

    def batches(self, n_vectors: int) -> Iterator[slice]:
        """Return slices that split ``n_vectors`` vectors into batches sized for one search."""
        batch_size = max(1, _MAX_SEARCH_CELLS // len(self))
        return (
            slice(start, start + batch_size)
            for start in range(0, n_vectors, batch_size)
        )

    def search(self, vectors: np.ndarray, ratio: float = 1.0) -> np.ndarray:
        """Return each vector's distance to every centroid, or infinity for unvisited centroids.

        Beam search starts from a few entry points. It expands the nearest candidates, and all
        candidates within ``ratio`` times the nearest distance, until all of those are expanded.
        """
        vectors = vectors.astype(np.float32)
        n_nodes = len(self)
        distances = np.full((len(vectors), n_nodes), np.inf, np.float32)
        expanded = np.zeros_like(distances, bool)
        visited = np.zeros_like(distances, bool)
        visited[:, :: max(1, n_nodes // _ENTRIES)] = True
        while True:
            rows, nodes = np.nonzero(visited & np.isinf(distances))
            if not len(rows):
                return distances
            similarities = paired_dot_products(vectors, self.centroids, rows, nodes)
            distances[rows, nodes] = np.maximum(1 - similarities, 1e-6)
            beam = np.partition(distances, min(_BEAM, n_nodes) - 1, axis=1)[:, :_BEAM]
            frontier = np.where(expanded | ~visited, np.nan, distances)
            # Expand only the top few candidates per step to avoid exploring poor ones early on.
            top_candidates = np.partition(frontier, min(_STEP, n_nodes) - 1, axis=1)[
                :, :_STEP
            ]
            radius = np.fmin(beam.max(axis=1), np.fmax.reduce(top_candidates, axis=1))
            radius = np.maximum(radius, ratio * beam.min(axis=1))
            should_expand = frontier <= radius[:, None]
            expanded |= should_expand
            rows, nodes = np.nonzero(should_expand)
            neighbours, offsets = flatten_list_array(self.links.take(nodes))
            visited[rows[offsets_to_parent_indices(offsets)], neighbours] = True


def _bisect_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if n_clusters == 1:
        yield points.mean(axis=0)
        return
    split_idx = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:split_idx]]
        right = points[order[split_idx:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _bisect_clusters(left, n_clusters // 2, rng)
    yield from _bisect_clusters(right, n_clusters - n_clusters // 2, rng)
