"""Approximate cosine nearest-neighbour search with balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample and held in memory as a graph. Each vector is assigned to
the posting list of its nearest centroid, and vectors near a boundary are replicated to a few more.
A query probes the lists whose centroid distance is within a given ratio of the nearest centroid's.
The ratio is calibrated by measuring recall against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.llm.batches import collect_dense_vector, bounded_sample
from gravamen.llm.centroids import CentroidGraph, fit_balanced_centroids, normalize_rows
from gravamen.llm.vectors import (
    BestMatches,
    as_matrix,
    paired_dot_products,
    search_tiles,
    select_valid_vectors,
)
from gravamen.storage.scratch import checkpoint, scratch_table

_QUERY_BLOCK, _PAGE_ROWS = 512, 2_048
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a posting index.

    Each list targets ``list_size`` vectors until there are ``max_lists`` lists, after which lists
    grow. Long lists are read in pages and never truncated. A vector is assigned to at most
    ``replicas`` lists whose centroids are within ``boundary_ratio`` times the distance to its
    nearest centroid. Centroids are fitted on a sample of at most ``max_sample_values`` vector
    components in total.
    """

    list_size: int = 256
    max_lists: int = 4_096
    replicas: int = 4
    boundary_ratio: float = 1.5
    max_sample_values: int = 2**22
    seed: int = 0


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index over vectors.

    ``postings`` has ``cell``, ``id`` and ``vector`` columns. ``home_sizes`` holds the size of each
    posting list, excluding replicas.
    """

    vectors: DataFrame
    postings: DataFrame
    graph: CentroidGraph
    home_sizes: np.ndarray
    settings: IndexSettings

    def search(
        self,
        queries: DataFrame,
        k: int,
        ratio: float,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are query_id, rank, vec_id and score (the exact cosine similarity).
        Lists beyond ``ratio`` are probed only as needed to reach ``k`` results, so a query gets
        fewer only if the index has fewer other rows. Ties go to the smaller id, and a query never
        matches its own id. Queries are cleaned as in :func:`build_index`.
        """
        select_lists = partial(
            _select_probe_lists, self.graph, self.home_sizes, k, ratio
        )
        probes = checkpoint(
            _assign_to_lists(
                _select_nonzero_vectors(queries, key, vector), self.graph, select_lists
            )
        )
        return _rank_candidates(probes, self.postings, k)

    def ratio_for_recall(
        self, k: int, recall: float = 0.97, n_queries: int = 256
    ) -> float:
        """Return the smallest ratio that achieves ``recall`` on a sample of indexed rows.

        The ground truth comes from a brute-force comparison of the sampled rows with all rows.
        """
        n_vectors = int(self.home_sizes.sum())
        sample_queries = checkpoint(
            bounded_sample(self.vectors, n_queries, "id", total=n_vectors)
        )
        nearest = _rank_candidates(sample_queries, self.vectors, k)
        ground_truth = nearest.join(
            sample_queries.toDF("query_id", "query"), "query_id"
        )
        # Safe to broadcast and collect: there are at most n_queries * k pairs.
        pairs = self.vectors.join(
            F.broadcast(ground_truth), F.col("id") == F.col("vec_id")
        ).toArrow()
        dim = self.graph.centroids.shape[1]
        ratios = [np.ones(1)]
        for rows in self.graph.batches(len(pairs)):
            queries, neighbours = (
                _to_normalized_matrix(pairs[name][rows], dim)
                for name in ("query", "vector")
            )
            distances = self.graph.search(queries, math.inf)
            row_indices, cells = _select_posting_lists(
                self.graph, self.settings, neighbours
            )
            min_probe_distances = np.full(len(neighbours), np.inf)
            np.minimum.at(
                min_probe_distances, row_indices, distances[row_indices, cells]
            )
            ratios.append(min_probe_distances / distances.min(axis=1))
        return float(np.quantile(np.concatenate(ratios), recall, method="higher"))


def build_index(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> PostingIndex:
    """Build an index over all rows with a valid, non-zero vector.

    Rows are dropped if the key is null or the vector is null, zero, or has a null or non-finite
    component. Ids are deduplicated and shorter vectors are zero-padded. Other columns are ignored,
    and searching an empty index returns no rows.
    """
    vectors = scratch_table(_select_nonzero_vectors(rows, key, vector), "vectors")
    n_vectors, dim = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample_size = max(1, settings.max_sample_values // dim)
    sample = _to_normalized_matrix(
        bounded_sample(vectors, sample_size, "id", total=n_vectors).toArrow()["vector"],
        dim,
    )
    sample = np.unique(sample, axis=0) if len(sample) else np.eye(1, dim)
    n_lists = min(
        max(1, math.ceil(n_vectors / settings.list_size)),
        settings.max_lists,
        len(sample),
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, n_lists, settings.seed))

    assignments = _assign_to_lists(
        vectors, graph, partial(_select_posting_lists, graph, settings)
    )
    postings = scratch_table(assignments, "postings")
    primary_by_cell = postings.filter("is_first").groupBy(F.col("cell").alias("key"))
    home_sizes = collect_dense_vector(
        primary_by_cell.agg(F.count("*").alias("amount")), n_lists
    )
    return PostingIndex(vectors, postings, graph, home_sizes, settings)


def _select_nonzero_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    return select_valid_vectors(
        rows.filter(F.exists(vector, lambda x: x != 0)), key, vector
    )


def _to_normalized_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return normalize_rows(as_matrix(vectors, dim))[:, :dim]


def _assign_to_lists(
    vectors: DataFrame, graph: CentroidGraph, select_lists: Callable
) -> DataFrame:
    """Return one row per vector and selected list, with ``is_first`` marking the nearest list."""

    def assign_batches(batches):
        for batch in batches:
            for rows in graph.batches(len(batch)):
                row_indices, cells = select_lists(
                    _to_normalized_matrix(
                        batch["vector"][rows], graph.centroids.shape[1]
                    )
                )
                assignments = (
                    batch[rows]
                    .take(row_indices)
                    .append_column("cell", cells.astype(np.int32))
                )
                yield assignments.append_column(
                    "is_first", np.diff(row_indices, prepend=-1) > 0
                )

    return vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, cell int, is_first boolean"
    )


def _select_posting_lists(
    graph: CentroidGraph, settings: IndexSettings, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the posting lists for each vector, pruning redundant replicas.

    A list is skipped if its centroid is closer to an already selected centroid than to the vector.
    Such lists are probed together anyway, so the replica would add nothing.
    """
    distances = graph.search(vectors)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, : 2 * settings.replicas]
    distances = np.take_along_axis(distances, nearest, axis=1)
    centroids = graph.centroids[nearest]
    centroid_distances = 1 - centroids @ centroids.transpose(0, 2, 1)
    selected = distances <= settings.boundary_ratio * distances[:, :1]
    for rank in range(1, nearest.shape[1]):
        already_selected = selected[:, :rank]
        is_redundant = (
            already_selected
            & (centroid_distances[:, rank, :rank] < distances[:, [rank]])
        ).any(axis=1)
        selected[:, rank] &= ~is_redundant & (
            already_selected.sum(axis=1) < settings.replicas
        )
    return np.nonzero(selected)[0], nearest[selected]


def _select_probe_lists(
    graph: CentroidGraph,
    home_sizes: np.ndarray,
    k: int,
    ratio: float,
    queries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    distances = graph.search(queries, ratio)
    nearest = np.argsort(distances, axis=1, kind="stable")
    distances = np.take_along_axis(distances, nearest, axis=1)
    rows_before = np.cumsum(home_sizes[nearest], axis=1) - home_sizes[nearest]
    selected = (distances <= ratio * distances[:, :1]) | (rows_before <= k)
    return np.nonzero(selected)[0], nearest[selected]


def _rank_candidates(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    double_vector = F.col("vector").cast("array<double>")
    inputs = (df.withColumn("vector", double_vector) for df in (queries, rows))
    return search_tiles(
        *inputs, partial(_scan_page, k), k, "double", _QUERY_BLOCK, _PAGE_ROWS
    )


def _scan_page(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
) -> BestMatches:
    """Find the top-k candidates with a matrix product, then rescore them pair by pair."""
    queries = normalize_rows(queries)
    rows = normalize_rows(rows)
    is_not_self = query_ids[:, None] != ids
    similarities = np.where(is_not_self, queries @ rows.T, -np.inf)
    kth = max(len(rows) - k, 0)
    threshold = np.partition(similarities, kth, axis=1)[:, [kth]]
    query_indices, row_indices = np.nonzero(
        (similarities >= threshold - _ROUNDING_TOLERANCE) & is_not_self
    )
    top_k = BestMatches(len(queries), k, rows.dtype)
    top_k.add(
        query_indices,
        ids[row_indices],
        paired_dot_products(queries, rows, query_indices, row_indices),
    )
    return top_k
