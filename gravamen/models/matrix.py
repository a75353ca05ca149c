"""A document-term matrix of narratives, distributed across the executors.

Training only needs sums over the rows, and their size depends on the vocabulary. Each task sums
its own partition, and the partial sums are merged by tree aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Number of partial sums merged by a single task or by the driver.
FAN_IN = 32


class SparseRows:
    """One Arrow batch of the matrix in coordinate (COO) format."""

    def __init__(self, term_indices: pa.Array, weights: pa.Array) -> None:
        self.count = len(term_indices)
        self.rows = np.repeat(
            np.arange(self.count), term_indices.value_lengths().to_numpy()
        )
        self.columns = term_indices.flatten().to_numpy().astype(np.intp)
        self.values = weights.flatten().to_numpy()

    def project(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each term vector with each row: (k, terms) -> (k, rows)."""
        return self._multiply(term_vectors, self.columns, self.rows, self.count)

    def combine(self, row_weights: np.ndarray, terms: int) -> np.ndarray:
        """Return a weighted sum of the rows for each weight vector: (k, rows) -> (k, terms)."""
        return self._multiply(row_weights, self.rows, self.columns, terms)

    def squared_norms(self) -> np.ndarray:
        return np.bincount(self.rows, self.values**2, self.count).astype(float)

    def _multiply(
        self, dense: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
    ) -> np.ndarray:
        product = np.zeros((len(dense), size))
        for i, vector in enumerate(dense):
            product[i] = np.bincount(target, self.values * vector[source], size)
        return product


class TermMatrix:
    """TF-IDF vectors, cached for repeated passes while used as a context manager.

    Caching preserves lineage, so partitions are recomputed if an executor is lost.
    """

    def __init__(self, vectors: DataFrame, terms: int) -> None:
        self.terms = terms
        self._rows = vectors.select("term_indices", "weights")
        self._partitions = self._rows.rdd.getNumPartitions()

    def __enter__(self) -> TermMatrix:
        self._rows.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def sum(self, statistic: Callable[[SparseRows], np.ndarray]) -> np.ndarray:
        """Sum ``statistic`` over all batches in one pass. It must return a fixed-length 1-D array."""
        partial_sums_df = self._rows.mapInArrow(
            lambda batches: _sum_arrays(
                statistic(SparseRows(*batch.columns)) for batch in batches
            ),
            "total binary",
        )
        num_tasks = self._partitions
        while num_tasks > FAN_IN:
            num_tasks = math.ceil(num_tasks / FAN_IN)
            partial_sums_df = partial_sums_df.selectExpr(
                "total", "spark_partition_id() AS task"
            )
            partial_sums_df = partial_sums_df.repartition(num_tasks, "task").mapInArrow(
                _merge_partial_sums, "total binary"
            )
        return np.sum(
            [np.frombuffer(row.total) for row in partial_sums_df.collect()], axis=0
        )


def _sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.tobytes()]})


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_arrays(
        np.frombuffer(buffer)
        for batch in batches
        for buffer in batch["total"].to_pylist()
    )
