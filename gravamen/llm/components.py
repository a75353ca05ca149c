"""Connected components of a graph that may be as large as the corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.operators.joins import lookup_join, measure_size
from gravamen.storage.scratch import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has one column per endpoint. In each iteration, every node points to its smallest
    neighbour below itself, pointer jumping resolves the roots, and each tree is contracted to a
    single node. Both loops take a logarithmic number of steps, each a partial aggregate or a
    lookup join, so nodes may have any degree.
    """
    edges = materialize(_orient_edges(edges))
    roots = edges.limit(0)
    while not edges.isEmpty():
        parents = _compress_paths(
            materialize(edges.groupBy("node").agg(F.min("root").alias("root"))),
            materialize,
        )
        roots = materialize(_remap_nodes(roots, parents, "root").union(parents))
        edges = materialize(_orient_edges(_remap_nodes(edges, parents, "node", "root")))
    return roots


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph that fits in one task."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter("node > root")


def _remap_nodes(rows: DataFrame, parents: DataFrame, *node_cols: str) -> DataFrame:
    """Replace each node in ``node_cols`` with its parent, if it has one."""
    lookup_size = measure_size(parents)
    output_cols = rows.columns
    for node_col in node_cols:
        joined = lookup_join(
            rows, parents.toDF(node_col, "onward"), node_col, "left", lookup_size
        )
        rows = joined.withColumn(node_col, F.coalesce("onward", node_col)).select(
            *output_cols
        )
    return rows


def _compress_paths(parents: DataFrame, materialize: Materializer) -> DataFrame:
    while True:
        grandparents = materialize(
            _remap_nodes(parents.withColumn("before", F.col("root")), parents, "root")
        )
        parents = grandparents.drop("before")
        if grandparents.filter("root != before").isEmpty():
            return parents
