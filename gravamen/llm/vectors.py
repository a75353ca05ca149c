"""Shared helpers for exact and approximate vector search: validation, tiling and top-k tracking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravamen.llm.arrays import as_numpy, flatten_list_array, positions_in_runs
from gravamen.operators.joins import lookup_join, measure_size
from gravamen.storage.scratch import checkpoint

_SCORE_CHUNK_CELLS = 2**16

TileSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], "BestMatches"]


def is_valid_vector(vector_col: str) -> Column:
    """Return true if the vector is non-null and all elements are finite, else false or null."""
    return F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))


def select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from the rows with a non-null id and a valid vector.

    Rows are deduplicated by id. If an id has conflicting vectors, the greatest one is kept.
    """
    valid = rows.filter(F.isnotnull(id_col) & is_valid_vector(vector_col))
    return valid.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(vector_col).alias("vector")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector and to at least ``min_width``."""
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), max(min_width, lengths.max(initial=1))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows.

    Unlike in a matrix product, identical pairs always get identical floating-point rounding.
    """
    products = np.empty(len(left_rows), np.result_type(left, right))
    chunk_size = max(1, _SCORE_CHUNK_CELLS // left.shape[1])
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return products


class BestMatches:
    """Running top-k matches for each query. Ties are broken by the smaller id."""

    def __init__(self, n_queries: int, k: int, dtype: np.dtype) -> None:
        self.k = k
        self.queries = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, dtype)
        # Per-query score threshold: the k-th best score, once the query has k matches.
        self.bar = np.full(n_queries, -np.inf)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self.bar[queries]
        queries = np.concatenate([self.queries, queries[meets_threshold]])
        ids = np.concatenate([self.ids, ids[meets_threshold]])
        scores = np.concatenate([self.scores, scores[meets_threshold]])
        order = np.lexsort((ids, -scores, queries))
        ranks = positions_in_runs(queries[order])
        top_k = order[ranks < self.k]
        kth_best = order[ranks == self.k - 1]
        self.queries, self.ids, self.scores = queries[top_k], ids[top_k], scores[top_k]
        self.bar[queries[kth_best]] = scores[kth_best]


def search_tiles(
    queries: DataFrame,
    rows: DataFrame,
    search: TileSearch,
    k: int,
    score_type: str,
    query_block_size: int,
    row_block_size: int,
) -> DataFrame:
    """Score each query against the rows in its ``cell`` and rank its top ``k`` distinct matches.

    Both inputs are materialized tables with ``id``, ``vector`` and, unless the search is
    exhaustive, ``cell``. Each cell's queries and rows are hash-partitioned by id into blocks of
    roughly the given sizes, and each pair of blocks forms a *tile*. A task therefore holds a
    bounded number of vectors regardless of cell skew, and returns ``k`` matches per query.
    """
    queries, rows, n_tiles = _count_blocks(
        queries, rows, query_block_size, row_block_size
    )
    n_partitions = min(
        n_tiles, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def hash_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    def group_by_tile(df: DataFrame, query_block: Column, row_block: Column):
        tiled = df.withColumns({"across": query_block, "down": row_block})
        tiled = tiled.select(
            F.struct("cell", "across", "down").alias("tile"), "id", "vector"
        )
        return tiled.repartition(n_partitions, "tile").groupBy("tile")

    def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        tile_rows = tile_rows.sort_by("id")
        matrix = as_matrix(
            pa.chunked_array(tile_queries["vector"].chunks + tile_rows["vector"].chunks)
        )
        query_ids = as_numpy(tile_queries["id"])
        top_k = search(
            query_ids,
            matrix[: len(tile_queries)],
            as_numpy(tile_rows["id"]),
            matrix[len(tile_queries) :],
        )
        columns = {
            "query_id": query_ids[top_k.queries],
            "vec_id": top_k.ids,
            "score": top_k.scores,
        }
        return pa.table(columns)

    matches = (
        group_by_tile(queries, hash_block("query_blocks"), explode_blocks("row_blocks"))
        .cogroup(
            group_by_tile(
                rows, explode_blocks("query_blocks"), hash_block("row_blocks")
            )
        )
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


def _count_blocks(
    queries: DataFrame, rows: DataFrame, query_block_size: int, row_block_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return both inputs with per-cell ``query_blocks`` and ``row_blocks``, plus the tile count."""
    if "cell" not in rows.columns:
        query_blocks = queries.count() // query_block_size + 1
        row_blocks = rows.count() // row_block_size + 1
        layout = {
            "cell": F.lit(0),
            "query_blocks": F.lit(query_blocks),
            "row_blocks": F.lit(row_blocks),
        }
        return (
            queries.withColumns(layout),
            rows.withColumns(layout),
            query_blocks * row_blocks,
        )
    tagged = queries.selectExpr("cell", "true AS asks").union(
        rows.selectExpr("cell", "false")
    )
    layout = checkpoint(
        tagged.groupBy("cell")
        .agg(
            F.ceil(F.count_if("asks") / query_block_size).alias("query_blocks"),
            F.ceil(F.count_if(~F.col("asks")) / row_block_size).alias("row_blocks"),
        )
        .filter("query_blocks > 0 AND row_blocks > 0")
    )
    size = measure_size(layout)
    n_tiles = layout.selectExpr("sum(query_blocks * row_blocks)").first()[0]
    queries, rows = (
        lookup_join(df, layout, "cell", size=size) for df in (queries, rows)
    )
    return queries, rows, n_tiles or 1
