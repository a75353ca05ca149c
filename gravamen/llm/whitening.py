"""PCA whitening of embeddings without materializing a covariance matrix.

Golub-Kahan-Lanczos bidiagonalisation alternates the products ``X v`` and ``X' u``, where X is the
centred data matrix. It builds orthonormal U and V with ``X V = U B``, where B is small and
bidiagonal. The SVD of B gives the components and their standard deviations (Golub and Kahan, 1965).

X and U have one row per vector and stay on the executors in co-located blocks. Each step is one
pass over the blocks and returns a few small aggregates. Both bases are fully reorthogonalised at
every step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gravamen.llm.arrays import build_list_array
from gravamen.llm.vectors import as_matrix, is_valid_vector
from gravamen.storage.scratch import get_scratch_root, temporary_tables

_BLOCK_CELLS = 2**19
_TASK_CELLS = 2**23
_LEAST_TASK_CELLS = 2**16
_STEPS_PER_CHECKPOINT = 16
# Tolerances relative to the matrix norm: rounding noise and residual convergence, respectively.
_NEGLIGIBLE, _SETTLED = 1e-10, 1e-15


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components fitted on ``count`` vectors with per-dimension totals ``sums``.

    ``components`` has one unit-norm row per entry of ``variances``, in descending order. All
    variances are population variances (divided by ``count``). ``identity_error`` is the maximum
    absolute difference between the covariance of the whitened training vectors and the identity.
    """

    count: int
    sums: tuple[int | float, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Project centred rows onto the components, dividing by each one's standard deviation."""
        return centred @ self.components.T / np.sqrt(self.variances)

    def scaled_deviation(self, vector_col: str) -> Column:
        """Sum ``(count * x - sum)**2`` exactly over an integer vector; null on long overflow."""

        def squared_deviation(x: Column, total: Column) -> Column:
            scaled = F.try_multiply(
                F.coalesce(x.cast("long"), F.lit(0)), F.lit(self.count)
            )
            return F.try_multiply(*[F.try_subtract(scaled, total)] * 2)

        sums = F.lit([x if abs(x) < 2**63 else None for x in self.sums]).cast(
            "array<long>"
        )
        squares = F.zip_with(vector_col, sums, squared_deviation)
        return F.aggregate(
            squares, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)
        )


def fit_whitening(
    rows: DataFrame, components: int, vector_col: str = "embedding", seed: int = 0
) -> WhiteningModel:
    """Fit a whitening model with up to ``components`` principal components, to double precision.

    Vectors are deduplicated before fitting. Null vectors and those with a null or non-finite
    element are excluded, shorter ones are zero-padded, and other columns are ignored. Zero-variance
    directions can't be whitened and are dropped, so empty input or a single vector yields no
    components. Components with equal variance form an arbitrary orthonormal basis of their
    subspace. Each component's largest-magnitude entry is positive. Integer sums are exact.
    """
    if components < 1:
        raise ValueError("ask for at least one component")
    distinct = (
        rows.filter(is_valid_vector(vector_col))
        .select(F.col(vector_col).alias("vector"))
        .distinct()
    )
    with temporary_tables(rows.sparkSession, "whitening") as materialize:
        vectors = materialize(distinct)
        count = vectors.count()
        sums = _dimension_sums(vectors)
        model = WhiteningModel(count, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
        if not sums:
            return model
        with _CentredRows(vectors, count, model.mean) as matrix:
            squared_norm = matrix.sum(lambda block: np.square(block).sum())
            values, directions = _top_singular_vectors(
                matrix, len(sums), squared_norm, components, seed
            )
            model = WhiteningModel(
                count, sums, directions, values**2 / count, squared_norm / count
            )
            return replace(model, identity_error=_identity_error(matrix, model))


def whiten(
    rows: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column: the centred vector's component scores, scaled to unit variance.

    The result is null if the vector is null or has a null or non-finite element. Shorter vectors
    are zero-padded, and dimensions beyond those of the model are ignored. All rows are kept,
    including duplicates, and empty input stays empty. An existing ``whitened`` column is replaced.
    """
    mean, width = model.mean, len(model.sums)

    def whitened(vectors):
        values = model.project(as_matrix(vectors, width)[:, :width] - mean)
        return build_list_array(
            values.ravel(), values.shape[1] * np.arange(len(values) + 1)
        )

    valid_vector = F.when(
        is_valid_vector(vector_col), F.col(vector_col).cast("array<double>")
    )
    result = F.arrow_udf(whitened, "array<double>")(valid_vector)
    return rows.withColumn("whitened", F.when(is_valid_vector(vector_col), result))


class _CentredRows:
    """Cached blocks of X paired with their rows of U, checkpointed to truncate the lineage."""

    def __init__(self, vectors: DataFrame, count: int, mean: np.ndarray) -> None:
        spark = vectors.sparkSession
        n_cells = count * len(mean)
        get_scratch_root(spark)
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_cells // _LEAST_TASK_CELLS + 1
        )
        repartitioned = vectors.repartition(
            max(parallelism, n_cells // _TASK_CELLS + 1)
        )
        serialized = repartitioned.mapInArrow(
            partial(_build_centred_blocks, mean), "block binary"
        )
        self._blocks = serialized.rdd.map(partial(_unpack_block, len(mean)))
        self._steps = 0
        self._overlaps = np.zeros(0)
        self._scale = 0.0

    def __enter__(self) -> _CentredRows:
        self._keep(self._blocks)
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def sum(self, statistic):
        """Sum ``statistic`` over all blocks of X."""
        return self._blocks.map(lambda block: statistic(block[0])).treeReduce(
            np.add, self._depth()
        )

    def step(
        self, v: np.ndarray, beta: float, min_norm: float
    ) -> tuple[float, np.ndarray]:
        """Append ``u = (X v - beta * previous u) / alpha`` to U and return ``alpha`` and ``X' u``.

        The same pass computes the new column's norm and its projections onto the other columns,
        which the next pass subtracts. Their contribution to ``X' u`` lies in the span of V, so the
        caller's reorthogonalisation removes it. A column with norm at most ``min_norm`` is zeroed.
        """
        previous_blocks, self._steps = self._blocks, self._steps + 1
        extend = partial(_extend_block, self._overlaps, self._scale, v, beta)
        self._blocks = self._keep(previous_blocks.map(extend))
        sums = self._blocks.map(_last_column_products).treeReduce(np.add, self._depth())
        previous_blocks.unpersist()
        product, self._overlaps, squared_norm = (
            sums[: len(v)],
            sums[len(v) : -1],
            sums[-1],
        )
        alpha = math.sqrt(max(squared_norm - self._overlaps @ self._overlaps, 0))
        alpha, self._scale = (alpha, 1 / alpha) if alpha > min_norm else (0.0, 0.0)
        return alpha, product * self._scale

    def _keep(self, blocks: RDD) -> RDD:
        if self._steps % _STEPS_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        return blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def _depth(self) -> int:
        """Return the ``treeReduce`` depth that limits fan-in to about 64."""
        return max(1, math.ceil(math.log(self._blocks.getNumPartitions(), 64)))


def _top_singular_vectors(
    matrix: _CentredRows, width: int, squared_norm: float, n_components: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest singular values and their right singular vectors as rows.

    A single Lanczos run finds a repeated singular value only once. Its other vectors emerge after
    a restart or from rounding error, within as many steps as the first one took. Converged values
    must therefore stay stable for that many more steps, unless the remaining variance is too small
    to contain another.
    """
    rng = np.random.default_rng(seed)
    norm = math.sqrt(squared_norm)
    basis = np.zeros((0, width))
    alphas = []
    betas = []
    next_v = None
    beta = 0.0
    converged_values = None
    patience = 0
    stop_step = 0
    while True:
        if not beta:
            next_v = _orthogonalize(rng.standard_normal(width), basis)
        basis = np.vstack([basis, next_v / np.linalg.norm(next_v)])
        alpha, product = matrix.step(basis[-1], beta, _NEGLIGIBLE * norm)
        alphas.append(alpha)
        next_v = _orthogonalize(product - alpha * basis[-1], basis)
        beta = (
            next_norm
            if (next_norm := np.linalg.norm(next_v)) > _SETTLED * norm
            else 0.0
        )

        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        betas.append(beta)
        if len(basis) == width:
            break
        if (beta * np.abs(left[-1, :n_components]) <= _SETTLED * norm).all():
            top_values = np.pad(values, (0, n_components))[:n_components]
            if (
                converged_values is None
                or np.abs(top_values - converged_values).max() > _NEGLIGIBLE * norm
            ):
                patience = patience or len(basis)
                converged_values = top_values
                stop_step = len(basis) + patience
            if (
                len(basis) >= stop_step
                or squared_norm - values @ values <= top_values[-1] ** 2
            ):
                break
    nonzero = np.flatnonzero(values[:n_components] > _NEGLIGIBLE * norm)
    directions = right[nonzero] @ basis
    signs = np.sign(directions[nonzero, np.abs(directions).argmax(axis=1)])
    return values[nonzero], directions * signs[:, None]


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise against ``basis``, applying Gram-Schmidt twice to remove cancellation error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _dimension_sums(vectors: DataFrame) -> tuple[int | float, ...]:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    sum_expr = F.sum(F.col("col").cast("decimal(38, 0)" if is_integral else "double"))
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(sum_expr).collect()
    return tuple(int(total) if is_integral else total for _, total in sorted(sums))


def _identity_error(matrix: _CentredRows, model: WhiteningModel) -> float:
    mean = matrix.sum(lambda block: model.project(block).sum(axis=0)) / model.count

    def compute_scatter(block: np.ndarray) -> np.ndarray:
        centred = model.project(block) - mean
        return centred.T @ centred

    return float(
        np.abs(matrix.sum(compute_scatter) / model.count - np.eye(len(mean))).max(
            initial=0
        )
    )


def _build_centred_blocks(
    mean: np.ndarray, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    block_size = max(1, _BLOCK_CELLS // len(mean))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = as_matrix(
                batch["vector"][start : start + block_size], len(mean)
            ).astype(float)
            yield pa.record_batch({"block": [(block - mean).tobytes()]})


def _unpack_block(width: int, row) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block of X and pair it with an empty block of U, stored transposed."""
    block = np.frombuffer(row.block).reshape(-1, width)
    return block, np.zeros((0, len(block)))


def _extend_block(
    overlaps: np.ndarray, scale: float, v: np.ndarray, beta: float, block: tuple
):
    rows, u_columns = block
    if not len(u_columns):
        return rows, (rows @ v)[None]
    previous_u = (u_columns[-1] - overlaps @ u_columns[:-1]) * scale
    return rows, np.vstack([u_columns[:-1], previous_u, rows @ v - beta * previous_u])


def _last_column_products(block: tuple) -> np.ndarray:
    rows, u_columns = block
    return np.concatenate([u_columns[-1] @ rows, u_columns @ u_columns[-1]])
