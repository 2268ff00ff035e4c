"""Whitens vectors: centred, turned to their principal components, each scaled to deviation 1.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred matrix X. Its
steps alternate between u = Xv and Xᵀu, each new vector being made orthogonal to all earlier ones,
and leave a small bidiagonal matrix with the singular values of X. The long vectors u have an
entry for every row, so they are never stored: each is X times a short vector that is kept
instead, and both products of a step take a single pass over the rows, which lie cached in
blocks. There is one step for every dimension. That finds components of equal variance too, and
vectors without clear structure need nearly as many steps anyway.

Vectors hold integers (`to_steps` makes them), so means and deviations are exact. Those that are
null, or hold null or non-finite entries or some beyond 2^50 steps, take no part and come back with
null, as do vectors of another length than most. Repeated rows count one by one. Directions without
variance are no components: equal vectors, a single one or none give an empty list. An existing
column named like `into` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64 << 20  # of cached vectors in a task, as far as the input's partitions allow
WHITENED = "struct<deviation: bigint, values: array<double>>"


@dataclass(frozen=True)
class Whitening:
    n: int
    sums: np.ndarray  # of all vectors, per dimension
    axes: np.ndarray  # unit components, one per column
    variances: np.ndarray  # along the components, falling
    total: float  # variance over all dimensions
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity


def to_steps(vector: Column, steps: int = 1024, shift: int = 100_000) -> Column:
    """Entries as whole numbers of 1/steps, rounded down and shifted; null if any can't be told."""
    v = vector.cast("array<double>")
    told = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * steps < 2.0**50))
    return F.when(told, F.transform(v, lambda c: F.floor(c * steps) + shift))


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dims: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """V and upper bidiagonal B with XV = UB, from `product`, which maps c to XᵀXc.

    u[k] = X c[k], and t[k] = Xᵀu[k]. A direction in which X adds nothing new gets a zero row in B,
    and the walk goes on from a fresh direction.
    """
    rng = np.random.default_rng(seed)
    v, c, t, b = (np.zeros((dims, dims)) for _ in range(4))

    def fresh(w: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            w = w - v[:, :k] @ (v[:, :k].T @ w)
        return w

    step = rng.standard_normal(dims)
    for k in range(dims):
        v[:, k] = step / np.linalg.norm(step)
        short = v[:, k] - (b[k - 1, k] * c[:, k - 1] if k else 0)
        back = product(short)
        for _ in range(2):  # u[k] against all earlier ones
            overlap = c[:, :k].T @ back
            short, back = short - c[:, :k] @ overlap, back - t[:, :k] @ overlap
        size = np.sqrt(max(short @ back, 0.0))
        if size > 1e-9 * max(b.max(), size):
            b[k, k] = size
            c[:, k], t[:, k] = short / size, back / size
        if k + 1 < dims:
            step = fresh(t[:, k] - b[k, k] * v[:, k], k + 1)
            if np.linalg.norm(step) > 1e-12 * b.max():
                b[k, k + 1] = np.linalg.norm(step)
            else:
                step = fresh(rng.standard_normal(dims), k + 1)
    return v, b


def _rows(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The whitening of all vectors in the only column of `vectors`, or None without any."""
    x = F.col(vectors.columns[0])
    widths = vectors.where(F.size(x) > 0).groupBy(F.size(x).alias("dims")).count().orderBy(F.desc("count"), "dims").head()
    if widths is None:
        return None
    dims, n = widths
    rows = vectors.where(F.size(x) == dims)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, np.int64)
        for batch in batches:
            total += _rows(batch.column(0), dims).sum(axis=0)
        yield pa.record_batch([pa.array([total.tolist()], pa.list_(pa.int64()))], ["part"])

    def total(parts: DataFrame, width: int) -> np.ndarray:
        return np.array(parts.selectExpr(*[f"sum(part[{i}])" for i in range(width)]).first())

    sums = total(rows.mapInArrow(add_up, "part array<bigint>"), dims)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array([((n * _rows(batch.column(0), dims) - sums) / n).tobytes()], pa.binary())], ["block"])

    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-n * dims * 8 // BLOCK_BYTES))
    blocks = rows.coalesce(tasks).mapInArrow(centre, "block binary").persist()

    def over_blocks(of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = np.zeros(width)
            for batch in batches:
                for block in batch.column(0):
                    part += of(np.frombuffer(block.as_buffer()).reshape(-1, dims)).ravel()
            yield pa.record_batch([pa.array([part.tolist()], pa.list_(pa.float64()))], ["part"])
        return total(blocks.mapInArrow(run, "part array<double>"), width)

    spread = over_blocks(lambda y: (y * y).sum(axis=0), dims).sum() / n
    v, b = bidiagonalise(lambda c: over_blocks(lambda y: y.T @ (y @ c), dims), dims)
    _, deviations, turn = np.linalg.svd(b)
    wanted = deviations[:components] > 1e-7 * max(deviations[0], 1e-300)
    axes, variances = (v @ turn.T)[:, :components][:, wanted], deviations[:components][wanted] ** 2 / n
    k, error = len(variances), 0.0
    if k:
        scaled = axes / np.sqrt(variances)
        error = np.abs(over_blocks(lambda y: (y @ scaled).T @ (y @ scaled), k * k).reshape(k, k) / n - np.eye(k)).max()
    blocks.unpersist()
    return Whitening(n, sums, axes, variances, float(spread), float(error))


def whiten(df: DataFrame, model: Whitening, vector_col: str, into: str = "whitened") -> DataFrame:
    """Adds the whitened vector, and as `deviation` the squared distance from the mean times n²,
    exactly; it is null where it exceeds a long."""
    n, sums, scaled = model.n, model.sums, model.axes / np.sqrt(model.variances)

    @F.arrow_udf(WHITENED)
    def run(column: pa.Array) -> pa.Array:
        fits = np.array([x is not None and x == len(sums) for x in column.value_lengths().to_pylist()], dtype=bool)
        away = n * _rows(column.filter(pa.array(fits)), len(sums)) - sums
        if len(away) and float(np.abs(away).max()) ** 2 * len(sums) >= 2.0**62:
            squares = [s if s < 2**63 else None for s in (sum(a * a for a in row) for row in away.tolist())]
        else:
            squares = (away * away).sum(axis=1).tolist()
        rows = iter(zip(squares, (away / n @ scaled).tolist()))
        return pa.array([dict(zip(("deviation", "values"), next(rows))) if f else None for f in fits],
                        pa.struct([("deviation", pa.int64()), ("values", pa.list_(pa.float64()))]))

    return df.withColumn(into, run(F.col(vector_col)))
