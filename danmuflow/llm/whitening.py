"""Whitening of embeddings: directions along which they vary most, each scaled to variance 1.

Entries are put on a grid first (see ``Grid``), so equal vectors are exactly equal; each distinct vector
counts once in the fit. Blocks of centred rows are reduced to triangular factors by QR, and those to one,
which has the singular values and right singular vectors of all rows together. ``bidiagonal`` finds them.
No covariance matrix is formed on the way, so small variances keep their accuracy, and no more than a few
triangular factors reach the driver, whatever the number of rows.

Defined results: rows take no part, and get no result, if their vector is null, holds null or non-finite
entries or entries beyond the grid, or has another length than most. Repeated ids are rows of their own.
Directions without variance are left out; so an empty table, one vector or equal vectors have none.
``deviation`` is null where it does not fit into a long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.llm.bidiagonal import EPS, right_singular
from danmuflow.llm.storage import stored

BLOCK = 4096  # rows reduced at a time
FACTORS = 8  # triangular factors that the driver joins
WIDEST = 1 << 50  # grid points on either side of the offset


@dataclass(frozen=True)
class Grid:
    """An entry c becomes the integer ``floor(scale * c) + offset``."""

    scale: int = 64
    offset: int = 1_000_000

    def read(self, column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that take part and their grid vectors."""
        right = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
        entries = column.take(pa.array(right)).flatten().cast(pa.float64())
        scaled = np.floor(self.scale * entries.to_numpy(zero_copy_only=False).reshape(len(right), size))  # nulls are NaN here
        known = (np.abs(scaled) < WIDEST).all(1)
        return right[known], scaled[known].astype(np.int64) + self.offset


@dataclass(frozen=True)
class Whitening:
    grid: Grid
    n: int  # distinct vectors
    centre: np.ndarray  # whole numbers next to the means
    rest: np.ndarray  # what the sums have beyond n times the centre
    directions: np.ndarray  # one column per component, scaled
    explained: np.ndarray  # each component's share of all variance
    identity_error: float = 0.0  # largest difference of the whitened covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - self.rest / max(self.n, 1)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The sum of ``(n * x - sums) ** 2`` over all entries, exactly."""
        steps = x - self.centre
        size = ((self.n * steps.astype(float) - self.rest) ** 2).sum(1)
        small = size < 2.0 ** 62
        out = ((np.where(small[:, None], steps, 0) * self.n - self.rest) ** 2).sum(1).tolist()
        for i in np.flatnonzero(~small):
            exact = sum((self.n * u - r) ** 2 for u, r in zip(steps[i].tolist(), self.rest.tolist()))
            out[i] = exact if exact < 1 << 63 else None
        return out


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of the first column, some thousand at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch[0].slice(start, BLOCK)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    """The triangular factor of all rows together."""
    factor = None
    for block in blocks:
        factor = np.linalg.qr(block if factor is None else np.vstack([factor, block]), mode="r")
    return factor


def _rows(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(matrix), pa.list_(pa.from_numpy_dtype(matrix.dtype)))], ["x"])


def _reduce(centred=lambda x: x):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = _triangle(map(centred, _matrices(batches)))
        if factor is not None:
            yield _rows(factor)
    return run


def _sums(of):
    """One row per task: the sum of ``of(vectors)`` over all its vectors, as whole or floating numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _matrices(batches):
            total = of(x) if total is None else total + of(x)
        if total is not None:
            yield _rows(total.reshape(1, -1))
    return run


def _total(df: DataFrame, of, kind: str) -> list:
    parts = df.mapInArrow(_sums(of), f"x array<{kind}>").select(F.posexplode("x").alias("i", "x"))
    return [r[1] for r in sorted(parts.groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)") if kind == "bigint" else "x")).collect())]


def fit_whitening(vectors: DataFrame, components: int = 16, vector: str = "embedding", grid: Grid = Grid()) -> Whitening:
    """The first ``components`` directions of the distinct grid vectors."""
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    size = lengths.d if lengths else 0

    def to_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows(grid.read(batch[0], size)[1])

    none = Whitening(grid, 0, np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0))
    if not size:
        return none
    rows = stored(vectors.select(vector).mapInArrow(to_grid, "x array<bigint>").distinct(), "grid-vectors")
    total = _total(rows, lambda x: np.append(x.sum(0), len(x)), "bigint")
    if not total:
        return none
    *sums, n = map(int, total)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    fit = Whitening(grid, n, np.array(centre), np.array([s - n * c for s, c in zip(sums, centre)]), none.directions, none.explained)
    factors = rows.mapInArrow(_reduce(fit.centred), "x array<double>").repartition(FACTORS).mapInArrow(_reduce(), "x array<double>")
    factor = np.linalg.qr(np.array([r.x for r in factors.collect()]), mode="r")
    values, directions = right_singular(np.vstack([factor, np.zeros((size - len(factor), size))]), min(components, size))
    used = int((values[:components] > (64 * size * EPS) ** 2 * values[0]).sum())
    directions = directions[:, :used] / np.sqrt(values[:used] / n)
    explained = values[:used] / values.sum() if used else none.explained
    error = 0.0
    if used:
        whitened = lambda x: fit.centred(x) @ directions
        products = _total(rows, lambda x: (lambda w: w.T @ w)(whitened(x)).ravel(), "double")
        error = float(np.abs(np.reshape(products, (used, used)) / n - np.eye(used)).max())
    return Whitening(grid, n, fit.centre, fit.rest, directions, explained, error)


def whiten(vectors: DataFrame, fit: Whitening, vector: str = "embedding", whitened: str = "whitened",
           deviation: str = "deviation") -> DataFrame:
    """The rows that take part, with their whitened vector and how far they lie from the mean (see ``Whitening.deviation``).

    The new columns replace columns of the same names.
    """
    kept = [f for f in vectors.schema.fields if f.name not in (whitened, deviation) or f.name == vector]
    schema = T.StructType([*kept, T.StructField(whitened, T.ArrayType(T.DoubleType(), False)), T.StructField(deviation, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                rows, x = fit.grid.read(batch[vector], len(fit.centre))
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([
                    *[part[f.name] for f in kept], pa.array(list(fit.centred(x) @ fit.directions), pa.list_(pa.float64())),
                    pa.array(fit.deviation(x), pa.int64())], schema.names)

    return vectors.mapInArrow(run, schema)
