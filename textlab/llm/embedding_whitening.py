"""Whitening embeddings: uncorrelated components of equal variance, fitted to all distinct vectors.

Numbers are first rounded down to a grid, so that the sums over any number of vectors are exact and a
rerun repeats the result. The covariance is summed up in the tasks; its eigenvectors come from
spectral divide and conquer on the driver, where only matrices of the vectors' dimension arrive. They
are sent to every task to turn the vectors into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.llm.spectral_split import eigenvectors
from textlab.session import write_table

STEPS, OFFSET = 64, 1_000_000
FLAT = 1e-9  # share of the largest variance below which a component counts as constant
ROWS = 4096  # vectors turned into numbers at once


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learned, from ``n`` distinct vectors."""
    n: int
    sums: tuple[int, ...]  # per dimension
    variances: np.ndarray  # of the components, largest first
    components: np.ndarray  # unit vectors as columns
    total_variance: float
    identity_error: float  # largest entry of the whitened covariance minus the identity, in absolute value


def grid_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, size, steps``: each vector as whole numbers of grid steps, packed as 64-bit integers.

    Left out are vectors that are null or empty or hold a number that is null, not finite or too large for
    a 64-bit integer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if values and None not in values:
                    steps = np.floor(np.array(values, np.float64) * STEPS)
                    if (np.abs(steps) < 2.0**62).all():
                        rows.append((vec_id, len(steps), (steps.astype(np.int64) + OFFSET).tobytes()))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))],
                                             ["vec_id", "size", "steps"])

    source = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return source.mapInArrow(run, "vec_id long, size int, steps binary")


def _matrices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[np.ndarray]:
    """The packed vectors of a task, some thousands at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS).column(column)
            yield np.frombuffer(b"".join(part.to_pylist()), np.int64).reshape(-1, size)


def _summed(fit: DataFrame, size: int, rows: int, sums_of) -> np.ndarray:
    """The sum over all tasks of a matrix with ``rows`` rows. Each row is added up in one task of its own.

    ``sums_of`` turns some vectors into such a matrix, of 64-bit integers or doubles.
    """
    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(sums_of, _matrices(batches, "steps", size)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(rows), pa.int32()),
                                              pa.array([row.tobytes() for row in total], pa.binary())], ["row", "sums"])

    def add(key: tuple, part: pa.Table) -> pa.Table:
        parts = np.stack([np.frombuffer(s, dtype) for s in part.column("sums").to_pylist()])
        # In a fixed order, so that a rerun repeats the last digits.
        parts = parts[np.lexsort(parts.T[::-1])]
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()),
                         "sums": pa.array([parts.sum(axis=0).tobytes()], pa.binary())})

    dtype = sums_of(np.zeros((1, size), np.int64)).dtype
    found = fit.select("steps").mapInArrow(task_sums, "row int, sums binary").groupBy("row").applyInArrow(
        add, "row int, sums binary").collect()
    return np.stack([np.frombuffer(r["sums"], dtype) for r in sorted(found, key=lambda r: r["row"])])


def _centred(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``steps - sums / n`` without losing digits to the common offset."""
    whole, rest = sums // n, sums % n
    return (steps - whole) - rest / n


def fit_whitening(grid: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to the distinct vectors of :func:`grid_vectors`; None if there are none.

    Vectors of another length than most distinct ones (the longest on ties) take no part. Components
    that hardly vary can't be whitened, so there may be fewer than asked for.
    """
    distinct = write_table(grid.select("size", "steps").distinct(), "grid-vectors")
    sizes = distinct.groupBy("size").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return None
    size, n = sizes
    fit = distinct.filter(F.col("size") == size)
    sums = _summed(fit, size, 1, lambda steps: steps.sum(axis=0)[None])[0]

    def products(steps: np.ndarray) -> np.ndarray:
        centred = _centred(steps, n, sums)
        return centred.T @ centred

    covariance = _summed(fit, size, size, products) / n
    covariance = (covariance + covariance.T) / 2
    variances, vectors = eigenvectors(covariance)
    many = int(np.sum(variances[:components] > max(variances[0], 0) * FLAT))
    variances, vectors = variances[:many], vectors[:, :many]
    error = 0.0
    if many:
        scaled = vectors / np.sqrt(variances)

        def white_products(steps: np.ndarray) -> np.ndarray:
            white = _centred(steps, n, sums) @ scaled
            return white.T @ white

        error = float(np.abs(_summed(fit, size, many, white_products) / n - np.eye(many)).max())
    return Whitening(n, tuple(sums.tolist()), variances, vectors, float(np.trace(covariance)), error)


def _deviations(steps: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of ``(n * step - sum)**2`` of every vector; None beyond 64 bits."""
    rough = ((_centred(steps, n, sums) * n) ** 2).sum(axis=1)
    exact = ((steps * n - sums) ** 2).sum(axis=1).tolist()
    for i in np.flatnonzero(rough > 1e18):  # 64-bit steps on the way may have overflown
        value = sum((n * x - s) ** 2 for x, s in zip(steps[i].tolist(), sums.tolist()))
        exact[i] = value if value < 1 << 63 else None
    return exact


def whiten(grid: DataFrame, model: Whitening | None) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    ``grid`` comes from :func:`grid_vectors`. ``deviation`` is the squared distance from the mean, times
    ``n`` squared (null if that needs more than 64 bits), and ``explained`` the component's share of the
    variance. Vectors of another length than the model's are left out.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None or not len(model.variances):
        return grid.sparkSession.createDataFrame([], schema)
    n, size, many = model.n, len(model.sums), len(model.variances)
    sums, scaled = np.array(model.sums, np.int64), model.components / np.sqrt(model.variances)
    explained, error = model.variances / model.total_variance, model.identity_error

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id")
            for start, steps in zip(range(0, batch.num_rows, ROWS), _matrices(iter([batch]), "steps", size)):
                white = _centred(steps, n, sums) @ scaled
                each = np.repeat(np.arange(len(steps)), many)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, ROWS).take(pa.array(each)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(steps))),
                     pa.array(np.full(len(each), n)), pa.array(_deviations(steps, n, sums), pa.int64()).take(pa.array(each)),
                     pa.array(white.ravel()), pa.array(np.tile(explained, len(steps))), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.filter(F.col("size") == size).mapInArrow(run, schema)
