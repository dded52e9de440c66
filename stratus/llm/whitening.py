"""Whitening of embeddings: uncorrelated leading components of unit variance.

Sums and centred products of the vectors are added up by tasks and then by row of the covariance
matrix, so that only a matrix of the vectors' own width reaches the driver. There its leading
eigenvectors are found: Householder reflections make it tridiagonal, counts of sign changes
bracket each eigenvalue by bisection, and inverse iteration gives the vectors, those of close
eigenvalues freed of each other. The components are sent to every task, which projects its vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import ship_package, stored

#: Vectors that are multiplied at once in a task.
_ROWS = 2048
_LONG_MAX = (1 << 63) - 1


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of the tridiagonal form of a symmetric matrix.

    ``basis @ T @ basis.T`` gives the matrix again.
    """
    work = np.array(matrix, dtype=np.float64)
    size = len(work)
    basis = np.eye(size)
    for k in range(size - 2):
        mirror = work[k + 1:, k].copy()
        length = np.linalg.norm(mirror)
        if not np.linalg.norm(mirror[1:]):
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        work[k + 1:, :] -= 2 * np.outer(mirror, mirror @ work[k + 1:, :])
        work[:, k + 1:] -= 2 * np.outer(work[:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy(), basis


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Number of eigenvalues of a tridiagonal matrix below each point, by Sturm's sign changes."""
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    below = np.zeros(len(points), dtype=np.int64)
    pivot = np.ones(len(points))
    for value, square in zip(diagonal, np.append(0.0, beside ** 2), strict=True):
        pivot = value - points - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues of a tridiagonal matrix, greatest first, by bisection."""
    size = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    high += np.finfo(np.float64).eps * np.maximum(1e-300, np.abs(high))
    wanted = size - np.arange(count)
    for _ in range(200):
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        is_above = count_below(diagonal, beside, middle) >= wanted
        high, low = np.where(is_above, middle, high), np.where(is_above, low, middle)
    return low + (high - low) / 2


def _solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, floor: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination with row exchanges; vanishing pivots become ``floor``."""
    size = len(diagonal)
    main, above, second = diagonal.copy(), np.append(beside, 0.0), np.zeros(size)
    out = right.copy()
    for i in range(size - 1):
        below = beside[i]
        if abs(below) > abs(main[i]):
            main[i], above[i], second[i], following = below, main[i + 1], above[i + 1], (main[i], above[i])
            out[i], out[i + 1] = out[i + 1], out[i]
            factor = following[0] / main[i]
            main[i + 1], above[i + 1] = following[1] - factor * above[i], -factor * second[i]
        else:
            main[i] = main[i] if abs(main[i]) > floor else floor
            factor = below / main[i]
            main[i + 1] -= factor * above[i]
        out[i + 1] -= factor * out[i]
    main[-1] = main[-1] if abs(main[-1]) > floor else floor
    for i in range(size - 1, -1, -1):
        if i + 1 < size:
            out[i] -= above[i] * out[i + 1]
        if i + 2 < size:
            out[i] -= second[i] * out[i + 2]
        out[i] /= main[i]
        largest = np.abs(out[i:]).max()
        if largest > 1e100:
            out /= largest
    return out


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest eigenvalues of a covariance matrix and their unit eigenvectors, one per row.

    Eigenvalues that are zero but for rounding are left out, so there may be fewer than ``count``.
    """
    size = len(covariance)
    scale = np.abs(covariance).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((0, size))
    diagonal, beside, basis = tridiagonal(covariance / scale)
    values = leading_eigenvalues(diagonal, beside, min(count, size))
    values = values[values > size * np.finfo(np.float64).eps * values[0]]
    floor = np.finfo(np.float64).eps * np.abs(diagonal).max()
    start = np.random.default_rng(size)
    vectors = np.zeros((len(values), size))
    for k, value in enumerate(values):
        # Vectors of close eigenvalues come out mixed unless each is freed of those before it.
        cluster = vectors[:k][values[:k] - value < 1e-3 * values[0]]
        vector = start.standard_normal(size)
        for _ in range(6):
            for _ in range(2):
                vector -= cluster.T @ (cluster @ vector)
            vector = _solved(diagonal - value, beside, vector / np.linalg.norm(vector), floor)
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector -= cluster.T @ (cluster @ vector)
        vectors[k] = vector / np.linalg.norm(vector)
    return values * scale, vectors @ basis.T


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equally long lists without nulls."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of vectors of a small matrix that ``part`` makes of each.

    Every task adds up its own blocks; rows of the matrices then meet by row number.
    """
    dtype = np.dtype("int64" if kind == "long" else "float64")

    def rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.from_numpy_dtype(dtype)))],
            ["row", "entries"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                found = part(_matrix(batch.column("x").slice(start, _ROWS)))
                total = found if total is None else total + found
        if total is not None:
            yield rows(dict(enumerate(total)))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, entries in zip(batch.column("row").to_pylist(), _matrix(batch.column("entries")), strict=True):
                total[row] = total[row] + entries if row in total else entries.copy()
        if total:
            yield rows(total)

    schema = f"row int, entries array<{kind}>"
    found = vectors.mapInArrow(within, schema).repartition("row").mapInArrow(across, schema).orderBy("row").toArrow()
    return _matrix(found.column("entries").combine_chunks()) if found.num_rows else np.zeros((0, 0), dtype=dtype)


def steps_of(vectors: DataFrame, steps: int) -> DataFrame:
    """Rows of (vec_id, x): every entry in whole steps of 1 / ``steps``, rounded down.

    Vectors that are null or empty or hold null or non-finite entries are left out. Where
    lengths differ, vectors of the most frequent length stay (the greater on ties).
    """
    entry = F.col("embedding")
    good = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.filter(entry.isNotNull() & (F.size(entry) > 0)).filter(F.coalesce(good, F.lit(False)))
    lengths = whole.groupBy(F.size(entry).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(entry, lambda c: F.floor(c.cast("double") * steps))
    return whole.filter(F.size(entry) == (lengths["length"] if lengths else 0)).select("vec_id", x.alias("x"))


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Leading whitened components of all usable vectors, one row per vector and component.

    Vectors count in whole steps of 1 / ``steps``, as :func:`steps_of` says. Mean and covariance are taken over the
    distinct ones, ``n`` of them, so that copies do not weigh more. ``whitened`` is the centred vector's coordinate
    over the component's standard deviation, ``explained`` the component's share of the total variance, and
    ``identity_error`` how far the covariance of the whitened distinct vectors is from the identity at most.
    ``deviation`` is the exact sum of squares of n times the vector less all vectors' sum (null beyond 64 bits).
    There are fewer components where the vectors span fewer dimensions, and no rows if all are equal. Repeated rows
    and null ids each give their own rows; columns other than vec_id and embedding are not read.
    """
    ship_package(vectors.sparkSession)
    used = stored(steps_of(vectors, steps), "steps")
    distinct = stored(used.select("x").distinct(), "distinct")
    count = distinct.count()
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _summed(distinct, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    mean = sums / count

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, products, "double") / count
    values, vectors_ = leading_components(covariance, components)
    axes = vectors_ / np.sqrt(values)[:, None]
    explained = values / np.trace(covariance) if len(values) else values

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes.T
        return white.T @ white

    error = 0.0
    if len(values):
        error = float(np.abs(_summed(distinct, whitened_products, "double") / count - np.eye(len(values))).max())
    shared = vectors.sparkSession.sparkContext.broadcast((sums, mean, axes, explained))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, mean, axes, explained = shared.value
        k = len(axes)
        for batch in batches:
            for start in range(0, batch.num_rows if k else 0, _ROWS):
                part = batch.slice(start, _ROWS)
                x = _matrix(part.column("x"))
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, count)),
                    pa.array([d for d in deviations(x, sums, count) for _ in range(k)], pa.int64()),
                    pa.array(((x - mean) @ axes.T).reshape(-1)), pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(x) * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return used.mapInArrow(project, schema)


def deviations(x: np.ndarray, sums: np.ndarray, count: int) -> list[int | None]:
    """Sum of squares of ``count * x - sums`` of each row in exact integers; none where it takes over 64 bits."""
    rough = ((x.astype(np.float64) * count - sums) ** 2).sum(axis=1)
    if rough.max(initial=0.0) < 1e18:
        return ((x * count - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((int(v) * count - int(s)) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    return [d if d <= _LONG_MAX else None for d in exact]
