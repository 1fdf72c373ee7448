"""Whitening of embeddings: uncorrelated leading components of unit variance.

The centred covariance is summed over all partitions and is as small as a vector is short.
Its leading eigenpairs come from a tridiagonal form: Householder reflections, bisection on
Sturm counts for the eigenvalues, inverse iteration for the vectors. The resulting
projection has one column per component and goes to all tasks.

Entries are rounded down to multiples of 1/``SCALE`` and kept as integers, so that sums are
exact and copies of a vector are told apart reliably. Every distinct vector counts once in
the fit, however often it occurs. Vectors that are NULL, empty or hold NULL or non-finite
entries take no part, and neither do those of another length than the commonest (of equally
common lengths the greatest counts).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.stored import stored

#: Steps per unit that entries are rounded down to.
SCALE = 256
#: Leading components of a fit.
COMPONENTS = 4
#: Partial sums are first added up in this many parts, so that no task meets those of all partitions.
_PARTS = 256
_EPSILON = np.finfo(np.float64).eps


def usable(vector: str) -> str:
    """SQL condition: the array ``vector`` has entries, all of them finite numbers."""
    odd = "c IS NULL OR isnan(c) OR abs(c) = double('infinity')"
    return f"coalesce(size({vector}) > 0 AND NOT exists({vector}, c -> {odd}), false)"


def whole_steps(vector: str) -> str:
    """SQL: the entries of ``vector`` as whole numbers of steps."""
    return f"transform({vector}, c -> CAST(floor({SCALE}D * CAST(c AS DOUBLE)) AS BIGINT))"


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and basis Q of a symmetric matrix, where Q' M Q is tridiagonal."""
    work, basis = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(work) - 2):
        mirror = work[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror /= size
        work[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ work[k + 1 :, k:])
        work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ mirror, mirror)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy(), basis


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The Sturm sequence at a value has as many negative terms as there are smaller eigenvalues.
    """
    reach = np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = _EPSILON * max(np.abs(low).max(), np.abs(high).max(), np.finfo(np.float64).tiny)
    wanted = len(diagonal) - np.arange(count)  # eigenvalues not above the one looked for
    squares = np.insert(side, 0, 0) ** 2
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= tiny / 4)).all():
            return middle
        below, term = np.zeros(count, np.int64), np.ones(count)
        for entry, square in zip(diagonal, squares, strict=True):
            term = entry - middle - square / term
            term = np.where(np.abs(term) < tiny * _EPSILON, -tiny * _EPSILON, term)
            below += term < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)


def _solve_shifted(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solution of (T - shift) x = right for tridiagonal T, by elimination with row exchanges."""
    n = len(diagonal)
    main, upper, far = diagonal - shift, np.append(side, 0.0), np.zeros(n)
    lower, right = side.copy(), right.copy()
    least = _EPSILON * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(np.float64).tiny)
    for i in range(n - 1):
        if abs(lower[i]) > abs(main[i]):
            main[i], lower[i] = lower[i], main[i]
            upper[i], main[i + 1] = main[i + 1], upper[i]
            far[i], upper[i + 1] = upper[i + 1], far[i]
            right[i], right[i + 1] = right[i + 1], right[i]
        if main[i] == 0:
            main[i] = least
        factor = lower[i] / main[i]
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * far[i]
        right[i + 1] -= factor * right[i]
    found = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        pivot = main[i] if abs(main[i]) > least else np.copysign(least, main[i])
        found[i] = (right[i] - upper[i] * found[i + 1] - far[i] * found[i + 2]) / pivot
    return found[:n]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    Vectors of close eigenvalues are kept orthogonal to each other in every step of the iteration.
    """
    if not matrix.any():
        return np.zeros(min(count, len(matrix))), np.eye(len(matrix), min(count, len(matrix)))
    diagonal, side, basis = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, min(count, len(matrix)))
    vectors = np.zeros((len(matrix), len(values)))
    close = 1e-3 * max(np.abs(values).max(initial=0), np.finfo(np.float64).tiny)
    starts = np.random.default_rng(1).standard_normal(vectors.shape)
    for k, value in enumerate(values):
        cluster = vectors[:, :k][:, values[:k] - value <= close]
        vector = starts[:, k]
        for _ in range(6):
            vector = _solve_shifted(diagonal, side, value, vector / np.linalg.norm(vector))
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector = vector - cluster @ (cluster.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, basis @ vectors


@dataclass(frozen=True)
class Whitening:
    """A fit: ``n`` distinct vectors, their ``sums`` by dimension and the projection.

    ``projection`` has a column per component, already divided by its standard deviation;
    ``explained`` is each component's share of the variance. ``identity_error`` is how far
    the covariance of the whitened vectors is from the identity, at most, in any entry.
    """

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(vectors: DataFrame, mean: np.ndarray, n: int, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors ``x``, or of their projection, each centred before it is multiplied."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column(0)) - mean
                centred = centred if projection is None else centred @ projection
                total = total + centred.T @ centred
        if not isinstance(total, int):
            part = TaskContext.get().partitionId() % _PARTS
            columns = [range(len(total)), [part] * len(total), total.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2])],
                ["line", "part", "products"],
            )

    def added(rows: pa.Table) -> pa.Table:
        total = _matrix(rows["products"].combine_chunks()).sum(axis=0)
        return pa.table(
            {"line": rows["line"][:1], "part": pa.array([0], pa.int32()), "products": pa.array([total.tolist()])}
        )

    schema = "line int, part int, products array<double>"
    sums = vectors.mapInArrow(products, schema).groupBy("line", "part").applyInArrow(added, schema)
    lines = sums.groupBy("line").applyInArrow(added, schema).collect()  # a row per dimension or component
    return np.array([line.products for line in sorted(lines, key=lambda r: r.line)]) / n


def fit_whitening(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fits the leading ``components`` of the column ``vector`` over all its distinct values.

    Directions without variance are no components, so there can be fewer. None if no vector is usable.
    """
    spark = vectors.sparkSession
    steps = vectors.where(usable(vector)).selectExpr(f"{whole_steps(vector)} AS x").distinct()
    distinct = stored(steps, "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    commonest = lengths.first()
    if commonest is None:
        return None
    n = commonest["count"]
    distinct = distinct.where(F.size("x") == commonest["length"])
    totals = spark.sql(
        "SELECT place, sum(step) AS total FROM (SELECT posexplode(x) AS (place, step) FROM {d}) GROUP BY place",
        d=distinct,
    ).collect()  # one row per dimension
    sums = np.array([row.total for row in sorted(totals, key=lambda r: r.place)], np.int64)
    covariance = _covariance(distinct, sums / n, n)
    values, basis = leading_eigenpairs(covariance, components)
    real = values > len(sums) * _EPSILON * np.trace(covariance)
    values, projection = values[real], basis[:, real] / np.sqrt(values[real])
    error = 0.0
    if len(values):
        error = float(np.abs(_covariance(distinct, sums / n, n, projection) - np.eye(len(values))).max())
    return Whitening(n, sums, projection, values / np.trace(covariance) if len(values) else values, error)


def whitener(model: Whitening) -> Callable[[str], Column]:
    """A function from the name of a vector column to a struct of what the fit says about it.

    ``whitened`` has the value of every component. ``deviation`` is the exact squared distance
    from the mean, times the squares of the model's ``n``: n * x - sums, squared, summed. Both
    are NULL for vectors that take no part.
    """
    mean = model.sums / model.n
    schema = "struct<whitened: array<double>, squares: bigint, products: bigint>"

    @F.arrow_udf(schema)
    def projected(column: pa.Array) -> pa.Array:
        steps = _matrix(column) if len(column) else np.zeros((0, len(mean)), np.int64)
        whitened = (steps - mean) @ model.projection
        return pa.StructArray.from_arrays(
            [
                pa.array(list(whitened), pa.list_(pa.float64())),
                pa.array((steps * steps).sum(axis=1), pa.int64()),
                pa.array(steps @ model.sums, pa.int64()),
            ],
            ["whitened", "squares", "products"],
        )

    zeros = f"array_repeat(0L, {len(mean)})"
    rest = sum(int(s) ** 2 for s in model.sums)

    def found(vector: str) -> Column:
        fits = f"{usable(vector)} AND size({vector}) = {len(mean)}"
        column = projected(F.expr(f"IF({fits}, {whole_steps(vector)}, {zeros})"))
        whole = "decimal(38,0)"
        deviation = (
            F.lit(str(model.n**2)).cast(whole) * column["squares"]
            - F.lit(str(2 * model.n)).cast(whole) * column["products"]
            + F.lit(str(rest)).cast(whole)
        )
        return F.when(
            F.expr(fits), F.struct(column["whitened"].alias("whitened"), deviation.cast(whole).alias("deviation"))
        )

    return found
