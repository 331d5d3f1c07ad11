"""Whitening of vectors: uncorrelated directions of unit variance, the strongest first.

Means and covariance are summed by all tasks over every distinct vector. Only their table of
``wide * wide`` numbers, whose size the data do not change, reaches the driver. There, Householder
reflections turn it into a tridiagonal matrix, bisection on Sturm counts finds the leading
eigenvalues, and inverse iteration their vectors. These go out to all tasks, which project the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import table_path

COMPONENTS = 4
#: Whole numbers per unit that the entries are rounded down to.
SCALE = 256
#: Eigenvalues nearer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what ``compute`` returns for a matrix of some of them.

    ``vectors`` has one array column, all of one length. Each task adds up its own part first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if len(batch):
                part = compute(_matrix(batch.column(0))).ravel()
                own = part if own is None else own + part
        if own is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own))), pa.array(own)], ["place", "value"])

    rows = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(rows.collect())])


def covariance(vectors: DataFrame, count: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the ``count`` vectors, centred before they are multiplied."""
    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    return total(vectors, products).reshape(len(mean), -1) / count


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and ``turn`` such that ``turn.T @ matrix @ turn`` has them."""
    work, turn = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(work) - 2):
        normal = work[k + 1:, k].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        length = np.linalg.norm(normal)
        if length:
            normal /= length
            work[k + 1:] -= 2 * np.outer(normal, normal @ work[k + 1:])
            work[:, k + 1:] -= 2 * np.outer(work[:, k + 1:] @ normal, normal)
            turn[:, k + 1:] -= 2 * np.outer(turn[:, k + 1:] @ normal, normal)
    return np.diag(work).copy(), np.diag(work, 1).copy(), turn


def count_below(diagonal: np.ndarray, beside: np.ndarray, value: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are smaller than ``value``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    below, pivot = 0, 1.0
    for d, b in zip(diagonal, np.append(0.0, beside)):
        pivot = d - value - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def _solve(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - value) x = right`` by elimination with row exchanges; pivots are at least ``least``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # the entries on the diagonal and the two places after it
    x, own, after = right.copy(), diagonal[0] - value, beside[0] if n > 1 else 0.0
    for i in range(n - 1):
        low = [beside[i], diagonal[i + 1] - value, beside[i + 1] if i + 2 < n else 0.0]
        high = [own, after, 0.0]
        if abs(low[0]) > abs(high[0]):
            low, high = high, low
            x[i], x[i + 1] = x[i + 1], x[i]
        high[0] = high[0] if abs(high[0]) > least else least
        factor = low[0] / high[0]
        rows[i] = high
        own, after = low[1] - factor * high[1], low[2] - factor * high[2]
        x[i + 1] -= factor * x[i]
    rows[-1, 0] = own if abs(own) > least else least
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1:1 + n - 1 - i] @ x[i + 1:i + 3]) / rows[i, 0]
    return x


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and a row per unit eigenvector."""
    diagonal, beside, turn = tridiagonal(matrix)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    norm = float((np.abs(diagonal) + reach).max(initial=0))
    values, vectors, draw = [], [], np.random.default_rng(1)
    for rank in range(min(k, len(matrix))):
        low, high = float((diagonal - reach).min()), float((diagonal + reach).max()) + norm * 1e-15
        while low < (middle := (low + high) / 2) < high:
            if count_below(diagonal, beside, middle) >= len(matrix) - rank:
                high = middle
            else:
                low = middle
        near = [v for e, v in zip(values, vectors) if abs(e - low) <= CLUSTER * norm]
        vector = draw.standard_normal(len(matrix))
        for _ in range(4):
            vector = _solve(diagonal, beside, low, vector, np.finfo(float).eps * norm or 1.0)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in near:
                    vector -= (vector @ other) * other
            vector /= np.linalg.norm(vector)
        values.append(low)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix)) @ turn.T


def whiten(df: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS,
           scale: int = SCALE) -> DataFrame:
    """Coordinates of every vector along the ``components`` strongest directions, each of unit variance.

    Entries are first rounded down to whole multiples of ``1 / scale``. Equal vectors count once in
    means and covariance, so that copies do not sway the directions. Returns one row per vector and
    component: ``key``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (``n**2``
    times the squared distance from the mean, exact; null where it exceeds a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the results, measured over the distinct vectors, is from the identity).

    Vectors that are null, empty, hold null or non-finite entries, or differ in length from most
    are left out. Directions without variance are no components: equal vectors alone give no rows.
    Rows with equal or null keys are all returned.
    """
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{column}`").cast("array<double>").alias("x"))
            .where((F.size("x") > 0) & usable)
            .select("id", F.transform("x", lambda v: F.floor(v * scale).cast("long")).alias("x")))
    sizes = rows.groupBy(F.size("x").alias("wide")).count().orderBy(F.desc("count"), "wide").first()
    wide = sizes["wide"] if sizes else 0
    rows = rows.where(F.size("x") == wide)
    distinct = write_table(rows.select("x").distinct(), new_location(df.sparkSession, "whitening-distinct"))
    count = distinct.count()
    sums = total(distinct, lambda x: x.sum(axis=0), "long").astype(np.int64)
    mean = sums / max(count, 1)
    spread = covariance(distinct, count, mean) if count else np.zeros((0, 0))
    values, directions = leading(spread, components)
    found = values > np.trace(spread) * 1e-13
    values, directions = values[found], directions[found]
    weights = directions.T / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                flat = ((_matrix(batch.column(0)) - mean) @ weights).ravel()
                bounds = np.arange(len(batch) + 1, dtype=np.int32) * len(values)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))], ["y"])

    error = None
    if len(values):
        projected = distinct.mapInArrow(project, "y array<double>")
        centre = total(projected, lambda y: y.sum(axis=0)) / count
        error = float(np.abs(covariance(projected, count, centre) - np.eye(len(values))).max())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, explained = len(values), values / max(np.trace(spread), 1e-300)
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = _matrix(batch.column(1))
            apart = count * x - sums
            # Long arithmetic wraps around, so the sum is exact whenever it fits.
            deviation = pa.array((apart * apart).sum(axis=1), mask=(apart.astype(float)**2).sum(axis=1) >= 2.0**63)
            row = pa.array(np.repeat(np.arange(len(batch)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(row), count)), deviation.take(row), pa.array(((x - mean) @ weights).ravel()),
                pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(row), error))], out.fieldNames())

    out = rows.select("id").schema
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
                       ("explained", "double"), ("identity_error", "double")):
        out = out.add(name, kind)
    return rows.mapInArrow(finish, out).withColumnRenamed("id", key)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four strongest directions."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
