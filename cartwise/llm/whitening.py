"""Whitened embeddings: each vector on the main axes of all vectors, scaled to unit variance.

1. Entries become integers, so that sums over any number of rows and tasks are exact.
2. Every task multiplies its centred vectors; the sums of these products are the covariance.
   Only that matrix, whose size is the square of a vector's length, reaches the driver.
3. Its eigenvectors are found in single precision and then refined there by matrix products
   in higher precision (Ogita and Aishima), which doubles the right digits in each step.
   Eigenvalues too close to be told apart are solved again among themselves.
4. Every task projects its vectors. The covariance of the results is measured, not assumed.

Defined results: vectors that are null or hold null, infinite or NaN entries are left out, and
so are those whose length isn't the most common one (the longest of these, if several are
equally common); repeated rows count and are returned as often as they occur; directions without
any variance have a null ``whitened`` value; a table without usable vectors gives no rows.
Entries may be as large as 2**40 in size; the exact ``deviation`` is taken modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import stored

STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
# Directions with less than this share of the variance have none beyond rounding.
NO_VARIANCE = 1e-15


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """Key and vector of all rows with finite entries and the most common length."""
    rows = vectors.select(F.col(key).alias("key"),
                          F.col(column).cast("array<double>").alias("vector")) \
        .where(F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))) \
        .where("size(vector) > 0")
    usual = (rows.groupBy(F.size("vector").alias("length")).count()
             .agg(F.max(F.struct("count", "length")).alias("usual")).first().usual)
    return rows.where(F.size("vector") == (usual.length if usual else 0))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of integers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.floor(STEPS * entries).astype(np.int64) + OFFSET


def count_and_sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of every entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                count, total = count + batch.num_rows, total + whole_numbers(
                    batch.column("vector")).sum(axis=0)
        if count:
            total = np.append(count, total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["place", "total"])

    found = (rows.select("vector").mapInArrow(add, "place long, total long")
             .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
    return (found[0].total, np.array([r.total for r in found[1:]])) if found else (0, np.zeros(0))


def covariance(rows: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the vectors in extended precision.

    They are centred at the whole number next to each mean before they are multiplied. The
    products are then whole numbers, exact in double precision up to 2**53, and what the
    rounded centre leaves (half a step at most) is taken off at the end.
    """
    centre = np.rint(sums / count).astype(np.int64)
    size = len(sums)
    above = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = (whole_numbers(batch.column("vector")) - centre).astype(np.float64)
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(above[0] * size + above[1]), pa.array(total[above])],
            names=["place", "total"])

    found = (rows.select("vector").mapInArrow(multiply, "place long, total double")
             .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    matrix = np.zeros(size * size, np.longdouble)
    matrix[found["place"].to_numpy()] = found["total"].to_numpy()
    matrix = matrix.reshape(size, size)
    matrix = np.triu(matrix) + np.triu(matrix, 1).T
    left = (sums - count * centre).astype(np.longdouble) / count
    return matrix / count - np.outer(left, left)


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit vectors as columns."""
    scale = np.abs(matrix).max() or np.longdouble(1)
    matrix = matrix.astype(np.longdouble) / scale
    _, single = np.linalg.eigh(matrix.astype(np.float32))
    vectors = _orthonormal(_orthonormal(single.astype(np.longdouble)))
    before = np.inf
    for _ in range(steps):
        seen = vectors.T @ matrix @ vectors
        values = np.diag(seen)
        doubt = 2 * np.linalg.norm((seen - np.diag(values)).astype(np.float64))
        if doubt > before / 2:  # only rounding is left
            break
        before = doubt
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > doubt
        change = np.where(apart, seen / np.where(apart, gaps, 1), 0)
        vectors = _solve_clusters(matrix, _orthonormal(vectors + vectors @ change), values, doubt)
        vectors = _orthonormal(vectors)
    values = np.diag(vectors.T @ matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


def _orthonormal(vectors: np.ndarray) -> np.ndarray:
    """The columns, nearly orthonormal already, with twice as many right digits."""
    return vectors + vectors @ (np.eye(vectors.shape[1]) - vectors.T @ vectors) / 2


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, doubt: float
                    ) -> np.ndarray:
    """Turn the vectors of eigenvalues within ``doubt`` of a neighbour among themselves.

    Without their common part the eigenvalues of a cluster differ in their leading digits,
    so a small problem in double precision tells them apart.
    """
    order = np.argsort(values)
    vectors = vectors.copy()
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > doubt) + 1):
        if len(cluster) > 1:
            own = vectors[:, cluster]
            rest = own.T @ (matrix @ own - values[cluster].mean() * own)
            size = np.abs(rest).max()
            if size > 0:
                _, turn = np.linalg.eigh(((rest + rest.T) / (2 * size)).astype(np.float64))
                vectors[:, cluster] = own @ turn.astype(np.longdouble)
    return vectors


def project(rows: DataFrame, count: int, sums: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Deviation of every vector from the mean, and its place along each of the axes."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                off = count * whole_numbers(batch.column("vector")) - sums
                places = (off / count) @ axes
                edges = (np.arange(len(places) + 1) * places.shape[1]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array((off * off).sum(axis=1)),
                     pa.ListArray.from_arrays(edges, places.ravel())],
                    names=["key", "deviation", "places"])

    key = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(place, f"key {key}, deviation long, places array<double>")


def identity_error(placed: DataFrame, axes: int) -> float | None:
    """Largest distance between the covariance of the places and the identity matrix."""
    place = [F.col("places")[i] for i in range(axes)]
    means = placed.agg(*[F.avg(p) for p in place]).first()
    centred = [p - mean for p, mean in zip(place, means)]
    entries = [F.abs(F.avg(centred[i] * centred[j]) - float(i == j))
               for i in range(axes) for j in range(i, axes)]
    return max(placed.agg(*entries).first(), default=None)


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Place of every usable vector on each of the first ``components`` main axes.

    Returns per vector and component: the key, ``component`` (from 1, by falling variance),
    ``n`` (usable vectors), ``deviation`` (n² times the squared distance from the mean),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``.
    """
    rows = usable(vectors, key, column)
    count, sums = count_and_sums(rows)
    error, shares, axes = None, [], np.zeros((len(sums), 0))
    if count:
        spread = covariance(rows, count, sums)
        values, found = eigenvectors(spread)
        whole = np.trace(spread)
        shares = [float(v / whole) if whole > 0 else None for v in values[:components]]
        varied = [i for i, share in enumerate(shares) if share and share > NO_VARIANCE]
        axes = (found[:, varied] / np.sqrt(values[varied])).astype(np.float64)
    placed = stored(project(rows, count, sums, axes), "whitened")
    if axes.shape[1]:
        error = identity_error(placed, axes.shape[1])
    numbers = F.array(*[F.lit(i) for i in range(1, len(shares) + 1)]).cast("array<int>")
    return (placed.select(F.col("key").alias(key), "deviation", "places",
                          F.explode(numbers).alias("component"))
            .select(key, "component", F.lit(count).cast("long").alias("n"), "deviation",
                    F.get("places", F.col("component") - 1).alias("whitened"),
                    F.get(F.array(*map(F.lit, shares)).cast("array<double>"),
                          F.col("component") - 1).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
