"""Whitening: rotate and scale vectors so that their components are uncorrelated with variance 1.

The centred rows A are never multiplied with each other, which would square their condition.
Blocks of rows are reduced to triangles by QR, and triangles to one R with R'R = A'A.  The
singular values and right singular vectors of R (see ``bidiagonal``) are the standard deviations,
times the root of the number of rows, and the directions of the principal components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.bidiagonal import right_singular
from examlens.llm.workers import ship_package

Batches = Iterator[pa.RecordBatch]


class Centre(NamedTuple):
    """The mean of n integer rows, exactly: ``whole + rest / n`` with 0 <= rest < n."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def offsets(self, rows: np.ndarray) -> np.ndarray:
        """The rows less the mean."""
        return (rows - self.whole) - self.rest / self.n

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each row the sum of (n * x - sum)**2 over its entries, exactly."""
        near = rows - self.whole
        largest = self.n * (int(np.abs(near).max(initial=0)) + 1)
        exact = np.int64 if largest**2 * rows.shape[1] < 2**63 else object
        scaled = near.astype(exact) * self.n - self.rest.astype(exact)
        return [int(x) for x in (scaled * scaled).sum(axis=1)]


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("values")
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _matrix(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([numbers.ravel()], pa.list_(pa.float64()))], ["matrix"])


def _centre(vectors: DataFrame, size: int) -> Centre | None:
    """Exact sums by dimension; as many rows come to the driver as the vectors have entries."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            high, low = np.divmod(_rows(batch), 1 << 20)  # neither sum can overflow
            sums = [int(h) * (1 << 20) + int(x) for h, x in zip(high.sum(axis=0), low.sum(axis=0))]
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows] * size, pa.int64()), pa.array(range(size), pa.int32()),
                                              pa.array(map(Decimal, sums), pa.decimal128(38, 0))], ["n", "place", "sum"])

    sums = vectors.mapInArrow(run, "n long, place int, sum decimal(38,0)").groupBy("place").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum")).orderBy("place").collect()
    if not sums:
        return None
    means = [divmod(int(row["sum"]), row["n"]) for row in sums]
    return Centre(sums[0]["n"], *(np.array([mean[i] for mean in means], np.int64) for i in (0, 1)))


def _triangle(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """R of the centred rows: each task reduces its rows block by block, then tasks reduce the triangles."""
    size = len(centre.whole)

    def reduced(blocks: Iterator[np.ndarray]) -> Batches:
        triangle = np.zeros((0, size))
        for block in blocks:
            triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        if len(triangle):
            yield _matrix(triangle)

    def of_rows(batches: Batches) -> Batches:
        return reduced(centre.offsets(_rows(batch)) for batch in batches)

    def of_triangles(batches: Batches) -> Batches:
        return reduced(one.values.to_numpy().reshape(-1, size) for batch in batches for one in batch.column("matrix"))

    triangles = vectors.mapInArrow(of_rows, "matrix array<double>")
    groups = max(1, round(vectors.rdd.getNumPartitions()**0.5))
    for partitions in (groups, 1):
        triangles = triangles.repartition(partitions).mapInArrow(of_triangles, "matrix array<double>")
    found = np.array(triangles.first()["matrix"]).reshape(-1, size)
    return np.vstack([found, np.zeros((size - len(found), size))])


def _identity_error(vectors: DataFrame, whitened: Callable[[np.ndarray], np.ndarray], n: int, k: int) -> float:
    """The largest entry of the whitened rows' covariance minus the identity."""
    def run(batches: Batches) -> Batches:
        total = np.zeros((k + 1, k))
        for batch in batches:
            rows = whitened(_rows(batch))
            total += np.vstack([rows.T @ rows, rows.sum(axis=0)])
        yield _matrix(total)

    sums = vectors.mapInArrow(run, "matrix array<double>").select(F.posexplode("matrix").alias("place", "x"))
    total = np.array([row["x"] for row in sums.groupBy("place").agg(F.sum("x").alias("x")).orderBy("place").collect()]).reshape(k + 1, k) / n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector's whitened principal components, up to ``components`` of them, as one row each.

    ``vectors`` has vec_id and values (array of integers).  Vectors that are null, hold nulls, or
    are shorter than the longest take no part.  Returns vec_id, component (from 1, by falling
    variance), n (the vectors that take part), deviation (decimal: the sum of (n * x - sum)**2 over
    the entries, exact), whitened, explained (the component's share of all variance) and
    identity_error (one value: how far the whitened rows' covariance is from the identity).

    Directions in which the vectors do not vary have no component, so equal vectors alone give no
    rows, and neither does an empty table.  Repeated rows count, and return, as often as they
    occur; other columns are ignored.

    The vectors are read four times and never shuffled; a task holds one batch and a few matrices
    of the vectors' dimension squared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    whole = vectors.select("vec_id", F.col("values").cast("array<long>").alias("values")).where(~F.exists("values", F.isnull))
    size = whole.agg(F.max(F.size("values"))).first()[0] or 0
    whole = whole.where(F.size("values") == size)
    centre = _centre(whole, size) if size else None
    triangle = _triangle(whole, centre) if centre else np.zeros((1, 1))
    values, directions = right_singular(triangle, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    n, k = centre.n, len(values)
    scale, explained = directions / np.sqrt(values / n), values / np.square(triangle).sum()

    def whitened(rows: np.ndarray) -> np.ndarray:
        return centre.offsets(rows) @ scale

    error = _identity_error(whole, whitened, n, k)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows, count = _rows(batch), batch.num_rows
            deviations = pa.array(map(Decimal, centre.deviations(rows)), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(count), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                 pa.array(np.full(count * k, n)), deviations.take(each), pa.array(whitened(rows).ravel()),
                 pa.array(np.tile(explained, count)), pa.array(np.full(count * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(run, schema)
