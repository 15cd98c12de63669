"""Exact k-means over whole numbers, with distances ruled out by Ptolemy's inequality.

For four points the product of the diagonals is at most the sum of the products
of opposite sides.  With two fixed pivots as two of the points, known distances
to the pivots give a lower bound of the distance between the other two, a
vector and a centroid.  Only centroids whose bound doesn't rule them out are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.session import run_dir

# Components beyond this size would take squared distances out of 64-bit range.
LARGEST = 1 << 26
# Relative errors of the bounds, which are computed in floating point.
SLACK = 1e-12


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every other."""
    found = np.zeros((len(points), len(others)), np.int64)
    for number, other in enumerate(others):
        found[:, number] = ((points - other) ** 2).sum(axis=1)
    return found


class Pivots:
    """Fixed points in pairs, and lower bounds from the distances to them."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        apart = np.sqrt(_distances(points, points).astype(float))
        pairs = [(i, i + 1) for i in range(0, len(points) - 1, 2) if apart[i, i + 1] > 0]
        self._pairs = [(i, j, apart[i, j]) for i, j in pairs]

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(_distances(points, self.points).astype(float))

    def bounds(self, points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """What each point is at least away from each centroid, given the pivot distances of both."""
        least = np.zeros((len(points), len(centroids)))
        for i, j, apart in self._pairs:
            one = points[:, i, None] * centroids[None, :, j]
            other = points[:, j, None] * centroids[None, :, i]
            np.maximum(least, (np.abs(one - other) - SLACK * (one + other)) / apart, out=least)
        return least * (1 - SLACK)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equals, and the squared distance."""
    bounds = pivots.bounds(to_pivots, pivots.distances(centroids))
    found = bounds.argmin(axis=1)
    best = ((points - centroids[found]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, number] ** 2 <= best * (1 + SLACK)) & (found != number))
        away = ((points[open_] - centroid) ** 2).sum(axis=1)
        closer = (away < best[open_]) | ((away == best[open_]) & (number < found[open_]))
        found[open_[closer]], best[open_[closer]] = number, away[closer]
    return found, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, matrix.size + 1, matrix.shape[1]), pa.int32()), pa.array(matrix.ravel()))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Deal vectors into clusters around centroids that move ``rounds`` times.

    Vectors of exactly ``dims`` finite components take part, each component
    scaled and rounded down to a whole number; others are left out, as are
    those with a component of 65,536 or more at the usual scale, whose
    distances exceed 64 bits.  The first centroids are those vectors whose id has the
    smallest digests after ``seed``.  Rows that share an id or a vector all
    count.  Returned are ``vec_id``, ``cluster``, the squared ``distance`` to
    its ``centroid``, ``cluster_inertia`` and ``inertia``, the distances summed
    up over the cluster and over all.  Fewer vectors than ``clusters`` make
    fewer clusters.
    """
    spark = vectors.sparkSession
    usable = f"size(vector) = {dims} and forall(vector, x -> x is not null and abs(x) * {scale} < {LARGEST})"
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(usable)
    rows = rows.withColumn("point", F.expr(f"transform(vector, x -> cast(floor(x * {scale}) as int))")).drop("vector")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = rows.orderBy(F.asc_nulls_last(order), "point").limit(clusters).collect()
    centroids = np.array([r.point for r in starts], np.int64).reshape(-1, dims)
    pivots = Pivots(centroids)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            away = pivots.distances(_matrix(batch.column(1), np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(away)], names=["vec_id", "point", "to_pivots"])

    folder = run_dir(spark, "clusters")
    schema = rows.withColumn("to_pivots", F.lit(None).cast("array<double>")).schema
    rows.mapInArrow(measured, schema).write.parquet(folder)
    points = spark.read.parquet(folder)

    def totals_around(centroids: np.ndarray) -> dict[int, list[int]]:
        """For each cluster the number of its vectors and their sum in every dimension."""

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(centroids), dims + 1), np.int64)
            for batch in filter(len, batches):
                own = _matrix(batch.column(0), np.int64)
                found, _ = nearest(own, _matrix(batch.column(1), float), centroids, pivots)
                for number in np.unique(found):
                    members = own[found == number]
                    totals[number] += np.r_[len(members), members.sum(axis=0)]
            numbers, places = np.indices(totals.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (numbers, places, totals)], names=["cluster", "place", "total"])

        parts = points.select("point", "to_pivots").mapInArrow(summed, "cluster long, place long, total long")
        found = {number: [0] * (dims + 1) for number in range(len(centroids))}
        for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            found[r.cluster][r.place] = int(r.total)
        return found

    for _ in range(rounds if len(centroids) else 0):
        totals = totals_around(centroids)
        moved = [[x // count for x in sums] if count else centroids[n].tolist() for n, (count, *sums) in totals.items()]
        if moved == centroids.tolist():
            break
        centroids = np.array(moved, np.int64)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found, best = nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), float), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int32()), pa.array(best)], names=["vec_id", "cluster", "distance"])

    schema = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    members = points.mapInArrow(assigned, schema)
    inertia = {r.cluster: int(r.inertia) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(n, c, inertia.get(n, 0), sum(inertia.values())) for n, c in enumerate(centroids.tolist())],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long",
    )
    return members.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")
