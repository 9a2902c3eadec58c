"""Clusters of vectors around integer centroids, with few distances computed, by LAESA pivots.

Every vector's distances to a few fixed pivots are computed and stored once. In each round
the differences between a vector's and a centroid's pivot distances bound their distance
from below, so that exact distances are needed only for centroids that could be nearest.
All coordinates are integers, which makes the result independent of how rows are dealt.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts, stored

LIMIT = 1 << 27  # keeps squared distances of up to 64 components in 64 bits
TABLE = "id long, vector array<int>, pivots array<double>"


def integer_vectors(vectors: DataFrame, key: str, vector: str, width: int, scale: int) -> DataFrame:
    """(id, vector) with floor(scale * x) for each component x.

    Leaves out vectors of another width, and those with a component that is null, not finite,
    or beyond ``LIMIT`` when scaled.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale)
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)
    return (vectors.select(F.col(key).cast("long").alias("id"), scaled.alias("scaled"))
            .where((F.size("scaled") == width) & F.forall("scaled", fine))
            .select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector")))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose keys, after the seed, have the least SHA-256 digests."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = points.where("id is not null").orderBy(draw, "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each the farthest from those before it."""
    chosen = [points[0]]
    while len(chosen) < min(count, len(points)):
        nearest = np.min([((points - p) ** 2).sum(1) for p in chosen], axis=0)
        if not nearest.any():
            break
        chosen.append(points[nearest.argmax()])
    return np.stack(chosen)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lengths(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of every point to each of a few others."""
    return np.sqrt(np.stack([((points - o) ** 2).sum(1) for o in others], axis=1).astype(np.float64))


def with_pivots(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The stored table of vectors and their distances to the pivots."""

    def measure(batches):
        for batch in batches:
            if len(batch):
                apart = _lengths(_matrix(batch.column(1)).astype(np.int64), pivots)
                ends = pa.array(np.arange(len(batch) + 1) * len(pivots), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(apart.ravel()))],
                                                 names=["id", "vector", "pivots"])

    return stored(points.mapInArrow(measure, TABLE), "pivots")


def nearest_centroid(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                     pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid (ties: the first), its squared distance, and how many were computed."""
    between = _lengths(centroids, pivots)
    bound = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - between[:, p]), out=bound)
    bound -= 1e-12 * (to_pivots.max(1)[:, None] + between.max(1))  # rounding of the square roots
    cluster = bound.argmin(1)
    distance = ((points - centroids[cluster]) ** 2).sum(1)
    first, computed = cluster.copy(), len(points)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, c] <= np.sqrt(distance.astype(np.float64))) & (first != c))
        exact = ((points[rows] - centroid) ** 2).sum(1)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (c < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = c, exact[better]
        computed += len(rows)
    return cluster, distance, computed


def _assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def assign(batches):
        for batch in batches:
            if len(batch):
                cluster, distance, _ = nearest_centroid(_matrix(batch.column(1)).astype(np.int64), _matrix(batch.column(2)),
                                                        centroids, pivots)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["id", "cluster", "distance"])

    return table.mapInArrow(assign, "id long, cluster int, distance long")


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid at the floored mean of its vectors; those without any stay.

    Tasks return one sum for each cluster and component, whatever their number of rows.
    """

    def add(batches):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                points = _matrix(batch.column(1)).astype(np.int64)
                cluster, _, _ = nearest_centroid(points, _matrix(batch.column(2)), centroids, pivots)
                np.add.at(sums, cluster, points)
                counts += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel(), pa.int32()), pa.array(place.ravel(), pa.int32()),
                                          pa.array(sums.ravel()), pa.array(np.repeat(counts, sums.shape[1]))],
                                         names=["cluster", "place", "total", "n"])

    moved = centroids.copy()
    parts = table.mapInArrow(add, "cluster int, place int, total long, n long")
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        moved[r.cluster, r.place] = r.total // r.n
    return moved


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64, scale: int = 64,
                    count: int = 16, rounds: int = 3, pivots: int = 6, seed: int = 1) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    Components become floor(scale * x); ``integer_vectors`` says which vectors take part.
    ``distance`` is squared; the inertias sum it over a vector's cluster and over all. Repeated rows
    count as often as they occur. With fewer vectors than ``count`` there are fewer clusters;
    without any, no rows. A null key is kept but never gives a first centroid.
    """
    spark = vectors.sparkSession
    points = integer_vectors(vectors, key, vector, width, scale)
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"`{key}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    fixed = far_apart(centroids, pivots)
    table = with_pivots(points, fixed)
    for _ in range(rounds):
        centroids = _moved(table, centroids, fixed)

    found = stored(_assigned(table, centroids, fixed), "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    total = sum(r.cluster_inertia for r in sums)
    facts = spark.createDataFrame([(r.cluster, r.cluster_inertia, total, digest(r.cluster)) for r in sums],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Sixteen clusters of the embeddings."""
    return cluster_vectors(read_texts(spark, location, "embeddings"))
