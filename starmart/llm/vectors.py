"""Approximate nearest neighbours from randomly rotated one-bit codes.

Vectors are scaled to length one, assigned to cells around centroids, and coded by the
signs of their rotated difference from the centroid. From the packed bits and two
correction scalars every vector's inner product with a query is estimated, with an error
bound; vectors whose bound can still reach the best few are ranked by exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts, stored

CODES = "cell int, id long, vector array<double>, code binary, distance double, agreement double"
FOUND = "query_id long, id long, score double"


@dataclass(frozen=True)
class Index:
    """Rotation and centroids; fitted on a bounded sample, then applied to every vector.

    ``error`` scales the bound of an estimate: 3 keeps an estimate's true value within it
    in more than 99 % of cases.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    error: float = 3.0


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows whose vector is neither null nor zero and wholly finite."""
    values = F.col(vector).cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).alias("id"), values.alias("vector"))
            .where(F.forall("vector", fine) & F.exists("vector", lambda x: x != 0)))


def fit_index(vectors: DataFrame, cell_rows: int = 4096, most_cells: int = 1024, sample: int = 20_000,
              seed: int = 3) -> Index:
    """Centroids by a few k-means steps over at most ``sample`` vectors, chosen by hash."""
    n = vectors.count()
    few = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    random = np.random.default_rng(seed)
    if not n:
        return Index(np.eye(1), np.zeros((1, 1)))
    points = _unit(np.stack(few["vector"]))
    rotation = np.linalg.qr(random.normal(size=(points.shape[1],) * 2))[0]
    distinct = np.unique(points, axis=0)
    cells = min(max(1, n // cell_rows), most_cells, len(distinct))
    centroids = distinct[random.choice(len(distinct), cells, replace=False)]
    for _ in range(8):
        nearest = np.argmax(distinct @ centroids.T - 0.5 * (centroids**2).sum(1), axis=1)
        for cell in np.unique(nearest):
            centroids[cell] = distinct[nearest == cell].mean(0)
    return Index(rotation, centroids)


def _code(unit: np.ndarray, cells: np.ndarray, index: Index):
    """Packed signs, distance from the centroid, and agreement of signs and direction."""
    apart = unit - index.centroids[cells]
    distance = np.linalg.norm(apart, axis=1)
    turned = (apart / np.maximum(distance, 1e-12)[:, None]) @ index.rotation
    agreement = np.abs(turned).sum(1) / np.sqrt(unit.shape[1])
    return np.packbits(turned > 0, axis=1), distance, np.maximum(agreement, 1e-6)


def encode_vectors(vectors: DataFrame, index: Index) -> DataFrame:
    """Every vector with its cell, code and correction scalars."""

    def encode(batches):
        for batch in batches:
            if not len(batch):
                continue
            unit = _unit(np.stack(batch.column(1).to_numpy(zero_copy_only=False)))
            cells = np.argmax(unit @ index.centroids.T - 0.5 * (index.centroids**2).sum(1), axis=1)
            code, distance, agreement = _code(unit, cells, index)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells, pa.int32()), batch.column(0), batch.column(1),
                 pa.array([c.tobytes() for c in code], pa.binary()), pa.array(distance), pa.array(agreement)],
                names=[c.split()[0] for c in CODES.split(", ")])

    return stored(vectors.mapInArrow(encode, CODES), "codes")


def _best_of_task(index: Index, asked, k: int, probes: int | None):
    """Map function: of the coded rows of a task, the ``k`` nearest to each query of a block."""

    def search(batches):
        query_ids, queries = asked.value
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        lengths, turned = (index.centroids**2).sum(1), index.centroids @ index.rotation
        for batch in (b.slice(first, 2048) for b in batches for first in range(0, len(b), 2048)):
            rows = batch.to_pandas().sort_values("id")
            vectors = np.stack(rows["vector"])
            # Only the k + 1 least ids of equal vectors can be among the nearest k of any query.
            _, group = np.unique(vectors, axis=0, return_inverse=True)
            keep = (pd.Series(group.ravel()).groupby(group.ravel()).cumcount() <= k).to_numpy()
            rows, vectors = rows[keep], _unit(vectors[keep])
            own, cells, width = rows["id"].to_numpy(), rows["cell"].to_numpy(), vectors.shape[1]
            signs = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in rows["code"]]), axis=1, count=width)
            signs = (signs * 2.0 - 1) / np.sqrt(width)
            distance, agreement = rows["distance"].to_numpy(), rows["agreement"].to_numpy()
            slack = index.error * np.sqrt(np.maximum(0, 1 - agreement**2)) / agreement / np.sqrt(max(1, width - 1))
            # <o, q> = <c, q> + |o - c| <(o - c) / |o - c|, q - c> + <o - c, c>, and the last is exact from lengths.
            fixed = (1 - distance**2 - lengths[cells]) / 2 - distance / agreement * (turned[cells] * signs).sum(1)
            for start in range(0, len(queries), 256):
                some = slice(start, start + 256)
                unit = queries[some]
                central = unit @ index.centroids.T
                size = np.sqrt(np.maximum(0, 1 + lengths - 2 * central))
                estimate = central[:, cells] + fixed + ((unit @ index.rotation) @ signs.T) * (distance / agreement)
                bound = distance * slack * size[:, cells] + 1e-9
                barred = query_ids[some, None] == own
                if probes is not None:
                    visited = np.zeros(central.shape, bool)
                    np.put_along_axis(visited, np.argsort(0.5 * lengths - central, axis=1)[:, :probes], True, axis=1)
                    barred |= ~visited[:, cells]
                low = np.where(barred, -np.inf, estimate - bound)
                cut = np.partition(low, max(0, len(own) - k), axis=1)[:, max(0, len(own) - k)]
                cut = np.maximum(cut if len(own) >= k else -np.inf, scores[some, -1] - 1e-9)
                q, o = np.nonzero((estimate + bound >= cut[:, None]) & ~barred)
                # Equal vectors must tie exactly whatever the order of summation was.
                exact = np.round(np.einsum("ij,ij->i", unit[q], vectors[o]), 14)
                owner = np.r_[np.repeat(np.arange(len(unit)), k), q]
                score, found = np.r_[scores[some].ravel(), exact], np.r_[ids[some].ravel(), own[o]]
                order = np.lexsort((found, -score, owner))
                best = order[np.searchsorted(owner[order], np.arange(len(unit)))[:, None] + np.arange(k)]
                scores[some], ids[some] = score[best], found[best]
        q, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[q, place]), pa.array(scores[q, place])],
                                         names=["query_id", "id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, probes: int | None = None, index: Index | None = None,
            key: str = "vec_id", vector: str = "embedding", block_values: int = 1 << 22) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found of each query by cosine.

    Every usable row of ``vectors`` is indexed. A query is compared with the codes of all,
    or of its ``probes`` nearest cells if given, and never finds its own key. Ties go to the
    lesser key. Null, zero and non-finite vectors take no part; a repeated row counts once.
    Queries are searched in blocks of about ``block_values`` numbers, which bounds what a
    task holds whatever the number of queries.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors, key, vector), usable(queries, key, vector)
    index = index or fit_index(rows)
    coded = encode_vectors(rows.dropDuplicates(["id"]), index)
    asked = stored(asked.dropDuplicates(["id"]), "queries")
    blocks = -(-asked.count() * index.centroids.shape[1] // block_values)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    result = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if len(some):
            sent = spark.sparkContext.broadcast((some["id"].to_numpy(np.int64), _unit(np.stack(some["vector"]))))
            found = coded.mapInArrow(_best_of_task(index, sent, k, probes), FOUND)
            result = result.unionByName(stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                                               .select("query_id", "rank", "id", "score"), "nearest"))
    return result


def run_nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_texts(spark, location, "embeddings")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
