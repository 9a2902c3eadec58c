"""Keyed tables kept current by change sets.

A table is a folder of row sets, each written once and never changed:

    sets/<id>    rows, with the marker ``_removed`` on keys that are gone
    commits      (version, set_id, whole), one appended row per set

A merge writes only its changed rows and removed keys. Readers take the newest whole
set and let each later set replace the keys it names. A set counts once its row is in
``commits``, so a merge that stops half way changes nothing and can be run again.
``compact`` folds all sets into a new whole one. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.sinks import read_or_empty

COMMITS = "version long, set_id string, whole boolean"


def _live_sets(spark: SparkSession, path: str) -> list:
    """Commits from the newest whole set on; compacting keeps them few."""
    commits = read_or_empty(spark, f"{path}/commits", COMMITS)
    base = commits.where("whole").agg(F.max("version")).first()[0]
    return [] if base is None else commits.where(F.col("version") >= base).orderBy("version").collect()


def _commit(rows: DataFrame, path: str, whole: bool) -> None:
    spark, set_id = rows.sparkSession, uuid.uuid4().hex
    live = _live_sets(spark, path)
    version = live[-1].version + 1 if live else 0
    rows.withColumn("_version", F.lit(version).cast("long")).write.parquet(f"{path}/sets/{set_id}")
    spark.createDataFrame([(version, set_id, whole)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def is_keyed(spark: SparkSession, path: str) -> bool:
    """Whether the table has been written yet."""
    return bool(_live_sets(spark, path))


def write_keyed(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of the table."""
    _commit(rows.withColumn("_removed", F.lit(False)), path, whole=True)


def merge_keyed(path: str, upserts: DataFrame, removed: DataFrame, key: str) -> None:
    """Replace the rows of the keys in ``upserts`` and drop those of the keys in ``removed``.

    A key in both is replaced.
    """
    gone = removed.select(key).distinct().withColumn("_removed", F.lit(True))
    changes = upserts.withColumn("_removed", F.lit(False)).unionByName(gone, allowMissingColumns=True)
    _commit(changes, path, whole=False)


def read_keyed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The table's current rows. Rows whose key is null are never replaced."""
    live = _live_sets(spark, path)
    if not live:
        raise RuntimeError(f"no committed rows under {path}")
    rows = spark.read.parquet(f"{path}/sets/{live[0].set_id}")
    schema, rows = rows.schema, rows.drop("_removed", "_version")
    if len(live) == 1:
        return rows
    return apply_changes(rows, spark.read.schema(schema).parquet(*[f"{path}/sets/{s.set_id}" for s in live[1:]]), key)


def apply_changes(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``rows`` with the newest change of each key in place of all rows of that key.

    ``changes`` has the columns of ``rows``, ``_version`` and ``_removed``. Several changes may
    share a key and version; those marked as removed only take away what was there before.
    """
    newest = changes.groupBy(key).agg(F.max("_version").alias("_version"))
    current = (changes.join(newest.where(F.col(key).isNotNull()), [key, "_version"], "left_semi")
               .unionByName(changes.where(F.col(key).isNull())))
    return (rows.join(newest, key, "left_anti").select(*rows.columns)
            .unionByName(current.where("not _removed").select(*rows.columns)))


def compact(spark: SparkSession, path: str, key: str) -> None:
    """Fold all change sets into one whole set, so that reading needs no join."""
    write_keyed(read_keyed(spark, path, key), path)
