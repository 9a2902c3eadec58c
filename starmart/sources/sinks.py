"""Writers of Parquet tables, and read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite", by: str | None = None) -> None:
    """Write ``df`` as Parquet, compressed by Zstandard; Spark's committer adds ``_SUCCESS`` when the job commits.

    With ``by``, each value of that column gets its own folder, and rows are first brought
    together by it, a large value over several tasks, so that folders hold few files.
    """
    if by:
        df.hint("rebalance", by).write.mode(mode).option("compression", "zstd").partitionBy(by).parquet(path)
    else:
        df.write.mode(mode).option("compression", "zstd").parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return a scan of what was written.

    Used to cut lineage: later stages read the files instead of recomputing
    the plan, and the files live in the shared folder, so a lost executor
    costs no recomputation of upstream stages.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def matching_paths(spark: SparkSession, pattern: str) -> list:
    """Paths that match a glob pattern on its file system, sorted."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob)
    return sorted(status.getPath().toString() for status in found or [])


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan a Parquet table, or an empty frame when nothing has been written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
