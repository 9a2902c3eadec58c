"""Small helpers that several training-data operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import work_folder

BROADCAST_ROWS = 200_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts lineage and lets several later steps reuse the rows; a lost executor
    does not take them with it.
    """
    spark = df.sparkSession
    path = work_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df``, a stored table of narrow rows, has few of them.

    Larger tables are returned as they are and joined by shuffling.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def read_texts(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table of long texts.

    Lowers the session's default of 10,000 rows in an Arrow batch to 1,000: with texts of
    several kilobytes, batches are what a Python worker's memory goes to.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
