"""Readers for the shop's table unloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.contracts import SOURCES, conform

MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one unloaded table; typed by its contract when it has one.

    The scan is lazy: Catalyst prunes columns and pushes filters into the
    Parquet reader for whatever the caller builds on top.

    Unless the session sets how large merged shuffle partitions may be, this lowers it from
    64 MB to 8 MB. The size counts compressed bytes, and keys compress so well that a task
    sorting 64 MB of them needs gigabytes.
    """
    if spark.conf.get(MERGED_SIZE, None) is None:
        spark.conf.set(MERGED_SIZE, "8m")
    df = spark.read.parquet(table_path(location, name))
    contract = SOURCES.get(name)
    return conform(df, contract) if contract is not None else df


def read_sources(spark: SparkSession, location: str, names=None) -> dict:
    """All (or the named) source tables of the shop, keyed by table name."""
    names = list(names) if names is not None else list(SOURCES)
    return {n: read_table(spark, location, n) for n in names}
