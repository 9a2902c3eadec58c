"""Generated keys and first-row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SAMPLED = 32  # keys looked at for each range


def _as_list(cols):
    return [cols] if isinstance(cols, str) else list(cols)


def _range_of(key: Column, bounds: list, low: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, by halving."""
    if not bounds:
        return F.lit(low)
    middle = len(bounds) // 2
    return (F.when(key < bounds[middle], _range_of(key, bounds[:middle], low))
            .otherwise(_range_of(key, bounds[middle + 1:], low + middle + 1)))


def surrogate_keys(df: DataFrame, name: str, order_by, bounded: bool = False,
                   partitions: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Add dense keys 1..n in the order of ``order_by`` (which must be unique).

    ``bounded=True`` is for inputs with a small proven bound, such as calendar
    days: one ``row_number`` window over a single partition.

    Otherwise the key space is cut into ranges of about equal size, at keys from a
    small sample. A row's key is its number within its range plus the rows of all
    earlier ranges, which are counted from the key columns alone. Ranges depend on
    nothing but the key, so a task that runs again gives the same keys, and no copy of
    the rows is stored. ``keys`` may give the same keys from a cheaper plan.
    """
    cols = _as_list(order_by)
    if bounded:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("long"))

    keys = (df if keys is None else keys).select(*cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = keys.orderBy(F.xxhash64(*cols)).limit(_SAMPLED * n).orderBy(*cols).collect()
    literal = lambda row: F.struct(*[F.lit(row[c]).cast(keys.schema[c].dataType).alias(c) for c in cols])
    bounds = [literal(sample[i]) for i in range(_SAMPLED, len(sample), _SAMPLED)]
    place = _range_of(F.struct(*cols), bounds)
    before = Window.orderBy("_sk_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.groupBy(place.alias("_sk_range")).agg(F.count("*").alias("_sk_n"))
               .select("_sk_range", F.coalesce(F.sum("_sk_n").over(before), F.lit(0)).alias("_sk_offset")))
    within = F.row_number().over(Window.partitionBy("_sk_range").orderBy(*cols))
    return (df.withColumn("_sk_range", place).withColumn("_sk_row", within)
            .join(F.broadcast(offsets), "_sk_range")
            .withColumn(name, (F.col("_sk_offset") + F.col("_sk_row")).cast("long"))
            .drop("_sk_range", "_sk_row", "_sk_offset"))


def keep_first(df: DataFrame, keys, order_by) -> DataFrame:
    """The first whole row per key, by ``order_by`` ascending.

    Planned as a window group limit: each map task keeps only its first row per
    key before the shuffle, so a key with many rows costs one row of shuffle.
    """
    w = Window.partitionBy(*_as_list(keys)).orderBy(*_as_list(order_by))
    return df.withColumn("_first_rn", F.row_number().over(w)).where("_first_rn = 1").drop("_first_rn")
