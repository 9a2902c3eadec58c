"""Incremental maintenance: merged order fact, upserted customer dimension, raw-hit appends.

Changes are picked from the sources by their audit times: a row whose
``updated_at`` (or ``created_at``) is on or after the last load's watermark
belongs to the change batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import Contract
from starmart.operators import warehouse as wh
from starmart.operators.merge import merge_keyed, read_keyed, write_keyed
from starmart.sources.sinks import matching_paths, path_exists, write_table


def changed_since(df: DataFrame, since) -> Column:
    """Rows created or updated at or after ``since``, or with a missing audit time."""
    cutoff = F.lit(str(since)).cast("timestamp_ntz")
    return ((F.col("updated_at") >= cutoff) | (F.col("created_at") >= cutoff)
            | F.col("updated_at").isNull() | F.col("created_at").isNull())


# --- Line-grain order fact -----------------------------------------------------------

def load_fact_lines(items: DataFrame, orders: DataFrame, path: str) -> None:
    """Store the line fact. Days get their keys on reading, as later orders renumber them."""
    write_keyed(wh.undated_order_lines(items, orders), path)


def read_fact_lines(spark: SparkSession, path: str, dates: DataFrame) -> DataFrame:
    """The stored line fact with the keys that ``dates`` gives its days now."""
    return wh.attach_date_ids(read_keyed(spark, path, "order_item_id"), dates)


def merge_fact_lines(spark: SparkSession, path: str, items: DataFrame, orders: DataFrame, since) -> None:
    """Bring the stored line fact up to date with the source rows changed since ``since``.

    Every order touched by a changed order row or a changed item row has its
    lines rebuilt from the current source, and lines of changed items are
    replaced wherever they were stored (an item may have moved to another
    order). Lines whose order lost its date, or vanished, are removed.
    """
    changed_orders = orders.where(changed_since(orders, since)).select("order_id")
    changed_items = items.where(changed_since(items, since)).select("order_item_id", "order_id")
    touched_orders = (changed_orders.unionByName(changed_items.select("order_id"))
                      .where(F.col("order_id").isNotNull()).distinct())
    current = read_keyed(spark, path, "order_item_id").select("order_item_id", "order_id")
    stale = (current.join(touched_orders, "order_id", "left_semi").select("order_item_id")
             .unionByName(current.join(changed_items, "order_item_id", "left_semi").select("order_item_id")))
    fresh = wh.undated_order_lines(items.join(touched_orders, "order_id", "left_semi"),
                                   orders.join(touched_orders, "order_id", "left_semi"))
    merge_keyed(path, fresh, stale, "order_item_id")


# --- Customer dimension ------------------------------------------------------------

def load_customers(customers: DataFrame, path: str) -> None:
    write_keyed(wh.dim_customer(customers), path)


def upsert_customers(spark: SparkSession, path: str, customers: DataFrame, since) -> DataFrame:
    """Insert or replace, by customer_id, every customer changed since ``since``."""
    changes = wh.dim_customer(customers.where(changed_since(customers, since)))
    merge_keyed(path, changes, changes.select("customer_id").limit(0), "customer_id")
    return read_keyed(spark, path, "customer_id")


# --- Raw hit appends ---------------------------------------------------------------

def _batch_folder(path: str, batch_id: str) -> str:
    return f"{path}/data/batch={batch_id}"


def append_batches(spark: SparkSession, batches: dict, path: str, contract: Contract) -> list:
    """Append batches to a raw table by column name, one after another; return the appended ids.

    Each batch is one write into a folder of its own, complete once Spark's committer has
    left its ``_SUCCESS`` there. A committed batch is never written again, and one that
    stopped half way is replaced, so a retry adds no row twice.
    """
    added = []
    for batch_id, df in batches.items():
        folder = _batch_folder(path, batch_id)
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            write_table(df.select(*[F.col(c).cast(t).alias(c) for c, t in contract.columns]), folder)
            added.append(batch_id)
    return added


def read_appended(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """The rows of all committed batches."""
    done = [p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{_batch_folder(path, '*')}/_SUCCESS")]
    return spark.read.schema(contract.schema).parquet(*done) if done else spark.createDataFrame([], contract.schema)


# --- Column defaults ---------------------------------------------------------------

def apply_defaults(batch: DataFrame, contract: Contract, run_ts) -> DataFrame:
    """Fill default-bearing columns the batch omits with ``run_ts``; keep the rest as given.

    A column the batch carries is left exactly as it is, explicit NULLs
    included; only an absent column takes the default.
    """
    ts = F.lit(str(run_ts)).cast("timestamp_ntz")
    cols = []
    for c, t in contract.columns:
        if c in batch.columns:
            cols.append(F.col(c).cast(t).alias(c))
        elif c in contract.defaults:
            cols.append(ts.alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    return batch.select(*cols)
