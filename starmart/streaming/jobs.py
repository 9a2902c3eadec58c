"""Structured Streaming versions of the ingest, de-duplication and audit jobs.

Every job reads a folder of Parquet files as a stream (new files are new
input), keeps its progress in a checkpoint folder, and survives a stop and
restart without losing or repeating rows:

* sinks written by Spark's file sink are exactly-once by the sink's own log;
* ``foreachBatch`` sinks write each micro-batch to a folder named by its batch
  id with overwrite, so a batch replayed after a failure replaces its own
  output instead of adding to it.

``run_until_idle`` drives a query over all input present now and returns when
it has caught up; a long-running deployment would call ``start`` with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.contracts import ORDER_ITEMS, PURCHASE_ORDERS, WEB_HITS
from starmart.functions.dates import utc_instant, utc_wall_clock
from starmart.functions.devices import device_class
from starmart.functions.money import line_total
from starmart.operators.merge import compact, is_keyed, merge_keyed, read_keyed, write_keyed
from starmart.sources import runlog, weblog

ACCESS_LOG_SCHEMA = "line_id long, file_name string, line string"
RUN_LOG_SCHEMA = "line_id long, run_folder string, line string"


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``source``; files are taken oldest first.

    ``files_per_batch`` caps the files of one micro-batch (Spark's
    ``maxFilesPerTrigger``), which bounds the batch size when a backlog builds
    up; by default a batch takes every new file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_until_idle(query_writer, checkpoint: str) -> None:
    """Start a stream writer with an available-now trigger and wait until it has caught up."""
    query: StreamingQuery = (query_writer.option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


# --- Access-log parsing -------------------------------------------------------------

def weblog_parse_writer(lines: DataFrame, out: str):
    """Parse streamed access-log lines; requests and rejects go to two tables."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = weblog.parse_access_log(batch).persist()
        _write_batch(weblog.parsed_requests(parsed), f"{out}/requests", batch_id)
        _write_batch(weblog.rejected_lines(parsed), f"{out}/rejects", batch_id)
        parsed.unpersist()
    return lines.writeStream.foreachBatch(write)


def read_parsed_requests(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/requests").select(*weblog.PARSED_COLUMNS)


def stream_weblog_parse(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    run_until_idle(weblog_parse_writer(read_stream(spark, source, ACCESS_LOG_SCHEMA), out), checkpoint)
    return read_parsed_requests(spark, out)


# --- Hit de-duplication -----------------------------------------------------------

def dedup_hits(hits: DataFrame, delay: str = "1 day") -> DataFrame:
    """Drop re-sent hits: a weblog_id seen before is dropped.

    The de-duplication state is bounded by arrival time: an id is kept for at least
    ``delay`` after the micro-batch that first took it. Hits need not come in the order
    of ``created_at``, and none is dropped for being old.
    """
    cols = hits.columns
    return (hits.withColumn("_arrived", F.current_timestamp())
            .withWatermark("_arrived", delay)
            .dropDuplicatesWithinWatermark(["weblog_id"])
            .select(*cols))


def stream_hits_dedup(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    deduped = dedup_hits(read_stream(spark, source, WEB_HITS.schema))
    run_until_idle(deduped.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(WEB_HITS.schema).parquet(out)


# --- Hourly device counts -----------------------------------------------------------

def hourly_device_counts(hits: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Distinct hits per (hour of log_time, device class), ignoring hits that arrived too late.

    A hit is too late when it arrived (``created_at``) more than ``lateness``
    after it happened (``log_time``); that rule depends only on the row, so
    the result does not depend on how the stream is cut into batches. The
    watermark on log_time bounds both the de-duplication and the window state.
    """
    on_time = (hits.where(F.col("created_at") <= F.col("log_time") + F.expr(f"INTERVAL {lateness}"))
               .withColumn("_event", utc_instant("log_time")))
    return (on_time.withWatermark("_event", lateness)
            .dropDuplicatesWithinWatermark(["weblog_id"])
            .groupBy(F.window("_event", "1 hour"), device_class("user_agent").alias("device_class"))
            .agg(F.count(F.lit(1)).alias("hits"))
            .select(utc_wall_clock("window.start").alias("window_start"), "device_class", "hits"))


def latest_per_key(updates: DataFrame, keys) -> DataFrame:
    """Each key's row from the newest micro-batch that updated it."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return updates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch")


def stream_device_counts_hourly(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    counts = hourly_device_counts(read_stream(spark, source, WEB_HITS.schema))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _write_batch(df, out, batch_id))
    run_until_idle(writer, checkpoint)
    return latest_per_key(spark.read.parquet(out), ["window_start", "device_class"])


# --- Order lines from two streams ---------------------------------------------------

def order_line_stream(orders: DataFrame, items: DataFrame, max_lag: str | None = None) -> DataFrame:
    """Join the order and item streams into fact lines, whichever side arrives first.

    Without ``max_lag`` every unmatched row waits for its partner for as long
    as the job runs. When the source guarantees that an order and its items
    arrive within ``max_lag`` of each other, passing it lets the watermarks
    drop rows that can no longer match, which bounds the join state.
    """
    o = orders.where(F.col("order_date").isNotNull()).select(
        F.col("order_id").alias("o_order_id"), "company_id", "customer_id",
        F.to_date("order_date").alias("order_day"), utc_instant("created_at").alias("o_created"))
    i = items.where(F.col("order_id").isNotNull()).select(
        "order_item_id", F.col("order_id").alias("i_order_id"), "product_id", "quantity", "price",
        utc_instant("created_at").alias("i_created"))
    cond = F.col("o_order_id") == F.col("i_order_id")
    if max_lag is not None:
        o = o.withWatermark("o_created", max_lag)
        i = i.withWatermark("i_created", max_lag)
        lag = F.expr(f"INTERVAL {max_lag}")
        cond = cond & F.col("i_created").between(F.col("o_created") - lag, F.col("o_created") + lag)
    return o.join(i, cond).select(
        "order_item_id", F.col("o_order_id").alias("order_id"), "company_id", "customer_id", "order_day",
        "product_id", "quantity", line_total("quantity", "price").alias("total_amount"))


def stream_order_lines_to_fact(spark: SparkSession, orders_source: str, items_source: str,
                               out: str, checkpoint: str, max_lag: str | None = None) -> DataFrame:
    lines = order_line_stream(read_stream(spark, orders_source, PURCHASE_ORDERS.schema),
                              read_stream(spark, items_source, ORDER_ITEMS.schema), max_lag)
    run_until_idle(lines.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


# --- Run audit kept current -----------------------------------------------------------

def stream_run_audit(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Keep one audit row per run current while its log is still being written.

    Each micro-batch upserts the runs it changed into a keyed table; a batch that is run
    again changes nothing. When the stream is idle the table is folded to one stored row a
    run. A run with no finish or error line yet is aborted.
    """
    audit = runlog.run_audit(runlog.parse_run_log(read_stream(spark, source, RUN_LOG_SCHEMA)))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(*runlog.AUDIT_COLUMNS)
        if is_keyed(spark, out):
            merge_keyed(out, rows, rows.select("run_id").limit(0), "run_id")
        else:
            write_keyed(rows, out)

    run_until_idle(audit.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    compact(spark, out, "run_id")
    return read_keyed(spark, out, "run_id")
