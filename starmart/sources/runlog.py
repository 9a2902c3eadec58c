"""Job run logs: ``yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message`` lines to audit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import regex_groups

LOG_LINE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}),(\d{3}) - ([A-Z]+) - (.*)$"

# Message prefixes that mark the stages of a run, in the order a run logs them.
STAGE_MESSAGES = {
    "started_at": "run started",
    "extract_at": "extract done",
    "transform_at": "transform done",
    "load_at": "load done",
    "finished_at": "run finished",
}
AUDIT_COLUMNS = ["run_id", "started_at", "extract_at", "transform_at", "load_at", "failed_at",
                 "failed_stage", "finished_at", "status", "duration_ms"]


def parse_run_log(lines: DataFrame) -> DataFrame:
    """(run_id, line_id, logged_at, level, message) for lines in the log format.

    Lines outside the format (tracebacks, junk) and impossible times are dropped.
    """
    staged = lines.withColumn("_parts", regex_groups("line", LOG_LINE, 9))
    ok = F.col("_parts").isNotNull()
    part = [F.col("_parts")[i] for i in range(9)]
    seconds = part[5].cast("decimal(8,3)") + part[6].cast("decimal(8,3)") / 1000
    ts = F.try_make_timestamp_ntz(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
                                  part[3].cast("int"), part[4].cast("int"), seconds)
    return (staged.where(ok)
            .select(F.col("run_folder").alias("run_id"), "line_id", ts.alias("logged_at"),
                    part[7].alias("level"), part[8].alias("message"))
            .where(F.col("logged_at").isNotNull()))


def run_audit(events: DataFrame) -> DataFrame:
    """One row per run: stage times, first failure, status and duration.

    status is 'failed' when an ERROR line exists, else 'ok' when the run
    logged 'run finished', else 'aborted'. Each run is one group of a
    partial aggregation; repeated lines change nothing.
    """
    stage_aggs = [F.min(F.when(F.col("message").startswith(prefix), F.col("logged_at"))).alias(name)
                  for name, prefix in STAGE_MESSAGES.items()]
    is_error = F.col("level") == "ERROR"
    first_error = F.min_by(F.when(is_error, F.col("message")),
                           F.when(is_error, F.struct("logged_at", "line_id")))
    grouped = events.groupBy("run_id").agg(
        *stage_aggs,
        F.min(F.when(is_error, F.col("logged_at"))).alias("failed_at"),
        first_error.alias("_first_error"),
        F.min("logged_at").alias("_first"),
        F.max("logged_at").alias("_last"),
    )
    status = (F.when(F.col("failed_at").isNotNull(), F.lit("failed"))
              .when(F.col("finished_at").isNotNull(), F.lit("ok"))
              .otherwise(F.lit("aborted")))
    return grouped.select(
        "run_id", "started_at", "extract_at", "transform_at", "load_at", "failed_at",
        F.when(F.col("failed_at").isNotNull(),
               F.regexp_extract("_first_error", r"(\S+) failed", 1)).alias("failed_stage"),
        "finished_at",
        status.alias("status"),
        F.timestamp_diff("MILLISECOND", F.col("_first"), F.col("_last")).cast("long").alias("duration_ms"),
    )


def run_status_by_month(audit: DataFrame) -> DataFrame:
    """Runs per start month (first 7 characters of the run folder) by final status."""
    return (audit.groupBy(F.substring("run_id", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
                 F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
                 F.count(F.when(F.col("status") == "aborted", 1)).alias("aborted")))


# --- The same results in SQL ------------------------------------------------------

_PARTS = "['y', 'mo', 'd', 'h', 'mi', 's', 'ms', 'level', 'message']"
RUN_AUDIT_SQL = f"""
WITH e AS (
  SELECT run_folder AS run_id, line_id, regexp_extract(line, '{LOG_LINE}', {_PARTS}) AS g
  FROM run_log WHERE regexp_full_match(line, '{LOG_LINE}')),
t AS (
  SELECT run_id, line_id,
         try_strptime(g.y || '-' || g.mo || '-' || g.d || ' ' || g.h || ':' || g.mi || ':' || g.s
                      || '.' || g.ms, '%Y-%m-%d %H:%M:%S.%g') AS ts,
         g.level AS level, g.message AS message
  FROM e),
a AS (
  SELECT run_id,
         min(ts) FILTER (WHERE starts_with(message, 'run started')) AS started_at,
         min(ts) FILTER (WHERE starts_with(message, 'extract done')) AS extract_at,
         min(ts) FILTER (WHERE starts_with(message, 'transform done')) AS transform_at,
         min(ts) FILTER (WHERE starts_with(message, 'load done')) AS load_at,
         min(ts) FILTER (WHERE level = 'ERROR') AS failed_at,
         (list(message ORDER BY ts, line_id) FILTER (WHERE level = 'ERROR'))[1] AS first_error,
         min(ts) FILTER (WHERE starts_with(message, 'run finished')) AS finished_at,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM t WHERE ts IS NOT NULL GROUP BY run_id)
SELECT run_id, started_at, extract_at, transform_at, load_at, failed_at,
       CASE WHEN failed_at IS NOT NULL THEN regexp_extract(first_error, '(\\S+) failed', 1) END AS failed_stage,
       finished_at,
       CASE WHEN failed_at IS NOT NULL THEN 'failed' WHEN finished_at IS NOT NULL THEN 'ok'
            ELSE 'aborted' END AS status,
       CAST(date_diff('millisecond', first_ts, last_ts) AS BIGINT) AS duration_ms
FROM a"""
RUN_STATUS_BY_MONTH_SQL = RUN_AUDIT_SQL.replace("\nSELECT run_id, started_at", "\n, audit AS (SELECT run_id, started_at", 1) + """)
SELECT substr(run_id, 1, 7) AS month, count(*) AS runs,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'aborted') AS aborted
FROM audit GROUP BY 1"""
