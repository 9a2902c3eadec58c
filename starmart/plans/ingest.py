"""Ingest jobs for raw text: access logs, lead sheets and job run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import work_folder
from starmart.sources import leads, runlog, weblog
from starmart.sources.tables import read_table


def run_weblog_file_ingest(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Parse the access-log lines; writes requests and rejects, returns the requests."""
    out = out or work_folder(spark, "weblog_ingest")
    return weblog.ingest_access_log(read_table(spark, location, "access_log"), out)


def run_lead_sheet_ingest(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Parse the lead sheets; writes the lead dimension and rejects, returns the dimension."""
    out = out or work_folder(spark, "lead_ingest")
    return leads.ingest_lead_lines(read_table(spark, location, "lead_lines"), out)


def run_lead_funnel_by_source(spark: SparkSession, location: str) -> DataFrame:
    return leads.lead_funnel_by_source(run_lead_sheet_ingest(spark, location))


def audit_from_logs(lines: DataFrame, audit_table: str) -> DataFrame:
    """Append one audit row per run found in ``lines`` to ``audit_table``; return them."""
    audit = runlog.run_audit(runlog.parse_run_log(lines))
    audit.write.mode("append").parquet(audit_table)
    return audit


def run_run_audit(spark: SparkSession, location: str, audit_table: str | None = None) -> DataFrame:
    """Audit rows for every run in the job logs, appended to the run audit table."""
    audit_table = audit_table or work_folder(spark, "run_audit")
    return audit_from_logs(read_table(spark, location, "run_log"), audit_table)


def run_run_status_by_month(spark: SparkSession, location: str) -> DataFrame:
    return runlog.run_status_by_month(
        runlog.run_audit(runlog.parse_run_log(read_table(spark, location, "run_log"))))
