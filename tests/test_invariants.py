"""Invariants over whole tables: nothing is lost or invented."""

from pyspark.sql import functions as F

from starmart.contracts import SOURCES
from starmart.plans import quality_jobs
from starmart.session import work_folder
from starmart.sources.tables import read_sources


def test_cascade_survivors_and_deleted_make_up_the_input(spark, odd):
    out = work_folder(spark, "test_cascade")
    deleted = quality_jobs.run_cascade_delete_company(spark, odd, company_id=1, out=out)
    gone = {r.table_name: r.n for r in deleted.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name, df in read_sources(spark, odd).items():
        survivors = spark.read.parquet(f"{out}/survivors/{name}")
        key = SOURCES[name].key
        assert survivors.join(deleted.where(F.col("table_name") == name)
                              .select(F.col("row_key").alias(key)), key, "left_semi").count() == 0
        distinct_input = df.select(key).distinct().count()
        assert survivors.select(key).distinct().count() + gone.get(name, 0) == distinct_input


def test_quarantine_clean_and_rejected_make_up_the_input(spark, odd):
    out = work_folder(spark, "test_quarantine")
    clean, rejects = quality_jobs.quarantine_tables(read_sources(spark, odd), out)
    counts = {r.table_name: r.n for r in rejects.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name, df in read_sources(spark, odd).items():
        rows = df.distinct().count() if SOURCES[name].copies else df.count()
        assert clean[name].count() + counts.get(name, 0) == rows
