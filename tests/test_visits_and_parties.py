"""Visits, visitors, merged parties and shared baskets, against SQL and on made-up odd rows."""

import datetime as dt

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from starmart.contracts import SOURCES
from starmart.plans import baskets, parties, visits
from starmart.session import work_folder

JOBS = [(visits.run_web_visits, visits.WEB_VISITS_SQL), (visits.run_identify_log_visitors, visits.IDENTIFY_LOG_VISITORS_SQL),
        (parties.run_merge_duplicate_parties, parties.MERGE_DUPLICATE_PARTIES_SQL),
        (baskets.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_same_as_sql(spark, request, folder, job, sql):
    location = request.getfixturevalue(folder)
    assert assert_same(job(spark, location), location, sql) > 0 or folder == "small"  # few rows, no party twice


def test_visits_that_span_days(spark):
    # Made-up hits: a visit over two midnights, one that ends exactly 30 minutes after a hit, and repeats.
    start = dt.datetime(2024, 1, 1, 23, 40)
    times = [start + dt.timedelta(minutes=25 * i) for i in range(62)] + [start + dt.timedelta(days=3), start + dt.timedelta(days=3, minutes=30),
                                                                          start + dt.timedelta(days=3, minutes=60, seconds=1)]
    rows = [(i, 7, t, f"d{i}") for i, t in enumerate(times)]
    hits = spark.createDataFrame(rows + rows[:5], "weblog_id long, customer_id long, log_time timestamp_ntz, device_type string")
    last = times[61]
    orders = spark.createDataFrame([(7, last + dt.timedelta(minutes=30)), (7, last + dt.timedelta(minutes=31)), (7, None), (None, last), (7, start)],
                                   "customer_id long, order_date timestamp_ntz")
    found = visits.web_visits(hits, orders).orderBy("visit_start").collect()
    assert [tuple(r) for r in found] == [(7, start, last, 62, "d0", 2), (7, times[62], times[63], 2, "d62", 0), (7, times[64], times[64], 1, "d64", 0)]


def test_no_reference_names_a_dropped_party(spark, odd):
    out = work_folder(spark, "test_parties")
    report = parties.run_merge_duplicate_parties(spark, odd, out)
    assert report.count()
    for parent in parties.IDENTITY:
        gone = report.where(F.col("table_name") == parent).select(F.col("dropped_id").alias("id"))
        for name, column in [(parent, SOURCES[parent].key), *parties._references(parent)]:
            merged = spark.read.parquet(f"{out}/merged/{name}")
            assert merged.join(gone, F.col(column) == F.col("id"), "left_semi").isEmpty(), (name, column)
