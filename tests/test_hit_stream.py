"""Streaming jobs on made-up hits."""

import datetime as dt

from starmart.contracts import WEB_HITS
from starmart.streaming import jobs


def made_up_hit(i, day):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return i, "10.0.0.1", f"user{i}", at, "Desktop", "agent", None, 1, at, at


def test_hits_that_arrive_out_of_order_are_kept_and_copies_dropped(spark, tmp_path):
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "out", "checkpoint"))
    for rows in ([(1, 200), (2, 3), (1, 200)], [(3, 1), (2, 3), (1, 200), (4, 100)]):
        spark.createDataFrame([made_up_hit(*r) for r in rows], WEB_HITS.schema).write.mode("append").parquet(source)
        found = jobs.stream_hits_dedup(spark, source, out, checkpoint)
    assert sorted(r.weblog_id for r in found.collect()) == [1, 2, 3, 4]
