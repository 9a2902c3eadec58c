"""Quarantine with repeated keys, and rejected rows judged again after a later load."""

import pytest
from pyspark.sql import functions as F
from test_dirty_inputs import _tables

from starmart.operators.quarantine import quarantine
from starmart.plans.quality_jobs import run_quarantine_replay, run_source_quarantine
from starmart.session import work_folder
from starmart.sources.sinks import write_and_read


def test_repeated_keys_keep_the_first_row_and_its_children(spark):
    tables = _tables(spark)
    # Made up for the test: order 1 comes twice more, later than at first.
    again = tables["purchase_orders"].where("order_id = 1").withColumn("created_at", F.col("created_at") + F.expr("interval 1 day"))
    clean, rejects = quarantine(tables)
    before = {name: df.count() for name, df in clean.items()}
    clean, doubled = quarantine(tables | {"purchase_orders": tables["purchase_orders"].unionByName(again).unionByName(again)})
    assert {name: df.count() for name, df in clean.items()} == before
    extra = doubled.exceptAll(rejects).collect()
    assert [(r.table_name, r.row_key) for r in extra] == [("purchase_orders", 1)] * 2
    assert all("unique:order_id" in r.reasons for r in extra)


def test_hits_of_one_key_repeat_only_if_they_differ(spark, tmp_path):
    tables = _tables(spark)
    hits = tables["web_hits"].where("weblog_id is not null").limit(1).localCheckpoint()
    # Made up for the test: the hit comes again as it is, and once with another username.
    rows = hits.unionByName(hits)
    repeats = lambda df: quarantine(tables | {"web_hits": df})[1].where("table_name = 'web_hits' and array_contains(reasons, 'unique:weblog_id')").count()
    assert repeats(rows) == 0 and repeats(rows.unionByName(hits.withColumn("username", F.lit("someone else")))) == 1
    assert all(f.endswith(".zstd.parquet") for f in write_and_read(rows, f"{tmp_path}/hits").inputFiles())


@pytest.mark.parametrize("cutoff", ["2024-06-01 00:00:00", "2023-01-01 00:00:00"])
def test_replay_equals_a_quarantine_of_all_rows(spark, small, cutoff):
    out = work_folder(spark, "test_replay")
    replay = run_quarantine_replay(spark, small, cutoff, out).cache()
    whole = run_source_quarantine(spark, small)
    assert spark.read.parquet(f"{out}/first/rejects").count() == replay.count()
    expected = replay.join(whole, ["table_name", "row_key"], "left").select(
        "table_name", "row_key", F.coalesce("reasons", F.array().cast("array<string>")).alias("remaining_reasons"))
    assert replay.select(*expected.columns).exceptAll(expected).isEmpty()
    assert not replay.where("released").isEmpty()
    assert replay.where("released <> (size(remaining_reasons) = 0)").isEmpty()
