"""Raw hits appended batch by batch, with retries."""

from starmart.contracts import WEB_HITS
from starmart.plans.incremental import append_batches, read_appended
from starmart.session import work_folder
from starmart.sources.tables import read_table


def test_retries_add_nothing(spark, small):
    path = work_folder(spark, "test_appends")
    hits = read_table(spark, small, "web_hits")
    batches = {"a": hits.where("weblog_id % 2 = 0"), "b": hits.where("weblog_id % 2 = 1").select(*reversed(hits.columns))}
    assert read_appended(spark, path, WEB_HITS).isEmpty()
    # Made up for the test: an append that stopped half way leaves files but no mark of success.
    batches["b"].limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/data/batch=b")
    assert read_appended(spark, path, WEB_HITS).isEmpty()
    assert append_batches(spark, batches, path, WEB_HITS) == ["a", "b"]
    assert append_batches(spark, batches, path, WEB_HITS) == []
    stored = read_appended(spark, path, WEB_HITS)
    assert stored.exceptAll(hits).isEmpty() and hits.exceptAll(stored).isEmpty()
