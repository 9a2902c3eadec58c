import heapq

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import apportion, capped_targets, cycled_weights, mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def made_up_documents(spark):
    """Word runs of many lengths over a hot, several small, a null and an empty source."""
    rows = [(i, " ".join(["w"] * (i * 7 % 400)), "hot" if i % 3 else f"s{i % 4}", "clash") for i in range(600)]
    rows += [(900 + i, "a b\x0bc", None, None) for i in range(40)] + [(950, None, "empty", None), (None, "x y", "s1", None)]
    rows += [(960, "same words here", "s2", None)] * 5 + [(970, "long " * 20_000, "s3", None)]
    return spark.createDataFrame(rows, SCHEMA)


def highest_quotients(votes: dict, seats: int) -> dict:
    heap = [(-v, k, 0) for k, v in votes.items() if v > 0]
    heapq.heapify(heap)
    won = dict.fromkeys(votes, 0)
    for _ in range(seats if heap else 0):
        quotient, key, k = heapq.heappop(heap)
        won[key] += 1
        heapq.heappush(heap, (-votes[key] / (2 * k + 3), key, k + 1))
    return won


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1001])
def test_apportionment_equals_dealing_seats_one_by_one(spark, seats):
    votes = {"a": 5000, "b": 3000, "c": 3000, "d": 17, "e": 1, "f": 0, "g": 999}
    rows = spark.createDataFrame(list(votes.items()), "name string, votes long")
    won = {r.name: r.seats for r in apportion(rows, "votes", F.lit(seats), [], "name", "seats").collect()}
    assert won == highest_quotients(votes, seats)


def test_targets_stop_at_the_cap_and_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 5), ("b", 1000, 2), ("c", 990, 1)], "source string, size long, weight int")
    targets = {r.source: r.target for r in capped_targets(sources, 1.5, 2.0).collect()}
    assert targets == pytest.approx({"a": 20, "b": 2980 * 2 / 3, "c": 2980 / 3})


def test_mix_meets_targets_without_overdrawing_documents(spark):
    mixed = mix_sources(made_up_documents(spark), cycled_weights(5, 2, 1), shard_docs=64).cache()
    assert mixed.count() == 648
    assert mixed.where("taken > 2 * size or taken < 0 or extra_words > size").count() == 0
    assert mixed.where("text is null").first().size == 0
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                           F.sum("size").alias("size"), F.first("source_size").alias("total")).collect():
        assert row.total == row["size"]
        assert abs(row.taken - row.target) <= 64 * 4


def test_mix_is_the_same_however_rows_are_partitioned(spark):
    docs = made_up_documents(spark)
    result = lambda d: sorted(map(tuple, mix_sources(d, cycled_weights(5, 2, 1)).select(
        F.coalesce("doc_id", F.lit(-1)), "taken").collect()))
    assert result(docs) == result(docs.repartition(7, "text"))


def test_no_documents_give_no_mix(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), cycled_weights(1)).count() == 0
