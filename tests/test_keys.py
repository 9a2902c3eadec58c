"""Dense keys and first-row selection against plain Python."""

import random

from starmart.operators.keys import keep_first, surrogate_keys


def test_dense_keys_follow_sort_order_across_partitions(spark):
    rng = random.Random(7)
    values = rng.sample(range(-10**12, 10**12), 5000)
    df = spark.createDataFrame([(v, str(v)) for v in values], "k long, s string").repartition(13)
    keyed = {r.k: r.key for r in surrogate_keys(df, "key", "k", partitions=7).collect()}
    assert [keyed[v] for v in sorted(values)] == list(range(1, len(values) + 1))


def test_dense_keys_on_text_and_empty_input(spark):
    words = ["b", "a", "c", "aa", "B", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    keyed = {r.w: r.key for r in surrogate_keys(df, "key", "w").collect()}
    assert [keyed[w] for w in sorted(words)] == list(range(1, len(words) + 1))
    assert surrogate_keys(df.limit(0), "key", "w").count() == 0


def test_dense_keys_of_skewed_ids(spark):
    values = [*range(3000), *(10**15 + 7 * i for i in range(500)), -(2**62), 2**62]
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(5)
    keyed = surrogate_keys(df, "key", "k", partitions=16)
    assert {r.k: r.key for r in keyed.collect()} == {v: i for i, v in enumerate(sorted(values), 1)}


def test_keep_first_takes_lowest(spark):
    rows = [(1, 5, "x"), (1, 3, "y"), (2, 9, "z"), (1, 4, "w"), (None, 1, "n"), (None, 2, "m")]
    df = spark.createDataFrame(rows, "g long, o long, v string")
    got = sorted((r.g, r.v) for r in keep_first(df, "g", "o").collect() if r.g is not None)
    assert got == [(1, "y"), (2, "z")]
