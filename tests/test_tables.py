"""Session settings for reading shop tables."""

from starmart.sources.tables import MERGED_SIZE, read_table


def test_merged_partitions_are_small_unless_the_session_says_otherwise(spark, small):
    before = spark.conf.get(MERGED_SIZE, None)
    try:
        spark.conf.unset(MERGED_SIZE)
        read_table(spark, small, "companies")
        assert spark.conf.get(MERGED_SIZE) == "8m"
        spark.conf.set(MERGED_SIZE, "16m")
        read_table(spark, small, "companies")
        assert spark.conf.get(MERGED_SIZE) == "16m"
    finally:
        spark.conf.unset(MERGED_SIZE) if before is None else spark.conf.set(MERGED_SIZE, before)
