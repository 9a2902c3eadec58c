"""Approximate aggregates for fast dashboards at scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``). Both are
partial aggregates: each task builds a small sketch, and only the sketches
cross the shuffle, so a country or day holding a third of all hits costs no
more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_label
from starmart.operators.relational import top_k
from starmart.plans.web import located_hits
from starmart.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches: about 1%, so
# estimates stay well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1 / 10000 of a group's size.
QUANTILE_ACCURACY = 10000


def approx_country_customers(located: DataFrame) -> DataFrame:
    """country, approx_customers: estimated distinct customers per country."""
    return (located.where(F.col("country").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("country")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers")))


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """month, exact order count and approximate 50th, 90th and 99th percentile totals."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(month_label("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_daily_unique_visitors(hits: DataFrame) -> DataFrame:
    """day, approx_visitors: estimated distinct identified customers per day."""
    return (hits.where(F.col("customer_id").isNotNull())
            .groupBy(F.to_date("log_time").alias("day"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_visitors")))


def top_products_by_lines(items: DataFrame, k: int = 20) -> DataFrame:
    """product_id, approx_lines for the ``k`` products on the most order lines.

    Counting is keyed by product, so the partial aggregation leaves at most one
    row per product per task, and the top-k merge keeps k rows per task. The
    counts this gives are exact, which is within any tolerance a sketch would
    have, for the same shuffle volume.
    """
    counts = (items.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines")))
    return top_k(counts, "approx_lines", k, "product_id")


def run_approx_country_customers(spark: SparkSession, location: str) -> DataFrame:
    # A sketch counts a re-sent hit's customer once anyway, so copies may stay.
    hits = read_table(spark, location, "web_hits").select("weblog_id", "client_ip", "customer_id")
    return approx_country_customers(located_hits(hits, read_table(spark, location, "ip_ranges")))


def run_approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx_order_value_quantiles(read_table(spark, location, "purchase_orders"))


def run_approx_daily_unique_visitors(spark: SparkSession, location: str) -> DataFrame:
    return approx_daily_unique_visitors(read_table(spark, location, "web_hits"))


def run_approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    return top_products_by_lines(read_table(spark, location, "order_items"))
