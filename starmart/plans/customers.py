"""How customers come back, and how far visitors of the web site get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.ingest import run_weblog_file_ingest
from starmart.sources.tables import read_table
from starmart.sources.weblog import WEBLOG_FILE_INGEST_SQL


def customer_retention(orders: DataFrame) -> DataFrame:
    """Share of each month's new customers that order again in later months.

    A customer belongs to the month of their earliest order. Orders without a customer or
    date do not count, and several orders in one month count once.
    """
    number = lambda month: F.year(month) * 12 + F.month(month)
    # One row per customer: at most one array entry for each calendar month.
    months = (orders.where("customer_id is not null and order_date is not null")
              .groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "MM")).alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    active = months.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        (number("month") - number("cohort")).alias("months_since"),
        "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def run_customer_retention(spark: SparkSession, location: str) -> DataFrame:
    return customer_retention(read_table(spark, location, "purchase_orders"))


def checkout_funnel(requests: DataFrame) -> DataFrame:
    """Visitors of each month who reach the catalogue, then the cart, then the checkout.

    A visitor is a client address. Each step must come after the one before it, by time and
    then line; requests that failed (status 400 or more) do not count. Every step keeps
    one row per visitor and month, so a busy visitor's requests are never gathered.
    """
    page = F.substring_index("path", "?", 1)
    step = (F.when((page == "/catalog") | page.startswith("/catalog/"), 1)
            .when(page == "/cart", 2).when(page == "/checkout", 3))
    visitor = ["month", "client_ip"]
    seen = requests.where("status < 400").select(
        F.date_format("log_time", "yyyy-MM").alias("month"), "client_ip", step.alias("step"),
        F.struct("log_time", "line_id").alias("at"))

    def reached(number: int, after: DataFrame | None = None) -> DataFrame:
        rows = seen.where(F.col("step") == number)
        if after is not None:
            rows = rows.join(after, visitor).where(F.col("at") > F.col(f"step_{number - 1}"))
        return rows.groupBy(*visitor).agg(F.min("at").alias(f"step_{number}"))

    catalog = reached(1)
    cart = reached(2, catalog)
    counted = [seen.groupBy(*visitor).agg(F.lit(0).alias("reached")),
               *[rows.select(*visitor, F.lit(n).alias("reached")) for n, rows in enumerate((catalog, cart, reached(3, cart)), 1)]]
    visitors = counted[0]
    for rows in counted[1:]:
        visitors = visitors.unionByName(rows)
    count = lambda n: F.count(F.when(F.col("reached") == n, 1))
    return visitors.groupBy("month").agg(count(0).alias("visitors"), count(1).alias("catalog_visitors"),
                                         count(2).alias("cart_visitors"), count(3).alias("checkout_visitors"))


def run_checkout_funnel(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """The funnel from the access logs at ``location``, which are parsed once into ``out``."""
    return checkout_funnel(run_weblog_file_ingest(spark, location, out))


# --- The same results in SQL ------------------------------------------------------

CUSTOMER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM purchase_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(cohort_size) AS cohort_size, count(*) / CAST(any_value(cohort_size) AS DOUBLE) AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""

CHECKOUT_FUNNEL_SQL = f"""
WITH requests AS ({WEBLOG_FILE_INGEST_SQL}),
seen AS (
  SELECT strftime(log_time, '%Y-%m') AS month, client_ip, string_split(path, '?')[1] AS page,
         row_number() OVER (ORDER BY log_time, line_id) AS place
  FROM requests WHERE status < 400),
per_visitor AS (
  SELECT month, client_ip, min(place) FILTER (WHERE page = '/catalog' OR page LIKE '/catalog/%') AS one FROM seen GROUP BY 1, 2),
carts AS (
  SELECT v.month, v.client_ip, one, min(place) AS two
  FROM per_visitor v LEFT JOIN seen s ON s.month = v.month AND s.client_ip = v.client_ip AND page = '/cart' AND place > one GROUP BY 1, 2, 3),
checkouts AS (
  SELECT v.month, v.client_ip, one, two, min(place) AS three
  FROM carts v LEFT JOIN seen s ON s.month = v.month AND s.client_ip = v.client_ip AND page = '/checkout' AND place > two GROUP BY 1, 2, 3, 4)
SELECT month, count(*) AS visitors, count(one) AS catalog_visitors, count(two) AS cart_visitors, count(three) AS checkout_visitors
FROM checkouts GROUP BY 1"""
