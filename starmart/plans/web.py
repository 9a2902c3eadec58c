"""Web-log analytics: device classes, countries, traffic and visitor profiles.

All of them work on distinct hits: a re-sent copy of a hit (same weblog_id,
same values) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.devices import device_class
from starmart.operators import warehouse as wh
from starmart.operators.ranges import locate_ips
from starmart.plans import reports
from starmart.plans.star import Star
from starmart.plans.star_sql import STAR_CTES
from starmart.sources.tables import read_table


def _hits(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """Distinct hits with their id and the named columns; only those are read and shuffled."""
    hits = read_table(spark, location, "web_hits")
    return wh.distinct_hits(hits.select("weblog_id", *columns) if columns else hits)


def located_hits(hits: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Distinct hits with their customer and the country of their IPv4 address."""
    return locate_ips(hits, ip_ranges, keep=("customer_id",))


def located_hits_from(spark: SparkSession, location: str) -> DataFrame:
    """Distinct hits at ``location`` with customer and country."""
    hits = _hits(spark, location, "client_ip", "customer_id")
    return located_hits(hits, read_table(spark, location, "ip_ranges"))


def run_locate_ips(spark: SparkSession, location: str) -> DataFrame:
    hits = _hits(spark, location, "client_ip")
    return locate_ips(hits, read_table(spark, location, "ip_ranges"))


def run_login_country_ranking(spark: SparkSession, location: str) -> DataFrame:
    return reports.login_country_ranking(located_hits_from(spark, location))


def run_top_country_products(spark: SparkSession, location: str, k: int = 1) -> DataFrame:
    star = Star.from_location(spark, location)
    located = located_hits_from(spark, location)
    return reports.top_country_products(located, star.fact_orders, star.t["products"], k)


def run_device_catalog(spark: SparkSession, location: str) -> DataFrame:
    return wh.device_catalog(read_table(spark, location, "web_hits"))


def orders_by_catalogued_device(fact: DataFrame, hits: DataFrame) -> DataFrame:
    """Orders per device of the catalogue; an order has the device of its customer's first hit.

    Orders are counted per customer before they meet devices, so a customer with very many
    orders is one row. Orders without a customer, or whose customer has no hits, drop out.
    """
    catalog = wh.device_catalog(hits)
    device = F.struct("device_type", "user_agent")
    first = (hits.where("customer_id is not null").groupBy("customer_id")
             .agg(F.min(F.struct("weblog_id", device.alias("device"))).alias("hit")))
    orders = fact.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    used = (orders.join(first, "customer_id").groupBy("hit.device.device_type", "hit.device.user_agent")
            .agg(F.sum("n").alias("usage_count")))
    return (catalog.join(used, ["device_type", "user_agent"])
            .select("device_key", "device_type", "user_agent", "usage_count"))


def run_orders_by_catalogued_device(spark: SparkSession, location: str) -> DataFrame:
    star = Star.from_location(spark, location)
    return orders_by_catalogued_device(star.fact_orders_plain, star.t["web_hits"])


def classify_devices(hits: DataFrame) -> DataFrame:
    """weblog_id, user_agent, the rule-based device_class and the source's own label."""
    return hits.select("weblog_id", "user_agent", device_class("user_agent").alias("device_class"),
                       F.col("device_type").alias("source_label"))


def run_classify_devices(spark: SparkSession, location: str) -> DataFrame:
    return classify_devices(_hits(spark, location, "user_agent", "device_type"))


def hits_by_device_type(hits: DataFrame) -> DataFrame:
    """device_type as stored, its hits and distinct customers."""
    return (hits.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("customer_id").alias("customers")))


def run_hits_by_device_type(spark: SparkSession, location: str) -> DataFrame:
    return hits_by_device_type(_hits(spark, location, "device_type", "customer_id"))


def customer_hit_profile(hits: DataFrame) -> DataFrame:
    """Per identified customer: hits, first and last visit, device labels, anonymous hits."""
    return (hits.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.min("log_time").alias("first_hit_at"),
                 F.max("log_time").alias("last_hit_at"),
                 F.countDistinct("device_type").alias("device_types"),
                 F.count(F.when(F.col("username") == "-", 1)).alias("anonymous_hits")))


def run_customer_hit_profile(spark: SparkSession, location: str) -> DataFrame:
    return customer_hit_profile(
        _hits(spark, location, "customer_id", "log_time", "device_type", "username"))


def hourly_traffic_by_device(hits: DataFrame) -> DataFrame:
    """Hits and distinct customers per (hour, device class)."""
    return (hits.groupBy(F.date_trunc("hour", "log_time").cast("timestamp_ntz").alias("hour"),
                         device_class("user_agent").alias("device_class"))
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("customer_id").alias("customers")))


def run_hourly_traffic_by_device(spark: SparkSession, location: str) -> DataFrame:
    return hourly_traffic_by_device(_hits(spark, location, "log_time", "user_agent", "customer_id"))


def device_label_agreement(hits: DataFrame) -> DataFrame:
    """How often the source's label equals the rule-based class, per label pair."""
    return (hits.groupBy(F.col("device_type").alias("source_label"),
                         device_class("user_agent").alias("device_class"))
            .agg(F.count(F.lit(1)).alias("hits"))
            .withColumn("agrees", F.coalesce(F.col("source_label") == F.col("device_class"),
                                             F.lit(False))))


def run_device_label_agreement(spark: SparkSession, location: str) -> DataFrame:
    return device_label_agreement(_hits(spark, location, "device_type", "user_agent"))


# --- The same results in SQL ----------------------------------------------------

_CLASS_SQL = """CASE WHEN contains(user_agent, 'iPad')
          OR (contains(user_agent, 'Android') AND NOT contains(user_agent, 'Mobile')) THEN 'Tablet'
     WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPod')
          OR contains(user_agent, 'Mobile') THEN 'Mobile'
     ELSE 'Desktop' END"""
LOCATE_IPS_SQL = STAR_CTES + "SELECT weblog_id, client_ip, ip_number, country FROM located"
DEVICE_CATALOG_SQL = """
WITH hits AS (SELECT DISTINCT * FROM web_hits)
SELECT CAST(row_number() OVER (ORDER BY first_weblog_id) AS BIGINT) AS device_key,
       device_type, user_agent, first_weblog_id, hit_count
FROM (SELECT device_type, user_agent, min(weblog_id) AS first_weblog_id, count(*) AS hit_count
      FROM hits GROUP BY device_type, user_agent) p"""
ORDERS_BY_CATALOGUED_DEVICE_SQL = STAR_CTES + f""", catalog AS ({DEVICE_CATALOG_SQL})
SELECT device_key, c.device_type, c.user_agent, count(*) AS usage_count
FROM fact_dev f JOIN dim_device d ON f.device_id = d.device_id
JOIN catalog c ON c.device_type = d.device_type AND c.user_agent = d.user_agent GROUP BY 1, 2, 3"""
CLASSIFY_DEVICES_SQL = f"""
SELECT DISTINCT weblog_id, user_agent, {_CLASS_SQL} AS device_class, device_type AS source_label
FROM web_hits"""
HITS_BY_DEVICE_TYPE_SQL = """
WITH hits AS (SELECT DISTINCT * FROM web_hits)
SELECT device_type, count(*) AS hits, count(DISTINCT customer_id) AS customers
FROM hits GROUP BY device_type"""
CUSTOMER_HIT_PROFILE_SQL = """
WITH hits AS (SELECT DISTINCT * FROM web_hits)
SELECT customer_id, count(*) AS hits, min(log_time) AS first_hit_at, max(log_time) AS last_hit_at,
       count(DISTINCT device_type) AS device_types,
       count(*) FILTER (WHERE username = '-') AS anonymous_hits
FROM hits WHERE customer_id IS NOT NULL GROUP BY customer_id"""
HOURLY_TRAFFIC_BY_DEVICE_SQL = f"""
WITH hits AS (SELECT DISTINCT * FROM web_hits)
SELECT date_trunc('hour', log_time) AS hour, {_CLASS_SQL} AS device_class,
       count(*) AS hits, count(DISTINCT customer_id) AS customers
FROM hits GROUP BY 1, 2"""
DEVICE_LABEL_AGREEMENT_SQL = f"""
WITH hits AS (SELECT DISTINCT * FROM web_hits)
SELECT source_label, device_class, count(*) AS hits,
       coalesce(source_label = device_class, false) AS agrees
FROM (SELECT device_type AS source_label, {_CLASS_SQL} AS device_class FROM hits) h
GROUP BY 1, 2"""
