"""Visits to the shop's site, and the customers behind access-log requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.keys import keep_first
from starmart.operators.warehouse import distinct_hits
from starmart.session import work_folder
from starmart.sources.tables import read_table
from starmart.sources.weblog import WEBLOG_FILE_INGEST_SQL, ingest_access_log


def _visit_parts(hits: DataFrame, gap) -> DataFrame:
    """Each customer's hits of one day, cut wherever more than ``gap`` lies between two.

    Days keep the hits of a very busy customer in many small groups.
    """
    in_day = Window.partitionBy("customer_id", "day").orderBy("log_time", "weblog_id")
    starts = F.coalesce(F.col("log_time") > F.lag("log_time").over(in_day) + gap, F.lit(True))
    return (hits.withColumn("day", F.to_date("log_time")).withColumn("starts", starts.cast("int"))
            .withColumn("part", F.sum("starts").over(in_day))
            .groupBy("customer_id", "day", "part")
            .agg(F.min("log_time").alias("start"), F.max("log_time").alias("end"), F.count("*").alias("hits"),
                 F.min(F.struct("log_time", "weblog_id", "device_type")).alias("first")))


def _continued_days(parts: DataFrame, gap) -> DataFrame:
    """Days whose first part belongs to a visit of an earlier day, with that visit's start."""
    along = Window.partitionBy("customer_id").orderBy("day")
    days = (parts.groupBy("customer_id", "day")
            .agg(F.min("start").alias("first_start"), F.max("start").alias("last_start"), F.max("end").alias("last_end"))
            .withColumn("continues", F.coalesce(F.col("first_start") <= F.lag("last_end").over(along) + gap, F.lit(False))))
    begun = F.when(~F.col("continues") | (F.col("last_start") > F.col("first_start")), F.col("last_start"))
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("begun", begun).withColumn("since", F.last("begun", ignorenulls=True).over(earlier))
            .where("continues").select("customer_id", "day", F.lit(1).alias("part"), "since"))


def web_visits(hits: DataFrame, orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: customer, first and last hit, hits, device of the first hit, and orders.

    A hit more than ``gap_minutes`` after the customer's previous one starts a new visit.
    Orders count for the visit during which, or at most ``gap_minutes`` after which, they
    were placed; visits lie further apart, so none counts twice. Repeats of a hit count
    once; hits without a customer and orders without a date take no part.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    known = distinct_hits(hits.select("weblog_id", "customer_id", "log_time", "device_type").where("customer_id is not null"))
    parts = _visit_parts(known, gap)
    visits = (parts.join(_continued_days(parts, gap), ["customer_id", "day", "part"], "left")
              .groupBy("customer_id", F.coalesce("since", "start").alias("visit_start"))
              .agg(F.max("end").alias("visit_end"), F.sum("hits").alias("hits"), F.min("first").alias("first")))

    listed = visits.select("customer_id", "visit_start", (F.col("visit_end") + gap).alias("until"),
                           F.explode(F.sequence(F.to_date("visit_start"), F.to_date(F.col("visit_end") + gap))).alias("day"))
    placed = orders.where("order_date is not null").select("customer_id", F.to_date("order_date").alias("day"), "order_date")
    counted = (placed.join(listed, ["customer_id", "day"]).where("order_date between visit_start and until")
               .groupBy("customer_id", "visit_start").agg(F.count("*").alias("orders")))
    return visits.join(counted, ["customer_id", "visit_start"], "left").select(
        "customer_id", "visit_start", "visit_end", "hits", F.col("first.device_type").alias("device_type"),
        F.coalesce("orders", F.lit(0)).alias("orders"))


def run_web_visits(spark: SparkSession, location: str) -> DataFrame:
    return web_visits(read_table(spark, location, "web_hits"), read_table(spark, location, "purchase_orders"))


def customers_by_username(hits: DataFrame) -> DataFrame:
    """(name, customer_id): the customer with most distinct hits under each lower-case username.

    Ties go to the lowest customer_id. Anonymous hits, named ``-`` or nothing, tell nothing.
    """
    named = (hits.where("username <> '-' and customer_id is not null")
             .select("weblog_id", F.lower("username").alias("name"), "customer_id").distinct())
    counted = named.groupBy("name", "customer_id").agg(F.count("*").alias("hits")).withColumn("fewest", -F.col("hits"))
    return keep_first(counted, "name", ["fewest", "customer_id"]).select("name", "customer_id")


def identify_visitors(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Parsed requests with the customer their username stands for, or null.

    Only requests with a username are joined; anonymous ones, often half of all, stay where
    they are. ``requests`` should be stored, as both kinds are read from it.
    """
    kept = requests.select("line_id", "username", "log_time", "device_class")
    named = kept.where("username is not null").withColumn("name", F.lower("username"))
    found = named.join(customers_by_username(hits), "name", "left").drop("name")
    return found.unionByName(kept.where("username is null").withColumn("customer_id", F.lit(None).cast("long")))


def run_identify_log_visitors(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Parse the access log and tie its requests to customers."""
    requests = ingest_access_log(read_table(spark, location, "access_log"), out or work_folder(spark, "weblog_ingest"))
    return identify_visitors(requests, read_table(spark, location, "web_hits"))


# --- The same in SQL ----------------------------------------------------------------

WEB_VISITS_SQL = """
WITH h AS (SELECT DISTINCT weblog_id, customer_id, log_time, device_type FROM web_hits WHERE customer_id IS NOT NULL),
gaps AS (
  SELECT *, CASE WHEN log_time <= lag(log_time) OVER (PARTITION BY customer_id ORDER BY log_time, weblog_id)
                                  + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM h),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY log_time, weblog_id) AS visit FROM gaps),
visits AS (
  SELECT customer_id, min(log_time) AS visit_start, max(log_time) AS visit_end, count(*) AS hits,
         first(device_type ORDER BY log_time, weblog_id) AS device_type
  FROM numbered GROUP BY customer_id, visit)
SELECT v.*, (SELECT count(*) FROM purchase_orders o WHERE o.customer_id = v.customer_id
             AND o.order_date >= v.visit_start AND o.order_date <= v.visit_end + INTERVAL 30 MINUTE) AS orders
FROM visits v"""
IDENTIFY_LOG_VISITORS_SQL = f"""
WITH requests AS ({WEBLOG_FILE_INGEST_SQL}),
names AS (
  SELECT lower(username) AS name, customer_id, count(DISTINCT weblog_id) AS hits
  FROM web_hits WHERE username <> '-' AND customer_id IS NOT NULL GROUP BY 1, 2),
best AS (SELECT * FROM names QUALIFY row_number() OVER (PARTITION BY name ORDER BY hits DESC, customer_id) = 1)
SELECT r.line_id, r.username, r.log_time, r.device_class, b.customer_id
FROM requests r LEFT JOIN best b ON lower(r.username) = b.name"""
