"""What became of marketing leads: sales to their companies, and how well scores foretold it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import exact_line_total
from starmart.sources.leads import LEAD_FIELDS_SQL, distinct_leads, parse_lead_lines
from starmart.sources.tables import read_table


def read_leads(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Valid leads of a table of lead sheets, one row per Lead_ID."""
    return distinct_leads(parse_lead_lines(read_table(spark, location, table)))


# --- Sales to the companies of leads ------------------------------------------------

def company_name_key(name: str) -> Column:
    """A company name that compares equal whatever its case, accents, spaces and punctuation; null if nothing is left."""
    letters = F.regexp_replace(name, r"[^\p{L}\p{N}]", "")
    return F.collate(F.when(letters != "", letters), "UNICODE_CI_AI")


def leads_to_sales(leads: DataFrame, companies: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per lead with the company of its name and that company's orders since the contact.

    Orders are summed up by company and day first. Running sums over those days, at most one
    row a day, then answer every contact date, so leads never meet single orders.
    """
    known = (companies.select(company_name_key("company_name").alias("name"), "company_id").where("name is not null")
             .groupBy("name").agg(F.min("company_id").alias("company_id")))
    named = leads.select("source_lead_id", "contact_date", company_name_key("company_name").alias("name"))
    matched = named.join(known, "name", "left").select("source_lead_id", "contact_date", "company_id")

    amounts = items.where("order_id is not null").groupBy("order_id").agg(F.sum(exact_line_total()).alias("amount"))
    days = (orders.where("company_id is not null and order_date is not null")
            .select("order_id", "company_id", F.to_date("order_date").alias("day"))
            .join(amounts, "order_id", "left")
            .groupBy("company_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    asked = (matched.where("company_id is not null").select("company_id", F.col("contact_date").alias("day")).distinct()
             .select("*", F.lit(0).cast("long").alias("n"), F.lit(None).cast("decimal(38,2)").alias("amount")))
    both = days.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    company = Window.partitionBy("company_id")
    onwards = company.orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (both.withColumn("orders", F.sum("n").over(onwards)).withColumn("sales", F.sum("amount").over(onwards))
            .withColumn("ordered_before", F.sum("n").over(company) > F.col("orders"))
            .where("asked").select("company_id", F.col("day").alias("contact_date"), "ordered_before", "orders", "sales"))
    return matched.join(sums, ["company_id", "contact_date"], "left").select(
        "source_lead_id", "contact_date", "company_id", F.coalesce("ordered_before", F.lit(False)).alias("ordered_before"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("sales", F.lit(0)).cast("decimal(20,2)").alias("sales"))


def run_leads_to_sales(spark: SparkSession, location: str) -> DataFrame:
    """Current and past leads; one found in both counts as in the current sheets."""
    current, past = (read_leads(spark, location, t) for t in ("lead_lines", "lead_history"))
    leads = current.unionByName(past.join(current, "source_lead_id", "left_anti"))
    return leads_to_sales(leads, *(read_table(spark, location, t) for t in ("companies", "purchase_orders", "order_items")))


# --- Backtest of lead scores ---------------------------------------------------------

def _evidence() -> dict[str, Column]:
    """What the chance of converting is estimated from; each value has its own conversion rate."""
    return {"source": F.coalesce("lead_source", F.lit("")),
            "engagement": F.coalesce(F.floor(F.col("engagement_score") / 10).cast("string"), F.lit("")),
            "company_form": F.lower(F.regexp_extract(F.coalesce("company_name", F.lit("")), r"(\S+)\s*$", 1)),
            "weekday": F.dayofweek("contact_date").cast("string")}


def lead_scoring_backtest(leads: DataFrame, since: str = "2023-03-01", strength: float = 20.0) -> DataFrame:
    """Chance of converting of each lead contacted from ``since`` on, learned from earlier months only.

    A naive Bayes model whose counts are running sums over months: every month gets the
    model of the months before it in one pass. Rates are smoothed with ``strength`` leads
    of the average rate. Without earlier leads the chance is a half.
    """
    rows = leads.select("source_lead_id", "contact_date", F.trunc("contact_date", "MM").alias("month"),
                        F.coalesce(F.col("lead_status") == "Converted", F.lit(False)).alias("converted"),
                        *[value.alias(name) for name, value in _evidence().items()], F.lit("").alias("all"))

    def before(name: str) -> DataFrame:
        """Converted and other leads of earlier months by value, for each month in which the value occurs."""
        earlier = Window.partitionBy(name).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        counts = rows.groupBy(name, "month").agg(F.count_if("converted").alias("yes"), F.count_if(~F.col("converted")).alias("no"))
        return counts.select(name, "month", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("yes", "no")])

    share = (F.col("yes") + 1) / (F.col("yes") + F.col("no") + 2)
    overall = before("all").select("month", share.alias("share"))
    scored = rows.where(F.col("contact_date") >= F.lit(since).cast("date")).join(overall, "month")
    odds = F.log(F.col("share") / (1 - F.col("share")))
    total = odds
    for name in _evidence():
        weight = F.log((F.col("yes") + strength * F.col("share")) / (F.col("no") + strength * (1 - F.col("share")))) - odds
        scored = scored.join(before(name).join(overall, "month").select(name, "month", weight.alias(f"{name}_weight")), [name, "month"])
        total = total + F.col(f"{name}_weight")
    return scored.select("source_lead_id", "contact_date", (1 / (1 + F.exp(-total))).alias("probability"), "converted")


def run_lead_scoring_backtest(spark: SparkSession, location: str) -> DataFrame:
    return lead_scoring_backtest(read_leads(spark, location, "lead_history"))


# --- The same result in SQL -----------------------------------------------------------

_NAME = r"nullif(strip_accents(lower(regexp_replace(company_name, '[^\p{L}\p{N}]', '', 'g'))), '')"
LEADS_TO_SALES_SQL = f"""
WITH current_leads AS ({LEAD_FIELDS_SQL} SELECT * FROM leads),
past_leads AS ({LEAD_FIELDS_SQL.replace("FROM lead_lines", "FROM lead_history")} SELECT * FROM leads),
all_leads AS (
  SELECT * FROM current_leads UNION ALL
  SELECT * FROM past_leads WHERE source_lead_id NOT IN (SELECT source_lead_id FROM current_leads)),
known AS (SELECT {_NAME} AS name, min(company_id) AS company_id FROM companies GROUP BY 1),
matched AS (SELECT source_lead_id, contact_date, k.company_id FROM all_leads LEFT JOIN known k ON {_NAME} = k.name),
amounts AS (SELECT order_id, sum(quantity * price) AS amount FROM order_items GROUP BY 1),
dated AS (
  SELECT company_id, CAST(order_date AS DATE) AS day, count(*) AS n, sum(amount) AS amount
  FROM purchase_orders LEFT JOIN amounts USING (order_id) WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT source_lead_id, contact_date, m.company_id, coalesce(bool_or(day < contact_date), false) AS ordered_before,
       CAST(coalesce(sum(n) FILTER (WHERE day >= contact_date), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(amount) FILTER (WHERE day >= contact_date), 0) AS DECIMAL(20,2)) AS sales
FROM matched m LEFT JOIN dated d ON d.company_id = m.company_id GROUP BY 1, 2, 3"""
