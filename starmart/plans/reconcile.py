"""What became of every source row in a refresh, and how much money each group carries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import EXTRACTED, SOURCES
from starmart.functions.money import exact_line_total
from starmart.operators.quarantine import flagged_schema
from starmart.plans.refresh import Run, is_published, new_run, read_extract, read_warehouse_of, run_etl, validate
from starmart.session import work_folder

# Where a source table's rows get their own warehouse rows, and the key both share. Leads and
# devices have keys of their own; every clean row has one there.
OWN_ROWS = {"companies": ("dim_company", "company_id"), "end_customers": ("dim_customer", "customer_id"),
            "products": ("dim_product", "product_id"), "purchase_orders": ("fact_orders", "order_id"),
            "campaigns": ("dim_lead", None), "web_hits": ("dim_device", None)}
MONEY = "decimal(38,2)"


def _money(name: str):
    return {"purchase_orders": F.col("total_amount"), "order_items": exact_line_total()}.get(name, F.lit(None)).cast(MONEY)


def _published_items(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Clean order items as (published, n, amount): the fact carries the first item of its orders."""
    amount = _money("order_items")
    orders = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("all"), F.sum(amount).alias("total"),
                                           F.min_by(amount, "order_item_id").alias("first"))
    joined = orders.join(fact.select("order_id", F.lit(1).alias("own")), "order_id", "left")
    own = F.coalesce("own", F.lit(0))
    groups = F.array(F.struct(F.lit(True).alias("published"), own.alias("n"), F.when(own == 1, F.col("first")).alias("amount")),
                     F.struct(F.lit(False).alias("published"), (F.col("all") - own).alias("n"),
                              (F.col("total") - F.when(own == 1, F.col("first")).otherwise(0)).alias("amount")))
    return joined.select(F.inline(groups))


def reconcile(spark: SparkSession, run: Run) -> DataFrame:
    """One row per source table and outcome of its rows: row_count and, for orders and items, their amount.

    A row is ``repeated`` (a hit sent again), ``rejected`` by the checks, ``published`` when
    it has a warehouse row of its own, or else ``left_out``. Reads what the run stored.
    """
    extract = read_extract(spark, run)
    validate(spark, run)
    star = read_warehouse_of(spark, run) if is_published(spark, run) else None
    parts = []
    for name in EXTRACTED:
        flagged = spark.read.schema(flagged_schema(SOURCES[name])).parquet(run.path("validate", name))
        rejected = flagged.where("outcome = 'rejected'").select(F.lit("rejected").alias("outcome"), F.lit(1).alias("n"), _money(name).alias("amount"))
        clean = flagged.where("outcome = 'clean'")
        if star is None:
            judged = clean.select(F.lit(False).alias("published"), F.lit(1).alias("n"), _money(name).alias("amount"))
        elif name == "order_items":
            judged = _published_items(clean, star["fact_orders"])
        else:
            table, key = OWN_ROWS[name]
            rows = clean.select(*([key] if key else []), F.lit(1).alias("n"), _money(name).alias("amount"))
            if key:
                rows = rows.join(star[table].select(key, F.lit(True).alias("own")), key, "left")
            own = F.coalesce("own", F.lit(False)) if key else F.lit(True)
            judged = rows.select(own.alias("published"), "n", "amount")
        outcome = F.when(F.col("published"), "published").otherwise("left_out")
        groups = [rejected, judged.select(outcome.alias("outcome"), "n", "amount")]
        if SOURCES[name].copies:
            sent = extract[name].groupBy(SOURCES[name].key).agg((F.count(F.lit(1)) - 1).alias("n"))
            groups.append(sent.select(F.lit("repeated").alias("outcome"), "n", F.lit(None).cast(MONEY).alias("amount")))
        parts.append(reduce(DataFrame.unionByName, groups).groupBy("outcome")
                     .agg(F.sum("n").cast("long").alias("row_count"), F.sum("amount").cast(MONEY).alias("amount"))
                     .where("row_count > 0").select(F.lit(name).alias("table_name"), "outcome", "row_count", "amount"))
    return reduce(DataFrame.unionByName, parts)


def run_refresh_reconciliation(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Refresh the warehouse, then account for every row of the seven source tables."""
    run = new_run(target or work_folder(spark, "warehouse"))
    run_etl(spark, location, run.target, run.run_id)
    return reconcile(spark, run)
