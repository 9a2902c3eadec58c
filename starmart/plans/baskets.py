"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.warehouse import order_lines
from starmart.sources.tables import read_table


def products_bought_together(lines: DataFrame) -> DataFrame:
    """One row per pair of products that share a basket, and how their sharing compares with chance.

    A basket is the set of products of one order. Pairs are formed by joining the baskets
    with themselves on the order, so only within a basket. ``lift`` is the pairs' number
    over what independent products would give.
    """
    baskets = lines.where("product_id is not null").select("order_id", "product_id").distinct()
    one, other = (baskets.withColumnRenamed("product_id", p) for p in ("product_a", "product_b"))
    pairs = (one.join(other, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    counts = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    total = baskets.agg(F.countDistinct("order_id").cast("double")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def run_products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    return products_bought_together(order_lines(read_table(spark, location, "order_items"),
                                                read_table(spark, location, "purchase_orders")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id
  WHERE i.product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b"""
