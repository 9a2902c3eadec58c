"""Jobs that build single warehouse tables and the order-line helpers.

Each ``run_*`` function takes a session and the folder holding the source
tables and returns the table as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import exact_line_total, line_total
from starmart.operators import warehouse as wh
from starmart.plans.star import Star
from starmart.plans.star_sql import STAR_CTES
from starmart.sources.tables import read_table


def run_dim_company(spark: SparkSession, location: str) -> DataFrame:
    return wh.dim_company(read_table(spark, location, "companies"))


def run_dim_customer(spark: SparkSession, location: str) -> DataFrame:
    return wh.dim_customer(read_table(spark, location, "end_customers"))


def run_dim_product(spark: SparkSession, location: str) -> DataFrame:
    return wh.dim_product(read_table(spark, location, "products"))


def run_dim_date(spark: SparkSession, location: str) -> DataFrame:
    return wh.dim_date(read_table(spark, location, "purchase_orders"))


def run_dim_device(spark: SparkSession, location: str) -> DataFrame:
    return wh.dim_device(wh.device_keys(read_table(spark, location, "web_hits")))


def run_dim_lead_from_campaigns(spark: SparkSession, location: str) -> DataFrame:
    return wh.dim_lead_from_campaigns(read_table(spark, location, "campaigns"))


def run_companies_by_role(spark: SparkSession, location: str, role: str = "Supplier") -> DataFrame:
    return wh.companies_by_role(read_table(spark, location, "companies"), role)


def run_fact_orders(spark: SparkSession, location: str) -> DataFrame:
    return Star.from_location(spark, location).fact_orders


def run_fact_order_lines(spark: SparkSession, location: str) -> DataFrame:
    return Star.from_location(spark, location).fact_order_lines


def run_order_lines(spark: SparkSession, location: str) -> DataFrame:
    return wh.order_lines(read_table(spark, location, "order_items"),
                          read_table(spark, location, "purchase_orders"))


def run_order_date_keys(spark: SparkSession, location: str) -> DataFrame:
    orders = read_table(spark, location, "purchase_orders")
    return wh.order_date_keys(orders, wh.dim_date(orders))


def line_totals(items: DataFrame) -> DataFrame:
    """order_item_id, quantity, price and total = quantity * price (overflow fails the job)."""
    return items.select("order_item_id", "quantity", "price", line_total().alias("total"))


def run_line_totals(spark: SparkSession, location: str) -> DataFrame:
    return line_totals(read_table(spark, location, "order_items"))


def run_attribute_devices(spark: SparkSession, location: str) -> DataFrame:
    star = Star.from_location(spark, location, device_link="first_hit")
    return star.fact_orders.select("order_id", "customer_id", "device_id")


def items_with_list_price(lines: DataFrame, price_lists: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line beside the buyer's list price and the product's default price.

    A repeated (company, product) pair in the price lists resolves to its lowest
    price_list_id with one partial aggregation (``min_by``), so a pair repeated
    many times never gathers in one task.
    """
    prices = (price_lists.where(F.col("company_id").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("company_id", "product_id")
              .agg(F.min_by("price", "price_list_id").alias("list_price")))
    return (lines.join(prices, ["company_id", "product_id"], "left")
            .join(products.select("product_id", "default_price"), "product_id", "left")
            .select("order_item_id", "company_id", "product_id", "price", "list_price", "default_price"))


def run_items_with_list_price(spark: SparkSession, location: str) -> DataFrame:
    lines = wh.order_lines(read_table(spark, location, "order_items"),
                           read_table(spark, location, "purchase_orders"))
    return items_with_list_price(lines, read_table(spark, location, "price_lists"),
                                 read_table(spark, location, "products"))


def order_total_reconciliation(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Header total against the exact sum of item totals, per order with items.

    Items are summed per order first (partial aggregation before the shuffle),
    so the join sees one row per order.
    """
    sums = (items.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum(exact_line_total()).cast("decimal(20,2)").alias("items_total")))
    return (orders.select("order_id", F.col("total_amount").alias("header_total"))
            .join(sums, "order_id")
            .select("order_id", "header_total", "items_total",
                    (F.col("header_total") - F.col("items_total")).alias("difference")))


def run_order_total_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return order_total_reconciliation(read_table(spark, location, "order_items"),
                                      read_table(spark, location, "purchase_orders"))


# --- The same tables in SQL -----------------------------------------------------

DIM_COMPANY_SQL = "SELECT company_id, cuit, company_name, company_type FROM companies"
DIM_CUSTOMER_SQL = "SELECT customer_id, full_name, document_number FROM end_customers"
DIM_PRODUCT_SQL = "SELECT product_id, product_name, supplier_id, default_price FROM products"
DIM_DATE_SQL = STAR_CTES + "SELECT date_id, date, month, year FROM dim_date"
DIM_DEVICE_SQL = STAR_CTES + "SELECT device_id, device_type, user_agent FROM dim_device"
DIM_LEAD_FROM_CAMPAIGNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY marketing_id) AS BIGINT) AS lead_id,
       campaign_name AS first_name, campaign_name AS last_name,
       CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS phone_number,
       CAST(company_id AS VARCHAR) AS company_name, CAST(product_id AS VARCHAR) AS lead_source,
       CAST(NULL AS VARCHAR) AS lead_status, conversions AS engagement_score,
       campaign_start_date AS contact_date
FROM campaigns"""
COMPANIES_BY_ROLE_SQL = "SELECT company_id, company_name FROM companies WHERE company_type = 'Supplier'"
FACT_ORDERS_SQL = STAR_CTES + "SELECT * FROM fact_orders"
FACT_ORDER_LINES_SQL = STAR_CTES + "SELECT * FROM fact_order_lines"
ORDER_LINES_SQL = STAR_CTES + "SELECT * FROM order_lines"
ORDER_DATE_KEYS_SQL = STAR_CTES + """
SELECT o.order_id, d.date_id FROM purchase_orders o
JOIN dim_date d ON d.date = CAST(o.order_date AS DATE)"""
LINE_TOTALS_SQL = """
SELECT order_item_id, quantity, price, CAST(quantity * price AS DECIMAL(10,2)) AS total
FROM order_items"""
ATTRIBUTE_DEVICES_SQL = STAR_CTES + "SELECT order_id, customer_id, device_id FROM fact_dev"
ITEMS_WITH_LIST_PRICE_SQL = STAR_CTES + """
, list AS (
  SELECT company_id, product_id, price AS list_price FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, product_id ORDER BY price_list_id) AS rn
    FROM price_lists WHERE company_id IS NOT NULL AND product_id IS NOT NULL) p
  WHERE rn = 1)
SELECT l.order_item_id, l.company_id, l.product_id, l.price, pl.list_price, p.default_price
FROM order_lines l
LEFT JOIN list pl ON pl.company_id = l.company_id AND pl.product_id = l.product_id
LEFT JOIN products p ON p.product_id = l.product_id"""
ORDER_TOTAL_RECONCILIATION_SQL = """
SELECT o.order_id, o.total_amount AS header_total,
       CAST(s.items_total AS DECIMAL(20,2)) AS items_total,
       CAST(o.total_amount - s.items_total AS DECIMAL(21,2)) AS difference
FROM purchase_orders o
JOIN (SELECT order_id, sum(quantity * price) AS items_total FROM order_items
      WHERE order_id IS NOT NULL GROUP BY order_id) s ON s.order_id = o.order_id"""
