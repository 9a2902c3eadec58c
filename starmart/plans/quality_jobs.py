"""Data-quality jobs: constraint reports, warehouse checks, cascade deletes, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import SOURCES, WAREHOUSE
from starmart.operators import quality as q
from starmart.operators.cascade import cascade_delete
from starmart.operators.quarantine import flagged_schema, judge_again, quarantine
from starmart.plans.concurrency import run_all
from starmart.plans.star import Star
from starmart.plans.star_sql import STAR_CTES
from starmart.session import work_folder
from starmart.sources.sinks import write_and_read, write_table
from starmart.sources.tables import read_sources


def run_check_not_null(spark: SparkSession, location: str) -> DataFrame:
    return q.check_not_null(read_sources(spark, location))


def run_check_unique(spark: SparkSession, location: str) -> DataFrame:
    return q.check_unique(read_sources(spark, location))


def run_check_references(spark: SparkSession, location: str) -> DataFrame:
    return q.check_references(read_sources(spark, location))


def run_check_domain(spark: SparkSession, location: str) -> DataFrame:
    return q.check_domain(read_sources(spark, location, ["companies"]))


def run_check_types(spark: SparkSession, location: str) -> DataFrame:
    return q.check_types(read_sources(spark, location))


def run_check_business_rules(spark: SparkSession, location: str) -> DataFrame:
    return q.check_business_rules(read_sources(spark, location))


STAR_CHECKED = ("dim_company", "dim_customer", "dim_product", "dim_date", "dim_device", "fact_orders")


def warehouse_integrity_check(star: dict) -> DataFrame:
    """Warehouse constraints over the built star (dimensions and the order fact)."""
    contracts = {n: WAREHOUSE[n] for n in STAR_CHECKED if n in star}
    return q.check_warehouse(star, contracts)


def run_warehouse_integrity_check(spark: SparkSession, location: str) -> DataFrame:
    star = Star.from_location(spark, location, device_link="first_hit")
    return warehouse_integrity_check({n: getattr(star, n) for n in STAR_CHECKED})


def run_cascade_delete_company(spark: SparkSession, location: str, company_id: int = 1,
                               out: str | None = None) -> DataFrame:
    """Delete a company and its dependants; writes survivors and returns the deleted rows."""
    out = out or work_folder(spark, "cascade_delete")
    tables = read_sources(spark, location)
    keys = spark.range(1).select(F.lit(company_id).cast("long").alias("company_id"))

    def materialize(name, df):
        return write_and_read(df, f"{out}/deleted/{name}")

    deleted, survivors = cascade_delete(tables, "companies", keys, materialize=materialize)
    for name, df in survivors.items():
        write_table(df, f"{out}/survivors/{name}")
    return deleted


def _flagged_writer(spark: SparkSession, out: str, contracts: dict = SOURCES):
    """A function that writes a table's flagged rows, partitioned by outcome, and scans them."""

    def materialize(name, flagged):
        path = f"{out}/{name}"
        flagged.write.mode("overwrite").option("compression", "zstd").partitionBy("outcome").parquet(path)
        return spark.read.schema(flagged_schema(contracts[name])).parquet(path)

    return materialize


def quarantine_tables(tables: dict, out: str, contracts: dict = SOURCES) -> tuple:
    """Quarantine ``tables`` into ``out``; return (clean tables, rejects).

    Each table is written once, partitioned by outcome:
    ``out/<table>/outcome=clean`` is its clean copy and
    ``out/<table>/outcome=rejected`` its rejected rows with their reasons.
    ``out/rejects`` lists the rejected rows of all tables.
    """
    spark = next(iter(tables.values())).sparkSession
    clean, rejects = quarantine(tables, contracts, materialize=_flagged_writer(spark, out, contracts), run_level=run_all)
    return clean, write_and_read(rejects, f"{out}/rejects")


def run_source_quarantine(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Quarantine the eight source tables; writes clean copies and rejects, returns the rejects."""
    out = out or work_folder(spark, "quarantine")
    _, rejects = quarantine_tables(read_sources(spark, location), out)
    return rejects


def run_quarantine_replay(spark: SparkSession, location: str, cutoff: str = "2024-06-01 00:00:00",
                          out: str | None = None) -> DataFrame:
    """Quarantine the rows created before ``cutoff``, then judge the rejected ones among all rows.

    Rows judged the second time are written under ``out/again``, released ones as clean and
    the others with the reasons they have now. Returns both lists of reasons for each row
    rejected at first.
    """
    out = out or work_folder(spark, "quarantine_replay")
    tables = read_sources(spark, location)
    early = F.coalesce(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    quarantine_tables({name: df.where(early) for name, df in tables.items()}, f"{out}/first")
    first = {name: spark.read.schema(flagged_schema(SOURCES[name])).parquet(f"{out}/first/{name}") for name in tables}
    _, verdicts = judge_again(first, {name: df.where(~early) for name, df in tables.items()}, _flagged_writer(spark, f"{out}/again"))
    return verdicts.withColumn("released", F.size("remaining_reasons") == 0)


# --- The same reports in SQL, generated from the contracts -------------------------

def _not_null_sql() -> str:
    parts = []
    for name, c in SOURCES.items():
        for col in [c.key, *c.required]:
            parts.append(f"SELECT '{name}' AS table_name, 'not_null:{col}' AS rule, "
                         f"CAST({c.key} AS VARCHAR) AS row_key FROM {name} WHERE {col} IS NULL")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) v"


def _unique_sql() -> str:
    parts = []
    for name, c in SOURCES.items():
        for cols in [(c.key,)] + [tuple(u) for u in c.uniques]:
            key = " || '|' || ".join(f"CAST({x} AS VARCHAR)" for x in cols)
            nonnull = " AND ".join(f"{x} IS NOT NULL" for x in cols)
            parts.append(f"SELECT '{name}' AS table_name, 'unique:{','.join(cols)}' AS rule, "
                         f"{key} AS row_key, count(*) AS occurrences FROM {name} WHERE {nonnull} "
                         f"GROUP BY {', '.join(cols)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _references_sql() -> str:
    parts = []
    for name, c in SOURCES.items():
        for r in c.references:
            parts.append(f"SELECT '{name}' AS table_name, 'references:{r.column}' AS rule, "
                         f"CAST(c.{c.key} AS VARCHAR) AS row_key FROM {name} c "
                         f"WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
                         f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_key} = c.{r.column})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) v"


def _types_sql() -> str:
    parts = []
    for name, c in SOURCES.items():
        for col, n in c.widths.items():
            parts.append(f"SELECT '{name}' AS table_name, 'width:{col}' AS rule, "
                         f"CAST({c.key} AS VARCHAR) AS row_key FROM {name} WHERE length({col}) > {n}")
    parts.append("SELECT 'order_items' AS table_name, 'range:total' AS rule, "
                 "CAST(order_item_id AS VARCHAR) AS row_key FROM order_items "
                 "WHERE abs(quantity * price) > 99999999.99")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) v"


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_REFERENCES_SQL = _references_sql()
CHECK_TYPES_SQL = _types_sql()
CHECK_DOMAIN_SQL = """
SELECT DISTINCT 'companies' AS table_name, 'domain:company_type' AS rule,
       CAST(company_id AS VARCHAR) AS row_key, company_type AS value
FROM companies WHERE company_type IS NOT NULL AND company_type NOT IN ('Company', 'Supplier')"""
CHECK_BUSINESS_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, 'supplier_not_supplier' AS rule, CAST(p.product_id AS VARCHAR) AS row_key
  FROM products p JOIN companies c ON c.company_id = p.supplier_id WHERE c.company_type <> 'Supplier'
  UNION ALL
  SELECT 'purchase_orders', 'buyer_not_company', CAST(o.order_id AS VARCHAR)
  FROM purchase_orders o JOIN companies c ON c.company_id = o.company_id WHERE c.company_type <> 'Company'
  UNION ALL
  SELECT 'order_items', 'repeated_product', CAST(order_id AS VARCHAR)
  FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY order_id, product_id HAVING count(*) > 1
  UNION ALL
  SELECT 'campaigns', 'campaign_ends_before_start', CAST(marketing_id AS VARCHAR)
  FROM campaigns WHERE campaign_end_date < campaign_start_date
  UNION ALL
  SELECT 'campaigns', 'conversions_exceed_audience', CAST(marketing_id AS VARCHAR)
  FROM campaigns WHERE conversions > target_audience_size) v"""
CASCADE_DELETE_COMPANY_SQL = """
WITH
d_companies AS (SELECT company_id AS k FROM companies WHERE company_id = 1),
d_customers AS (SELECT customer_id AS k FROM end_customers WHERE company_id IN (SELECT k FROM d_companies)),
d_products AS (SELECT product_id AS k FROM products WHERE supplier_id IN (SELECT k FROM d_companies)),
d_price_lists AS (SELECT price_list_id AS k FROM price_lists
  WHERE company_id IN (SELECT k FROM d_companies) OR product_id IN (SELECT k FROM d_products)),
d_orders AS (SELECT order_id AS k FROM purchase_orders
  WHERE company_id IN (SELECT k FROM d_companies) OR customer_id IN (SELECT k FROM d_customers)),
d_campaigns AS (SELECT marketing_id AS k FROM campaigns
  WHERE company_id IN (SELECT k FROM d_companies) OR product_id IN (SELECT k FROM d_products)),
d_hits AS (SELECT weblog_id AS k FROM web_hits
  WHERE company_id IN (SELECT k FROM d_companies) OR customer_id IN (SELECT k FROM d_customers)),
d_items AS (SELECT order_item_id AS k FROM order_items
  WHERE order_id IN (SELECT k FROM d_orders) OR product_id IN (SELECT k FROM d_products))
SELECT DISTINCT * FROM (
  SELECT 'companies' AS table_name, k AS row_key FROM d_companies
  UNION ALL SELECT 'end_customers', k FROM d_customers
  UNION ALL SELECT 'products', k FROM d_products
  UNION ALL SELECT 'price_lists', k FROM d_price_lists
  UNION ALL SELECT 'purchase_orders', k FROM d_orders
  UNION ALL SELECT 'campaigns', k FROM d_campaigns
  UNION ALL SELECT 'web_hits', k FROM d_hits
  UNION ALL SELECT 'order_items', k FROM d_items) v"""


def _quarantine_sql() -> str:
    ctes, finals = [], []
    for name, c in SOURCES.items():
        src = f"(SELECT DISTINCT * FROM {name})" if c.copies else name
        rules = [f"CASE WHEN t.{col} IS NULL THEN 'not_null:{col}' END" for col in [c.key, *c.required]]
        rules += [f"CASE WHEN length(t.{col}) > {n} THEN 'width:{col}' END" for col, n in c.widths.items()]
        rules += [f"CASE WHEN t.{col} NOT IN ({', '.join(repr(v) for v in allowed)}) THEN 'domain:{col}' END"
                  for col, allowed in c.domains.items()]
        if name == "order_items":
            rules.append("CASE WHEN abs(t.quantity * t.price) > 99999999.99 THEN 'range:total' END")
        for r in c.references:
            rules.append(f"CASE WHEN t.{r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p "
                         f"WHERE p.{r.parent_key} = t.{r.column}) THEN 'references:{r.column}' END")
            rules.append(f"CASE WHEN t.{r.column} IN (SELECT row_key FROM q_{r.parent}) "
                         f"THEN 'parent_rejected:{r.column}' END")
        for cols in c.uniques:
            match = " AND ".join(f"u.{x} = t.{x}" for x in cols)
            rules.append(f"CASE WHEN t.{c.key} > (SELECT min(u.{c.key}) FROM {name} u WHERE {match}) "
                         f"THEN 'unique:{','.join(cols)}' END")
        ctes.append(f"q_{name} AS (SELECT * FROM (SELECT t.{c.key} AS row_key, "
                    f"list_sort(list_distinct(list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL))) AS reasons "
                    f"FROM {src} t) v WHERE len(reasons) > 0)")
        finals.append(f"SELECT '{name}' AS table_name, row_key, reasons FROM q_{name}")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(finals)


SOURCE_QUARANTINE_SQL = _quarantine_sql()


def _warehouse_sql() -> str:
    views = {"dim_company": "w_dim_company", "dim_customer": "w_dim_customer", "dim_product": "w_dim_product",
             "dim_date": "dim_date", "dim_device": "dim_device", "fact_orders": "fact_dev"}
    parts = []
    for name in STAR_CHECKED:
        c, view = WAREHOUSE[name], views[name]
        key = f"CAST({c.key} AS VARCHAR)"
        parts += [f"SELECT '{name}', 'not_null:{col}', {key} FROM {view} WHERE {col} IS NULL"
                  for col in c.required]
        parts += [f"SELECT '{name}', 'width:{col}', {key} FROM {view} WHERE length({col}) > {n}"
                  for col, n in c.widths.items()]
        parts.append(f"SELECT '{name}', 'unique:{c.key}', {key} FROM {view} WHERE {c.key} IS NOT NULL "
                     f"GROUP BY {c.key} HAVING count(*) > 1")
        parts += [f"SELECT '{name}', 'references:{r.column}', CAST(t.{c.key} AS VARCHAR) FROM {view} t "
                  f"WHERE t.{r.column} IS NOT NULL AND t.{r.column} NOT IN "
                  f"(SELECT {r.parent_key} FROM {views[r.parent]} WHERE {r.parent_key} IS NOT NULL)"
                  for r in c.references]
    body = "\nUNION ALL\n".join(parts)
    return (STAR_CTES + """
, w_dim_company AS (SELECT company_id, cuit, company_name, company_type FROM companies),
w_dim_customer AS (SELECT customer_id, full_name, document_number FROM end_customers),
w_dim_product AS (SELECT product_id, product_name, supplier_id, default_price FROM products)
SELECT DISTINCT col0 AS table_name, col1 AS rule, col2 AS row_key FROM (
""" + body + "\n) v(col0, col1, col2)")


WAREHOUSE_INTEGRITY_CHECK_SQL = _warehouse_sql()
