"""Companies and customers entered twice, merged into one row each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import SOURCES
from starmart.plans.concurrency import run_all
from starmart.session import work_folder
from starmart.sources.sinks import write_and_read, write_table
from starmart.sources.tables import read_sources

# The number by which two rows of a table are known to be the same party.
IDENTITY = {"companies": "cuit", "end_customers": "document_number"}


def duplicate_parties(parties: DataFrame, key: str, number: str) -> DataFrame:
    """(dropped_id, surviving_id) of rows whose number a row with a lower id also has.

    Numbers are compared without hyphens and spaces; one with nothing left matches none.
    """
    bare = parties.select(key, F.translate(number, "- ", "").alias("number")).where("number <> ''")
    first = bare.groupBy("number").agg(F.min(key).alias("surviving_id"), F.count("*").alias("n")).where("n > 1")
    return (bare.join(first, "number").where(F.col(key) > F.col("surviving_id"))
            .select(F.col(key).alias("dropped_id"), "surviving_id"))


def _references(parent: str) -> list:
    """(table, column) of every foreign key to ``parent``."""
    return [(name, r.column) for name, c in SOURCES.items() for r in c.references if r.parent == parent]


def merge_parties(tables: dict, dropped: dict) -> dict:
    """The tables without dropped rows, and with every reference to one moved to its survivor.

    ``dropped`` maps a party table to its (dropped_id, surviving_id). No surviving id is
    itself dropped, so one step per foreign key is enough.
    """
    merged = {}
    for name, df in tables.items():
        if name in dropped:
            df = df.join(dropped[name], F.col(SOURCES[name].key) == F.col("dropped_id"), "left_anti")
        for parent, pairs in dropped.items():
            for column in (c for table, c in _references(parent) if table == name):
                df = (df.join(pairs, F.col(column) == F.col("dropped_id"), "left")
                      .withColumn(column, F.coalesce("surviving_id", column)).drop("dropped_id", "surviving_id"))
        merged[name] = df
    return merged


def references_moved(tables: dict, parent: str, pairs: DataFrame) -> DataFrame:
    """(dropped_id, references_moved), counted over every table that refers to ``parent``."""
    counts = []
    for name, column in _references(parent):
        rows = tables[name].select(SOURCES[name].key, column)
        rows = rows.distinct() if SOURCES[name].copies else rows
        counts.append(rows.join(pairs, F.col(column) == F.col("dropped_id")).groupBy("dropped_id").agg(F.count("*").alias("n")))
    return reduce(DataFrame.unionByName, counts).groupBy("dropped_id").agg(F.sum("n").alias("references_moved"))


def run_merge_duplicate_parties(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Merge duplicate companies and customers.

    Writes the merged tables under ``out/merged`` and returns one row per dropped party with
    how many rows of the given tables referred to it.
    """
    out = out or work_folder(spark, "merged_parties")
    tables = read_sources(spark, location)
    affected = set(IDENTITY) | {name for parent in IDENTITY for name, _ in _references(parent)}
    tables = {name: df for name, df in tables.items() if name in affected}
    dropped = {name: write_and_read(duplicate_parties(tables[name], SOURCES[name].key, number), f"{out}/dropped/{name}")
               for name, number in IDENTITY.items()}
    merged = merge_parties(tables, dropped)
    run_all({name: (lambda n=name: write_table(merged[n], f"{out}/merged/{n}")) for name in merged})
    reports = [pairs.join(references_moved(tables, name, pairs), "dropped_id", "left")
               .select(F.lit(name).alias("table_name"), "dropped_id", "surviving_id",
                       F.coalesce("references_moved", F.lit(0)).alias("references_moved"))
               for name, pairs in dropped.items()]
    return reduce(DataFrame.unionByName, reports)


MERGE_DUPLICATE_PARTIES_SQL = """
WITH parties AS (
  SELECT 'companies' AS table_name, company_id AS id, replace(replace(cuit, '-', ''), ' ', '') AS number FROM companies
  UNION ALL
  SELECT 'end_customers', customer_id, replace(replace(document_number, '-', ''), ' ', '') FROM end_customers),
pairs AS (
  SELECT table_name, id AS dropped_id, first AS surviving_id
  FROM (SELECT *, min(id) OVER (PARTITION BY table_name, number) AS first FROM parties WHERE number <> '') p
  WHERE id > first),
hits AS (SELECT DISTINCT weblog_id, customer_id, company_id FROM web_hits),
refs AS (
  SELECT 'companies' AS table_name, company_id AS id FROM end_customers
  UNION ALL SELECT 'companies', supplier_id FROM products
  UNION ALL SELECT 'companies', company_id FROM price_lists
  UNION ALL SELECT 'companies', company_id FROM purchase_orders
  UNION ALL SELECT 'companies', company_id FROM campaigns
  UNION ALL SELECT 'companies', company_id FROM hits
  UNION ALL SELECT 'end_customers', customer_id FROM purchase_orders
  UNION ALL SELECT 'end_customers', customer_id FROM hits)
SELECT p.table_name, p.dropped_id, p.surviving_id, count(r.id) AS references_moved
FROM pairs p LEFT JOIN refs r ON r.table_name = p.table_name AND r.id = p.dropped_id
GROUP BY ALL"""
