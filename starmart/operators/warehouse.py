"""Dimension and fact builders of the star schema.

Each builder is lazy: it returns a DataFrame plan, and the caller decides when
to write or act on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import day_start
from starmart.functions.money import line_total
from starmart.operators.keys import keep_first, surrogate_keys


# --- Plain projections ------------------------------------------------------

def dim_company(companies: DataFrame) -> DataFrame:
    """One row per company: id, tax id, name and role, exactly as stored."""
    return companies.select("company_id", "cuit", "company_name", "company_type")


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per end customer: id, name and document number, as stored."""
    return customers.select("customer_id", "full_name", "document_number")


def dim_product(products: DataFrame) -> DataFrame:
    """One row per product; products sharing a name stay separate rows."""
    return products.select("product_id", "product_name", "supplier_id", "default_price")


def companies_by_role(companies: DataFrame, role: str) -> DataFrame:
    """Companies whose role equals ``role`` exactly (case and spaces matter)."""
    return companies.where(F.col("company_type") == F.lit(role)).select("company_id", "company_name")


# --- Dates ------------------------------------------------------------------

def dim_date(orders: DataFrame) -> DataFrame:
    """Distinct calendar days of orders, numbered 1..n by first appearance.

    A day's rank is its smallest order_id, so ids follow the order in which the
    days first appear among orders, not calendar order. The day list is bounded
    by the calendar span of the order history (a few hundred rows per year), so
    it is numbered in one window and broadcast wherever it is joined.
    """
    days = (orders.where(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("date"))
            .agg(F.min("order_id").alias("_first_order")))
    keyed = surrogate_keys(days, "date_id", "_first_order", bounded=True)
    return keyed.select("date_id", "date", F.month("date").cast("int").alias("month"),
                        F.year("date").cast("int").alias("year"))


def order_date_keys(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """order_id and the date_id of the order's calendar day (any time of day)."""
    return (orders.where(F.col("order_date").isNotNull())
            .join(F.broadcast(dates.select("date", "date_id")),
                  F.to_date(orders["order_date"]) == F.col("date"))
            .select("order_id", "date_id"))


# --- Order lines and facts ----------------------------------------------------

def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item with its order's company, customer and date (inner join)."""
    o = orders.select("order_id", "company_id", "customer_id", "order_date")
    i = items.select("order_item_id", "order_id", "product_id", "quantity", "price")
    return (i.join(o, "order_id")
            .select("order_item_id", "order_id", "company_id", "customer_id", "order_date",
                    "product_id", "quantity", "price"))


def _fact_columns(lines: DataFrame, with_item: bool) -> DataFrame:
    """Fact columns of the dated lines, without the day's key."""
    cols = (["order_item_id"] if with_item else []) + [
        "order_id", "company_id", "customer_id", "product_id",
        F.lit(None).cast("long").alias("device_id"),
        "quantity",
        line_total("quantity", "price").alias("total_amount"),
        day_start("order_date").alias("order_timestamp"),
    ]
    return lines.where(F.col("order_date").isNotNull()).select(*cols)


def attach_date_ids(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """``fact`` with the date_id of each row's day, placed before device_id."""
    at = fact.columns.index("device_id")
    dated = fact.join(F.broadcast(dates.select("date", "date_id")), F.to_date("order_timestamp") == F.col("date"))
    return dated.select(*fact.columns[:at], "date_id", *fact.columns[at:])


def undated_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The line-grain order fact before its days are numbered."""
    return _fact_columns(order_lines(items, orders), with_item=True)


def fact_order_lines(items: DataFrame, orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Line-grain order fact: every item of a dated order, with its line total."""
    return attach_date_ids(undated_order_lines(items, orders), dates)


def fact_orders(items: DataFrame, orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Order fact at first-item grain: one row per dated order that has items.

    The row carries the order's lowest order_item_id only, so total_amount is
    that item's line total, not the order's. The first item is chosen before the
    join, which shrinks the join input to one row per order.
    """
    first = keep_first(items.where(F.col("order_id").isNotNull())
                       .select("order_item_id", "order_id", "product_id", "quantity", "price"),
                       "order_id", "order_item_id")
    return attach_date_ids(_fact_columns(order_lines(first, orders), with_item=False), dates)


# --- Web hits, devices --------------------------------------------------------

def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per weblog_id: re-sent copies of a hit are identical, keep one.

    Because copies agree on every column, a plain ``distinct`` of the projected
    columns is the same as de-duplicating on the id; it plans as a hash
    aggregation whose partial step collapses copies before the shuffle
    (``dropDuplicates`` on the id would need a sort-based aggregate to carry
    the text columns along).
    """
    return hits.distinct()


def device_keys(hits: DataFrame) -> DataFrame:
    """Each distinct hit with its device_id: hits numbered 1..n by weblog_id."""
    slim = distinct_hits(hits.select("weblog_id", "device_type", "user_agent", "customer_id"))
    return surrogate_keys(slim, "device_id", "weblog_id", keys=hits.select("weblog_id").distinct())


def unnumbered_devices(hits: DataFrame) -> DataFrame:
    """Each distinct hit with its weblog_id in place of a device number.

    Enough, and cheaper, wherever devices are only matched and counted.
    """
    slim = distinct_hits(hits.select("weblog_id", "device_type", "customer_id"))
    return slim.withColumn("device_id", F.col("weblog_id"))


def dim_device(keyed_hits: DataFrame, *more) -> DataFrame:
    """Device dimension with one entry per hit, duplicates of an agent included; ``more`` adds columns."""
    return keyed_hits.select("device_id", "device_type", "user_agent", *more)


def first_hit_devices(keyed_hits: DataFrame) -> DataFrame:
    """customer_id and the device_id of the customer's lowest weblog_id.

    device_id grows with weblog_id, so the first hit's device is simply the
    smallest device_id: one partial aggregation, no join back to the hits.
    """
    return (keyed_hits.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min("device_id").alias("device_id")))


def attribute_devices(fact: DataFrame, keyed_hits: DataFrame) -> DataFrame:
    """The fact with device_id set from the customer's first web hit, else NULL.

    A left join on customer_id: no fact row is added or lost, since the
    right side holds one row per customer.
    """
    firsts = first_hit_devices(keyed_hits)
    cols = [c for c in fact.columns]
    return (fact.drop("device_id").join(firsts, "customer_id", "left")
            .select(*cols))


def device_catalog(hits: DataFrame) -> DataFrame:
    """One row per distinct (device_type, user_agent) pair with its first hit and hit count."""
    pairs = (distinct_hits(hits.select("weblog_id", "device_type", "user_agent"))
             .groupBy("device_type", "user_agent")
             .agg(F.min("weblog_id").alias("first_weblog_id"),
                  F.count(F.lit(1)).alias("hit_count")))
    keyed = surrogate_keys(pairs, "device_key", "first_weblog_id")
    return keyed.select("device_key", "device_type", "user_agent", "first_weblog_id", "hit_count")


# --- Leads from campaigns -----------------------------------------------------

def campaign_keys(campaigns: DataFrame) -> DataFrame:
    """Each campaign with its lead_id: campaigns numbered 1..n by marketing_id."""
    return surrogate_keys(campaigns.select("marketing_id", "campaign_name", "company_id",
                                           "product_id", "conversions", "campaign_start_date"),
                          "lead_id", "marketing_id")


def dim_lead_from_campaigns(campaigns: DataFrame) -> DataFrame:
    """Lead dimension filled from campaigns, with campaign fields mapped onto lead fields."""
    return dim_lead(campaign_keys(campaigns))


def dim_lead(keyed: DataFrame, *more) -> DataFrame:
    """The lead dimension of numbered campaigns; ``more`` adds columns."""
    null_text = F.lit(None).cast("string")
    return keyed.select(
        "lead_id",
        F.col("campaign_name").alias("first_name"),
        F.col("campaign_name").alias("last_name"),
        null_text.alias("email"),
        null_text.alias("phone_number"),
        F.col("company_id").cast("string").alias("company_name"),
        F.col("product_id").cast("string").alias("lead_source"),
        null_text.alias("lead_status"),
        F.col("conversions").cast("int").alias("engagement_score"),
        F.col("campaign_start_date").alias("contact_date"),
        *more,
    )
