"""The star schema as one lazy composition of the builders.

``Star`` shares intermediates between the outputs that need them: the date
dimension is both joined into the facts and published, and the keyed hits feed
both the device dimension and device attribution.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import warehouse as wh
from starmart.sources.tables import read_sources

STAR_TABLES = ("dim_company", "dim_customer", "dim_product", "dim_date", "dim_lead",
               "dim_device", "fact_orders")
SOURCE_KEY = "source_key"  # stored beside generated keys: the key of the row a lead or device comes from


class Star:
    """Builds the warehouse tables from a dict of source DataFrames.

    ``grain`` is 'first_item' (one row per order, as the shop's warehouse has
    always stored it) or 'line' (every item, the true revenue).
    ``device_link`` is 'none' (device_id stays NULL) or 'first_hit' (the
    device of the customer's first web hit).
    """

    def __init__(self, tables: dict, grain: str = "first_item", device_link: str = "none"):
        if grain not in ("first_item", "line"):
            raise ValueError(f"unknown grain {grain!r}")
        if device_link not in ("none", "first_hit"):
            raise ValueError(f"unknown device_link {device_link!r}")
        self.t = tables
        self.grain = grain
        self.device_link = device_link

    @classmethod
    def from_location(cls, spark: SparkSession, location: str, **kw) -> "Star":
        return cls(read_sources(spark, location), **kw)

    @cached_property
    def dim_company(self) -> DataFrame:
        return wh.dim_company(self.t["companies"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return wh.dim_customer(self.t["end_customers"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return wh.dim_product(self.t["products"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return wh.dim_date(self.t["purchase_orders"])

    @cached_property
    def dim_lead(self) -> DataFrame:
        return wh.dim_lead_from_campaigns(self.t["campaigns"])

    @cached_property
    def keyed_hits(self) -> DataFrame:
        return wh.device_keys(self.t["web_hits"])

    @cached_property
    def dim_device(self) -> DataFrame:
        return wh.dim_device(self.keyed_hits)

    @cached_property
    def fact_orders_plain(self) -> DataFrame:
        """The fact at the chosen grain with device_id NULL."""
        items, orders = self.t["order_items"], self.t["purchase_orders"]
        if self.grain == "line":
            return wh.fact_order_lines(items, orders, self.dim_date)
        return wh.fact_orders(items, orders, self.dim_date)

    @cached_property
    def fact_orders(self) -> DataFrame:
        if self.device_link == "first_hit":
            return wh.attribute_devices(self.fact_orders_plain, self.keyed_hits)
        return self.fact_orders_plain

    @cached_property
    def fact_order_lines(self) -> DataFrame:
        return wh.fact_order_lines(self.t["order_items"], self.t["purchase_orders"], self.dim_date)

    def stored(self, name: str) -> DataFrame:
        """A warehouse table as it is stored: leads and devices also carry the key of their source row."""
        if name == "dim_lead":
            return wh.dim_lead(wh.campaign_keys(self.t["campaigns"]), F.col("marketing_id").alias(SOURCE_KEY))
        if name == "dim_device":
            return wh.dim_device(self.keyed_hits, F.col("weblog_id").alias(SOURCE_KEY))
        return getattr(self, name)

    def tables(self) -> dict:
        """The seven warehouse tables, keyed by their lower-case names."""
        return {name: getattr(self, name) for name in STAR_TABLES}


def build_star(tables: dict, grain: str = "first_item", device_link: str = "none") -> dict:
    """All seven warehouse tables as lazy DataFrames."""
    return Star(tables, grain=grain, device_link=device_link).tables()
