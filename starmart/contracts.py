"""Table contracts: names, types and the constraints the shop database declares.

Parquet unloads carry none of the database's constraints, so each constraint is
written down here once and enforced by the checks in ``starmart.operators.quality``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
DATE, TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
AUDIT = [("created_at", TS), ("updated_at", TS)]


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child points at ``parent``.``parent_key``."""
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class Contract:
    name: str
    columns: list
    key: str
    required: tuple = ()
    widths: dict = field(default_factory=dict)
    uniques: tuple = ()
    references: tuple = ()
    domains: dict = field(default_factory=dict)
    # True when rows sharing the key are re-sent copies (identical in every column).
    copies: bool = False
    # Columns the database fills with the load time when an insert omits them.
    defaults: tuple = ("created_at", "updated_at")

    @property
    def schema(self) -> T.StructType:
        # Parquet reads every column back as nullable, so required columns are
        # enforced by the checks rather than by the schema.
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list:
        return [c for c, _ in self.columns]


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Bind columns by name and give them the contract's types, in contract order.

    Columns the contract does not know are dropped; a missing column is an error.
    """
    present = set(df.columns)
    missing = [c for c in contract.column_names if c not in present]
    if missing:
        raise ValueError(f"{contract.name}: missing columns {missing}")
    return df.select([F.col(c).cast(t).alias(c) for c, t in contract.columns])


# ---------------------------------------------------------------------------
# Source tables of the shop database.
# ---------------------------------------------------------------------------
COMPANY_TYPES = ("Company", "Supplier")  # the two allowed company roles: buyer, supplier

COMPANIES = Contract(
    "companies",
    [("company_id", LONG), ("cuit", STR), ("company_name", STR), ("company_type", STR)] + AUDIT,
    key="company_id",
    required=("cuit", "company_name", "company_type"),
    widths={"cuit": 20, "company_name": 255, "company_type": 20},
    uniques=(("cuit",),),
    domains={"company_type": COMPANY_TYPES},
)
END_CUSTOMERS = Contract(
    "end_customers",
    [("customer_id", LONG), ("document_number", STR), ("full_name", STR),
     ("date_of_birth", DATE), ("company_id", LONG)] + AUDIT,
    key="customer_id",
    required=("document_number", "full_name", "date_of_birth"),
    widths={"document_number": 20, "full_name": 255},
    uniques=(("document_number",),),
    references=(Reference("company_id", "companies", "company_id"),),
)
PRODUCTS = Contract(
    "products",
    [("product_id", LONG), ("product_name", STR), ("supplier_id", LONG),
     ("default_price", MONEY)] + AUDIT,
    key="product_id",
    required=("product_name", "default_price"),
    widths={"product_name": 255},
    references=(Reference("supplier_id", "companies", "company_id"),),
)
PRICE_LISTS = Contract(
    "price_lists",
    [("price_list_id", LONG), ("company_id", LONG), ("product_id", LONG), ("price", MONEY)] + AUDIT,
    key="price_list_id",
    required=("price",),
    uniques=(("company_id", "product_id"),),
    references=(Reference("company_id", "companies", "company_id"),
                Reference("product_id", "products", "product_id")),
)
PURCHASE_ORDERS = Contract(
    "purchase_orders",
    [("order_id", LONG), ("company_id", LONG), ("customer_id", LONG), ("order_date", TS),
     ("total_amount", MONEY)] + AUDIT,
    key="order_id",
    required=("total_amount",),
    defaults=("order_date", "created_at", "updated_at"),
    references=(Reference("company_id", "companies", "company_id"),
                Reference("customer_id", "end_customers", "customer_id")),
)
ORDER_ITEMS = Contract(
    "order_items",
    [("order_item_id", LONG), ("order_id", LONG), ("product_id", LONG), ("quantity", INT),
     ("price", MONEY)] + AUDIT,
    key="order_item_id",
    required=("quantity", "price"),
    references=(Reference("order_id", "purchase_orders", "order_id"),
                Reference("product_id", "products", "product_id")),
)
CAMPAIGNS = Contract(
    "campaigns",
    [("marketing_id", LONG), ("campaign_name", STR), ("campaign_start_date", DATE),
     ("campaign_end_date", DATE), ("target_audience_size", INT), ("conversions", INT),
     ("company_id", LONG), ("product_id", LONG)] + AUDIT,
    key="marketing_id",
    required=("campaign_name", "campaign_start_date", "campaign_end_date",
              "target_audience_size", "conversions"),
    widths={"campaign_name": 255},
    references=(Reference("company_id", "companies", "company_id"),
                Reference("product_id", "products", "product_id")),
)
WEB_HITS = Contract(
    "web_hits",
    [("weblog_id", LONG), ("client_ip", STR), ("username", STR), ("log_time", TS),
     ("device_type", STR), ("user_agent", STR), ("customer_id", LONG),
     ("company_id", LONG)] + AUDIT,
    key="weblog_id",
    required=("client_ip", "log_time", "device_type", "user_agent"),
    widths={"client_ip": 50, "username": 50, "device_type": 50},
    references=(Reference("company_id", "companies", "company_id"),
                Reference("customer_id", "end_customers", "customer_id")),
    copies=True,
)

# Parents come before their children, so one pass in this order reaches every
# descendant of a row (the foreign-key graph has no cycles).
SOURCES = {c.name: c for c in (COMPANIES, END_CUSTOMERS, PRODUCTS, PRICE_LISTS, PURCHASE_ORDERS,
                               CAMPAIGNS, WEB_HITS, ORDER_ITEMS)}
# The seven tables the refresh extracts; price lists are not part of the star.
EXTRACTED = ("companies", "end_customers", "products", "purchase_orders", "order_items",
             "campaigns", "web_hits")

# Largest value of the money type, decimal(10,2).
MONEY_MAX = "99999999.99"

# ---------------------------------------------------------------------------
# Warehouse tables of the star schema.
# ---------------------------------------------------------------------------
DIM_COMPANY = Contract(
    "dim_company",
    [("company_id", LONG), ("cuit", STR), ("company_name", STR), ("company_type", STR)],
    key="company_id", required=("cuit", "company_name", "company_type"),
    widths={"cuit": 20, "company_name": 255, "company_type": 20})
DIM_CUSTOMER = Contract(
    "dim_customer",
    [("customer_id", LONG), ("full_name", STR), ("document_number", STR)],
    key="customer_id", required=("full_name", "document_number"),
    widths={"full_name": 255, "document_number": 20})
DIM_PRODUCT = Contract(
    "dim_product",
    [("product_id", LONG), ("product_name", STR), ("supplier_id", LONG), ("default_price", MONEY)],
    key="product_id", required=("product_name", "default_price"),
    widths={"product_name": 255},
    references=(Reference("supplier_id", "dim_company", "company_id"),))
DIM_DEVICE = Contract(
    "dim_device",
    [("device_id", LONG), ("device_type", STR), ("user_agent", STR)],
    key="device_id", widths={"device_type": 20, "user_agent": 500})
DIM_DATE = Contract(
    "dim_date",
    [("date_id", LONG), ("date", DATE), ("month", INT), ("year", INT)],
    key="date_id")
DIM_LEAD = Contract(
    "dim_lead",
    [("lead_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
     ("phone_number", STR), ("company_name", STR), ("lead_source", STR), ("lead_status", STR),
     ("engagement_score", INT), ("contact_date", DATE)],
    key="lead_id")
FACT_ORDERS = Contract(
    "fact_orders",
    [("order_id", LONG), ("company_id", LONG), ("customer_id", LONG), ("product_id", LONG),
     ("date_id", LONG), ("device_id", LONG), ("quantity", INT), ("total_amount", MONEY),
     ("order_timestamp", TS)],
    key="order_id",
    references=(Reference("company_id", "dim_company", "company_id"),
                Reference("customer_id", "dim_customer", "customer_id"),
                Reference("product_id", "dim_product", "product_id"),
                Reference("date_id", "dim_date", "date_id"),
                Reference("device_id", "dim_device", "device_id")))

WAREHOUSE = {c.name: c for c in (DIM_COMPANY, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, DIM_LEAD,
                                 DIM_DEVICE, FACT_ORDERS)}
