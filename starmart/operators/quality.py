"""Constraint checks: every violation becomes a row (table_name, rule, row_key).

Row-level rules (required values, widths, allowed values, money range) are
evaluated together in one scan per table: each row yields the array of rules
it breaks, and only the non-empty arrays are exploded. Key rules (uniqueness,
references) are aggregations and anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.contracts import SOURCES, Contract
from starmart.functions.money import exact_line_total, exceeds_money

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _union(frames, columns=VIOLATION_COLUMNS) -> DataFrame | None:
    frames = [f.select(*columns) for f in frames if f is not None]
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(contract: Contract):
    return F.col(contract.key).cast("string")


def row_rule_columns(contract: Contract, include_key: bool = True,
                     kinds=("not_null", "width", "domain", "range")) -> list:
    """One column per row-level rule: the rule's name where the row breaks it, else NULL."""
    checks = []
    if "not_null" in kinds:
        required = ([contract.key] if include_key else []) + list(contract.required)
        checks += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]
    if "width" in kinds:
        checks += [F.when(F.length(c) > n, F.lit(f"width:{c}")) for c, n in contract.widths.items()]
    if "domain" in kinds:
        checks += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"domain:{c}"))
                   for c, allowed in contract.domains.items()]
    if "range" in kinds and contract.name == "order_items":
        checks.append(F.when(exceeds_money(exact_line_total()), F.lit("range:total")))
    return checks


def row_rules(df: DataFrame, contract: Contract, include_key: bool = True,
              kinds=("not_null", "width", "domain", "range")) -> DataFrame:
    """(row_key, rule) for every row-level rule each row breaks, in one pass.

    row_key is the primary key as decimal text.
    """
    checks = row_rule_columns(contract, include_key, kinds)
    if not checks:
        return None
    broken = F.array_compact(F.array(*checks))
    return (df.select(_key_text(contract).alias("row_key"), broken.alias("_rules"))
            .where(F.size("_rules") > 0)
            .select("row_key", F.explode("_rules").alias("rule")))


def _with_table(df: DataFrame | None, name: str) -> DataFrame | None:
    if df is None:
        return None
    return df.select(F.lit(name).alias("table_name"), "rule", "row_key")


def _row_rule_report(tables: dict, contracts: dict, kinds, include_key=True) -> DataFrame:
    parts = [_with_table(row_rules(tables[n], c, include_key, kinds), n)
             for n, c in contracts.items() if n in tables]
    return _union(parts).distinct()


def check_not_null(tables: dict, contracts: dict = SOURCES, include_key: bool = True) -> DataFrame:
    """Rows leaving a required column (primary key included) empty."""
    return _row_rule_report(tables, contracts, ("not_null",), include_key)


def check_types(tables: dict, contracts: dict = SOURCES) -> DataFrame:
    """Text values longer than their declared width; line totals too large for money."""
    return _row_rule_report(tables, contracts, ("width", "range"))


def check_domain(tables: dict, contracts: dict = SOURCES) -> DataFrame:
    """Values outside their allowed set, with the offending value."""
    parts = []
    for name, contract in contracts.items():
        if name not in tables:
            continue
        for col, allowed in contract.domains.items():
            parts.append(tables[name]
                         .where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
                         .select(F.lit(name).alias("table_name"), F.lit(f"domain:{col}").alias("rule"),
                                 _key_text(contract).alias("row_key"), F.col(col).alias("value")))
    return _union(parts, VIOLATION_COLUMNS + ["value"]).distinct()


def key_occurrences(df: DataFrame, cols) -> DataFrame:
    """Values of ``cols`` (no part NULL) held by more than one row, with their counts.

    Counting is a partial aggregation, so a value held by a third of all rows
    costs one row per task in the shuffle.
    """
    cols = list(cols)
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(nonnull).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1"))


def check_unique(tables: dict, contracts: dict = SOURCES) -> DataFrame:
    """Primary-key and unique-key values held by two or more rows, exact repeats included."""
    parts = []
    for name, contract in contracts.items():
        if name not in tables:
            continue
        for cols in [(contract.key,)] + [tuple(u) for u in contract.uniques]:
            dup = key_occurrences(tables[name], cols)
            parts.append(dup.select(F.lit(name).alias("table_name"),
                                    F.lit("unique:" + ",".join(cols)).alias("rule"),
                                    F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("row_key"),
                                    "occurrences"))
    return _union(parts, VIOLATION_COLUMNS + ["occurrences"])


def dangling(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row (an anti join)."""
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_references(tables: dict, contracts: dict = SOURCES) -> DataFrame:
    """Rows whose foreign key points at a missing parent; a NULL key passes."""
    parts = []
    for name, contract in contracts.items():
        if name not in tables:
            continue
        for ref in contract.references:
            if ref.parent not in tables:
                continue
            bad = dangling(tables[name], ref.column, tables[ref.parent], ref.parent_key)
            parts.append(bad.select(F.lit(name).alias("table_name"),
                                    F.lit(f"references:{ref.column}").alias("rule"),
                                    _key_text(contract).alias("row_key")))
    return _union(parts).distinct()


def check_business_rules(tables: dict) -> DataFrame:
    """Warnings: roles of suppliers and buyers, repeated products, impossible campaigns."""
    companies = tables["companies"].select("company_id", "company_type")

    def role_mismatch(child, column, role, table, rule, key):
        return (child.join(companies, child[column] == companies["company_id"])
                .where(F.col("company_type") != F.lit(role))
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                        child[key].cast("string").alias("row_key")))

    products, orders = tables["products"], tables["purchase_orders"]
    items, campaigns = tables["order_items"], tables["campaigns"]
    repeated = (key_occurrences(items.where(F.col("order_id").isNotNull()), ("order_id", "product_id"))
                .select(F.lit("order_items").alias("table_name"), F.lit("repeated_product").alias("rule"),
                        F.col("order_id").cast("string").alias("row_key")))

    def campaign_rule(cond, rule):
        return campaigns.where(cond).select(F.lit("campaigns").alias("table_name"), F.lit(rule).alias("rule"),
                                            F.col("marketing_id").cast("string").alias("row_key"))

    parts = [
        role_mismatch(products, "supplier_id", "Supplier", "products", "supplier_not_supplier", "product_id"),
        role_mismatch(orders, "company_id", "Company", "purchase_orders", "buyer_not_company", "order_id"),
        repeated,
        campaign_rule(F.col("campaign_end_date") < F.col("campaign_start_date"), "campaign_ends_before_start"),
        campaign_rule(F.col("conversions") > F.col("target_audience_size"), "conversions_exceed_audience"),
    ]
    return _union(parts).distinct()


def check_warehouse(star: dict, contracts: dict) -> DataFrame:
    """Required values, widths, unique keys and references of the built star schema."""
    parts = [check_not_null(star, contracts, include_key=False),
             _row_rule_report(star, contracts, ("width",))]
    dups = check_unique(star, contracts)
    if dups is not None:
        parts.append(dups.select(*VIOLATION_COLUMNS))
    parts.append(check_references(star, contracts))
    return _union(parts).distinct()
