"""Planted defects: every check finds what it must and passes what it must."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.contracts import SOURCES
from starmart.operators import quality as q
from starmart.operators.cascade import cascade_delete
from starmart.operators.quarantine import quarantine
from starmart.plans.quality_jobs import warehouse_integrity_check
from starmart.sources import leads, weblog

TS = dt.datetime(2024, 1, 1)


def _tables(spark):
    # Small made-up shop tables with one planted defect per rule.
    companies = [(1, "20-1-1", "Acme", "Company"), (2, "20-1-1", "Beta", "Company"),
                 (3, "30-3-3", None, "Supplier"), (4, "40-4-4", "Gamma", "supplier")]
    customers = [(1, "D1", "Ann", dt.date(1990, 1, 1), 1), (2, "D2", "Bo", dt.date(1991, 1, 1), None),
                 (3, "D3", "Cy", dt.date(1992, 1, 1), 9)]
    products = [(1, "Bolt", 3, Decimal("1.00")), (2, "Nut", 1, Decimal("2.00")), (3, "Bolt", None, Decimal("3.00"))]
    price_lists = [(1, 1, 1, Decimal("1.00")), (2, 1, 1, Decimal("1.10")), (3, None, 2, Decimal("2.00")),
                   (4, None, 2, Decimal("2.10"))]
    orders = [(1, 1, 1, TS, Decimal("10.00")), (2, 2, 2, None, Decimal("5.00")), (3, 3, 3, TS, Decimal("1.00"))]
    items = [(1, 1, 1, 2, Decimal("1.00")), (2, 1, 1, 1, Decimal("1.00")), (3, 99, 2, 1, Decimal("1.00")),
             (4, None, 2, 1, Decimal("1.00")), (5, 2, 2, 100000000, Decimal("1.00")),
             (6, 2, 3, 1, Decimal("99999999.99"))]
    campaigns = [(1, "Spring", dt.date(2024, 3, 1), dt.date(2024, 3, 1), 10, 12, 1, 2),
                 (2, "Fall", dt.date(2024, 9, 2), dt.date(2024, 9, 1), 10, 1, 1, 2)]
    hits = [(1, "192.0.2.1", None, TS, "Mobile", "a" * 501, 1, 1), (1, "192.0.2.1", None, TS, "Mobile", "a" * 501, 1, 1),
            (2, "192.0.2.2", "-", TS, "Desktop", "b" * 500, 2, 2)]
    rows = {"companies": companies, "end_customers": customers, "products": products, "price_lists": price_lists,
            "purchase_orders": orders, "order_items": items, "campaigns": campaigns, "web_hits": hits}
    out = {}
    for name, data in rows.items():
        c = SOURCES[name]
        cols = [n for n in c.column_names if n not in ("created_at", "updated_at")]
        df = spark.createDataFrame(data, ", ".join(f"{n} {t.simpleString()}" for n, t in c.columns
                                                    if n in cols))
        out[name] = df.withColumn("created_at", F.lit(TS)).withColumn("updated_at", F.lit(TS))
    return out


def _keys(df):
    return {(r.table_name, r.rule, r.row_key) for r in df.collect()}


def test_checks_find_planted_defects(spark):
    t = _tables(spark)
    assert ("companies", "not_null:company_name", "3") in _keys(q.check_not_null(t))
    assert not any(r[1] == "not_null:username" for r in _keys(q.check_not_null(t)))
    unique = _keys(q.check_unique(t))
    assert ("companies", "unique:cuit", "20-1-1") in unique
    assert ("price_lists", "unique:company_id,product_id", "1|1") in unique
    assert not any("|2" in r[2] and r[0] == "price_lists" for r in unique)
    assert ("web_hits", "unique:weblog_id", "1") in unique
    refs = _keys(q.check_references(t))
    assert ("order_items", "references:order_id", "3") in refs
    assert not any(r[2] == "4" and r[0] == "order_items" for r in refs)
    assert ("end_customers", "references:company_id", "3") in refs
    domain = [tuple(r) for r in q.check_domain(t).collect()]
    assert domain == [("companies", "domain:company_type", "4", "supplier")]
    types = _keys(q.check_types(t))
    assert ("order_items", "range:total", "5") in types
    assert ("order_items", "range:total", "6") not in types
    business = _keys(q.check_business_rules(t))
    assert ("products", "supplier_not_supplier", "2") in business
    assert ("campaigns", "conversions_exceed_audience", "1") in business
    assert ("campaigns", "campaign_ends_before_start", "2") in business
    assert ("campaigns", "campaign_ends_before_start", "1") not in business
    assert ("order_items", "repeated_product", "1") in business


def test_quarantine_children_follow_rejected_parents(spark):
    t = _tables(spark)
    clean, rejects = quarantine(t)
    reasons = {(r.table_name, r.row_key): r.reasons for r in rejects.collect()}
    assert reasons[("companies", 2)] == ["unique:cuit"]
    assert reasons[("purchase_orders", 2)] == ["parent_rejected:company_id"]
    assert "parent_rejected:order_id" in reasons[("order_items", 5)]
    assert "range:total" in reasons[("order_items", 5)]
    assert ("order_items", 6) in reasons
    assert clean["web_hits"].count() + sum(1 for k in reasons if k[0] == "web_hits") == 2
    for name, df in t.items():
        rejected = sum(1 for k in reasons if k[0] == name)
        assert clean[name].count() + rejected == df.distinct().count()


def test_cascade_delete_reaches_grandchildren(spark):
    t = _tables(spark)
    keys = spark.createDataFrame([(1,)], "company_id long")
    deleted, survivors = cascade_delete(t, "companies", keys)
    gone = {(r.table_name, r.row_key) for r in deleted.collect()}
    assert {("companies", 1), ("end_customers", 1), ("purchase_orders", 1), ("order_items", 1),
            ("order_items", 2), ("web_hits", 1), ("products", 2), ("campaigns", 1)} <= gone
    assert survivors["web_hits"].where("weblog_id = 1").count() == 0


def test_warehouse_check_finds_wide_agents(spark):
    t = _tables(spark)
    from starmart.plans.star import Star
    star = Star(t, device_link="first_hit")
    found = _keys(warehouse_integrity_check({n: getattr(star, n) for n in
                                             ("dim_company", "dim_customer", "dim_product", "dim_date",
                                              "dim_device", "fact_orders")}))
    assert ("dim_device", "width:user_agent", "1") in found
    assert ("dim_device", "width:user_agent", "2") not in found
    assert ("dim_company", "not_null:company_name", "3") in found


def test_extreme_numbers_and_blank_lines_become_rejects(spark):
    # Made-up lines: scores that fit 32 bits and not, a line of spaces, a byte count beyond 64 bits.
    lead = "id-{0},Ana,Paz,a@x.org,1,Acme,Referral,New,{1},2024-01-02"
    lines = [(2, lead.format(1, "1000000000")), (3, lead.format(2, "0000000005")), (4, lead.format(3, "99999999999")),
             (5, "   "), (6, "")]
    parsed = leads.parse_lead_lines(spark.createDataFrame(
        [(i, "s", i, text) for i, text in lines], "line_id long, sheet_name string, line_no int, line string"))
    assert {r.line_id: (r.engagement_score, r.reason) for r in parsed.collect()} == {
        2: (1000000000, None), 3: (5, None), 4: (None, "engagement_score_range"), 5: (None, "field_count")}
    request = '1.2.3.4 - - [01/Jan/2024:00:00:00] "GET / HTTP/1.1" 200 {} "-" "x"'
    rows = weblog.parse_access_log(spark.createDataFrame(
        [(1, "f", request.format("9" * 30)), (2, "f", request.format(7))], "line_id long, file_name string, line string"))
    assert {r.line_id: (r.bytes, r.reason) for r in rows.collect()} == {1: (None, "invalid_bytes"), 2: (7, None)}
