"""Retention, the checkout funnel, lead reports and the account of a refresh."""

import datetime as dt
import math
import random

import pytest
from oracle import assert_same

from starmart.contracts import EXTRACTED
from starmart.plans import customers, lead_reports, reconcile, web

JOBS = [(customers.run_customer_retention, customers.CUSTOMER_RETENTION_SQL),
        (customers.run_checkout_funnel, customers.CHECKOUT_FUNNEL_SQL),
        (lead_reports.run_leads_to_sales, lead_reports.LEADS_TO_SALES_SQL),
        (web.run_orders_by_catalogued_device, web.ORDERS_BY_CATALOGUED_DEVICE_SQL)]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_same_as_sql(spark, request, folder, job, sql):
    location = request.getfixturevalue(folder)
    assert assert_same(job(spark, location), location, sql) > 0


def test_funnel_steps_come_in_order_within_a_month(spark):
    # Made-up requests: (address, day of January, path, status).
    rows = [("a", 1, "/catalog", 200), ("a", 2, "/cart?x=/catalog", 200), ("a", 3, "/checkout", 500), ("a", 3, "/checkout", 200),
            ("b", 1, "/checkout", 200), ("b", 2, "/cart", 200), ("b", 3, "/catalog/7", 200), ("b", 3, "/cart", 200),
            ("c", 30, "/catalog", 200), ("c", 33, "/cart", 200), ("d", 1, "/catalogue", 200), ("e", 40, "/", 404)]
    requests = spark.createDataFrame([(i, ip, dt.datetime(2023, 12, 31) + dt.timedelta(days=day), path, status)
                                      for i, (ip, day, path, status) in enumerate(rows)],
                                     "line_id long, client_ip string, log_time timestamp_ntz, path string, status int")
    found = {tuple(r) for r in customers.checkout_funnel(requests).collect()}
    assert found == {("2024-01", 4, 3, 2, 1), ("2024-02", 1, 0, 0, 0)}


def made_up_leads(n, seed=0):
    """Leads over 12 months whose chance grows with their score and depends on their source."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        source, score = rng.choice(["Referral", "Website", None]), rng.choice([None, *range(2, 101)])
        chance = 1 / (1 + math.exp(3.5 - 0.06 * (score or 50) - (source == "Referral")))
        day = dt.date(2022, 9, 1) + dt.timedelta(days=rng.randrange(365))
        rows.append((f"lead-{i}", day, "Converted" if rng.random() < chance else "New", source, score, rng.choice(["Ab SRL", "Cd & Co", None, " "])))
    return rows


LEADS = "source_lead_id string, contact_date date, lead_status string, lead_source string, engagement_score int, company_name string"


def test_backtest_ranks_leads_and_learns_from_earlier_months_only(spark):
    rows = made_up_leads(3000)
    found = lead_reports.lead_scoring_backtest(spark.createDataFrame(rows, LEADS)).collect()
    assert len(found) == sum(r[1] >= dt.date(2023, 3, 1) for r in rows)
    yes, no = ([r.probability for r in found if r.converted == kind] for kind in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert wins > 0.8
    assert abs(sum(yes + no) / len(found) - len(yes) / len(found)) < 0.05

    changed = [(*r[:2], "Converted" if r[1] >= dt.date(2023, 5, 10) else r[2], *r[3:]) for r in rows]
    again = {r.source_lead_id: r for r in lead_reports.lead_scoring_backtest(spark.createDataFrame(changed, LEADS)).collect()}
    same = {r.contact_date.month: True for r in found}
    for r in found:
        same[r.contact_date.month] &= again[r.source_lead_id].probability == pytest.approx(r.probability, abs=1e-12)
    assert same == {month: month <= 5 for month in same}
    first = lead_reports.lead_scoring_backtest(spark.createDataFrame(rows, LEADS), since="2022-09-01")
    assert first.where("probability is null or not probability between 0 and 1").count() == 0 and first.count() == 3000


def test_nothing_is_published_without_companies(spark, small, tmp_path):
    for name in EXTRACTED:
        table = spark.read.parquet(f"{small}/{name}.parquet")
        (table.limit(0) if name == "companies" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    found = reconcile.run_refresh_reconciliation(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert found and "published" not in {r.outcome for r in found}
