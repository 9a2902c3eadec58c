"""Approximate aggregates checked against exact answers computed in DuckDB."""

import math

from oracle import duckdb_rows
from starmart.plans import approx


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_daily_unique_visitors(spark, odd):
    _, exact = duckdb_rows(odd, """SELECT CAST(log_time AS DATE), count(DISTINCT customer_id)
                                   FROM web_hits WHERE customer_id IS NOT NULL GROUP BY 1""")
    exact = dict(exact)
    got = {r.day: r.approx_visitors for r in approx.run_approx_daily_unique_visitors(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_order_value_quantiles(spark, odd):
    _, rows = duckdb_rows(odd, """SELECT strftime(order_date, '%Y-%m'), list(total_amount)
                                  FROM purchase_orders WHERE order_date IS NOT NULL GROUP BY 1""")
    totals = dict(rows)
    got = approx.run_approx_order_value_quantiles(spark, odd).collect()
    assert {r.month for r in got} == set(totals)
    for r in got:
        values = totals[r.month]
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - math.ceil(q * n)) <= max(1, 0.01 * n)


def test_top_products(spark, small, odd):
    for location in (small, odd):
        _, rows = duckdb_rows(location, """SELECT product_id, count(*) FROM order_items
                                           WHERE product_id IS NOT NULL GROUP BY 1""")
        exact = dict(rows)
        got = {r.product_id: r.approx_lines for r in approx.run_approx_top_products(spark, location).collect()}
        assert len(got) == min(20, len(exact))
        c20 = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
        assert all(abs(got[p] - exact[p]) <= 0.01 * exact[p] for p in got)
        assert all(p in got for p, c in exact.items() if c >= 1.02 * c20)
        assert all(exact[p] >= 0.98 * c20 for p in got)
