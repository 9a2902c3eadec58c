"""Keyed tables after merges, against the rows they should hold."""

import datetime as dt
from decimal import Decimal

from starmart.operators import merge
from starmart.operators import warehouse as wh
from starmart.plans import incremental

ORDERS = ("order_id long, company_id long, customer_id long, order_date timestamp_ntz, "
          "created_at timestamp_ntz, updated_at timestamp_ntz")
ITEMS = ("order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2), "
         "created_at timestamp_ntz, updated_at timestamp_ntz")
OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
PRICE = Decimal("5.00")


def test_merges_replace_remove_and_compact(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k long, v string"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    rows = lambda: sorted(map(tuple, merge.read_keyed(spark, path, "k").collect()), key=str)
    merge.write_keyed(frame([(1, "a"), (2, "b"), (3, "c"), (None, "n")]), path)
    stored = {f: f.stat().st_mtime_ns for f in (tmp_path / "t/sets").rglob("*") if f.is_file()}
    merge.merge_keyed(path, frame([(2, "B"), (4, "d"), (None, "m")]), frame([(1, ""), (2, ""), (9, "")]), "k")
    assert rows() == sorted([(2, "B"), (3, "c"), (4, "d"), (None, "n"), (None, "m")], key=str)
    merge.merge_keyed(path, frame([(1, "again")]), frame([(4, "")]), "k")
    expected = sorted([(1, "again"), (2, "B"), (3, "c"), (None, "n"), (None, "m")], key=str)
    assert rows() == expected
    assert stored and all(f.stat().st_mtime_ns == time for f, time in stored.items())
    merge.compact(spark, path, "k")
    assert rows() == expected


def test_an_order_loses_its_only_line_and_days_are_renumbered(spark, tmp_path):
    path = str(tmp_path / "fact")
    day = lambda d: dt.datetime(2024, 5, d, 10)
    orders = [(2, 1, 1, day(2), OLD, OLD), (3, 1, 1, day(3), OLD, OLD)]
    items = [(20, 2, 7, 1, PRICE, OLD, OLD), (30, 3, 7, 2, PRICE, OLD, OLD)]
    incremental.load_fact_lines(spark.createDataFrame(items, ITEMS), spark.createDataFrame(orders, ORDERS), path)
    # Order 3 loses its date; a late order with a lower id makes its day the first.
    orders = spark.createDataFrame([orders[0], (3, 1, 1, None, OLD, NEW), (1, 1, 1, day(1), NEW, NEW)], ORDERS)
    items = spark.createDataFrame([*items, (10, 1, 7, 3, PRICE, NEW, NEW)], ITEMS)
    incremental.merge_fact_lines(spark, path, items, orders, since=NEW)
    found = incremental.read_fact_lines(spark, path, wh.dim_date(orders))
    assert sorted((r.order_item_id, r.date_id) for r in found.collect()) == [(10, 1), (20, 2)]
