"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(location: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, location: str, sql: str, ordered: bool = False):
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duckdb_rows(location, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in spark_rows] == \
               [tuple(_norm(v) for v in r) for r in duck]
    else:
        a, b = normalize(spark_rows), normalize(duck)
        missing, extra = b - a, a - b
        assert not missing and not extra, (
            f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
            f"{sum(extra.values())} only in Spark, e.g. {list(extra)[:3]}")
    return len(spark_rows)
