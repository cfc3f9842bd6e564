"""Comparing Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("shop_products", "shop_customers", "shop_orders", "order_items", "catalogue_raw", "sales_sheet",
          "stock_moves", "incoming_orders", "incoming_items", "order_status_log")


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, Decimal)) or (isinstance(v, float) and not math.isnan(v) and not math.isinf(v)):
        d = Decimal(str(v)) if isinstance(v, float) else Decimal(v)
        return (2, format(round(d, 6).normalize(), "f"))
    if isinstance(v, float):
        return (3, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(norm(x) for x in v))
    return (6, str(v))


def rows_of(spark_rows) -> list[tuple]:
    return sorted(tuple(norm(v) for v in r) for r in spark_rows)


def duckdb_rows(source: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(source, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return sorted(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_rows, duck_rows, label=""):
    a, b = rows_of(spark_rows), duck_rows
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{label}: spark {len(a)} rows vs sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}")
