"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SHOP_TABLES = [
    "customers",
    "shop_orders",
    "order_items",
    "products",
    "historical_customer_sales",
    "loginhistory",
    "enterprisecampaigns",
    "customersupport",
    "usage_history",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return f if not math.isnan(f) else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 2)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_bag(spark_rows, duck_rows, context: str = "") -> None:
    left = sorted((tuple(_canon(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_canon(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"{context}: {len(left)} rows vs {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{context}: row width differs: {a} vs {b}"
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{context}: row {i} differs:\n  got      {a}\n  expected {b}")


def check_against_sql(df, sql: str, folder: str, context: str = "") -> int:
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same_bag(got, expected, context)
    return len(got)
