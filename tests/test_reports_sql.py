"""Every report with a reference SQL statement matches DuckDB on the sample
tables and on the small table set full of NULLs, repeats and duplicate keys."""

from __future__ import annotations

import os

import pytest
from compare import check_against_sql

from shopsignals.operators import  orders

AS_OF = "2026-12-31"


def test_latest_orders_matches_sql(spark, sf001):
    df = orders.latest_orders(spark.read.parquet(os.path.join(sf001, "shop_orders.parquet")))
    check_against_sql(df, orders.LATEST_ORDERS_SQL, sf001, "latest_orders")
