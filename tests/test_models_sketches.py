"""Approximate and model-based reports checked by their laws: error bounds
against exact counts, held-out accuracy, and a brute-force forecast."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from shopsignals.operators import orders, sketches
from shopsignals.plans import reports

AS_OF = dt.date(2026, 12, 31)


def test_distinct_estimates_within_bounds(spark, sf001):
    o = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    est = {r.year_month: r.buyers_estimate for r in sketches.approx_monthly_buyers(o).collect()}
    exact = {r.ym: r.n for r in o.groupBy(F.date_format("order_date", "yyyy-MM").alias("ym"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_big_distinct_estimate_error(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 150_000).alias("x"), F.lit("m").alias("g"))
    est = df.groupBy("g").agg(sketches.distinct_estimate("x").alias("e")).first().e
    assert abs(est - 150_000) <= 0.05 * 150_000


def test_quantiles_are_amounts_in_rank_tolerance(spark, sf001):
    o = spark.read.parquet(f"{sf001}/shop_orders.parquet").where(F.col("total_amount") > 0)
    q = sketches.approx_amount_quantiles(o).orderBy(F.desc("orders")).first()
    month = o.where(F.date_format("order_date", "yyyy-MM") == q.year_month)
    values = sorted(r.total_amount for r in month.collect())
    n = len(values)
    assert q.orders == n and q.p50 <= q.p90 <= q.p99
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    n = items.count()
    got = {r.product_id: r.lines_estimate for r in sketches.approx_top_products(items).collect()}
    exact = {r.product_id: r["count"] for r in items.where(F.col("product_id").isNotNull())
             .groupBy("product_id").count().collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert p not in got


def test_sample_is_reproducible_and_sized(spark, sf001):
    o = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    n = o.count()
    a = orders.sample_orders(o, 0.01, seed=3)
    b = orders.sample_orders(o, 0.01, seed=3)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert abs(a.count() - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    samples = []
    for size in ("128k", "1m", "64m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, orders.sample_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet")).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] == samples[2] and samples[0]
