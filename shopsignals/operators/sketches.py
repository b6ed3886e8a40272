"""Approximate reports built on mergeable sketches.

HyperLogLog sketches (``hll_sketch_agg``) and quantile summaries
(``percentile_approx``) are partial aggregates: each task keeps a small
fixed-size state per group and only those states cross the network, so a
month or customer holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.dates import year_month

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14


def distinct_estimate(col: str, lg_k: int = HLL_LG_K):
    """Estimated distinct non-NULL values of ``col`` as a double.

    The sketch keeps exact coupons while the group is small, so small
    counts come back exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_monthly_buyers(orders: DataFrame) -> DataFrame:
    """Orders (non-NULL ids) and estimated distinct buyers per UTC month."""
    return orders.groupBy(year_month(orders, "order_date").alias("year_month")).agg(
        F.count("order_id").alias("orders"),
        distinct_estimate("customer_id").alias("buyers_estimate"),
    )


def approx_login_reach(logins: DataFrame) -> DataFrame:
    """Logins and estimated distinct addresses and customers per month."""
    return logins.groupBy(year_month(logins, "login_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("logins"),
        distinct_estimate("ip_address").alias("ips_estimate"),
        distinct_estimate("customer_id").alias("customers_estimate"),
    )


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of positive order amounts per month.

    Each value is one of the month's amounts, with rank error at most
    ``1/accuracy`` of the month's rows.
    """
    positive = orders.where(F.col("total_amount") > 0)
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        positive.groupBy(year_month(positive, "order_date").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "year_month",
            "orders",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def approx_top_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with line counts.

    Counting per product is a partial aggregation whose state is one number
    per product per task, so the counts are exact at the cost of a sketch.
    The total line count is a scalar subquery of the same plan.
    """
    total = order_items.select(F.count(F.lit(1))).scalar()
    counts = order_items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return counts.where(F.col("_lines") >= F.lit(share) * total).select(
        "product_id", F.col("_lines").cast("double").alias("lines_estimate")
    )
