"""Fraud screening: suspicious logins, high-risk orders and their intersection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.dates import as_of_date, at_or_after_day, trailing_start


def suspicious_logins(
    logins: DataFrame,
    as_of: str | dt.date | None = None,
    days: int = 30,
    max_ips: int = 3,
    max_attempts: int = 10,
) -> DataFrame:
    """Customers with more than ``max_ips`` addresses or ``max_attempts`` logins.

    Window: ``login_date >= as_of - days``, no upper bound. Addresses are
    compared exactly as stored; a NULL address counts as an attempt only.
    The distinct count is planned by Spark as a (customer, address)
    pre-aggregation, so a service account with many addresses is spread
    over tasks by address.
    """
    day = trailing_start(as_of_date(as_of), days)
    return (
        logins.where(at_or_after_day(logins, "login_date", day))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("ip_address").alias("unique_ips"),
            F.count(F.lit(1)).alias("total_attempts"),
        )
        .where((F.col("unique_ips") > max_ips) | (F.col("total_attempts") > max_attempts))
    )


def high_risk_orders(
    orders: DataFrame,
    as_of: str | dt.date | None = None,
    days: int = 30,
    max_spent: float = 5000,
    max_orders: int = 5,
) -> DataFrame:
    """Customers with spend above ``max_spent`` or more than ``max_orders`` orders
    in the trailing window (both strict; a NULL total fails its test)."""
    day = trailing_start(as_of_date(as_of), days)
    return (
        orders.where(at_or_after_day(orders, "order_date", day))
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
        )
        .where((F.col("total_spent") > max_spent) | (F.col("order_count") > max_orders))
    )


def fraud_suspects(
    orders: DataFrame,
    logins: DataFrame,
    as_of: str | dt.date | None = None,
    days: int = 30,
    max_ips: int = 3,
    max_attempts: int = 10,
    max_spent: float = 5000,
    max_orders: int = 5,
) -> DataFrame:
    """Customers flagged by both rules in the same window; each id once, never NULL."""
    logins_flag = suspicious_logins(logins, as_of, days, max_ips, max_attempts)
    orders_flag = high_risk_orders(orders, as_of, days, max_spent, max_orders)
    return (
        logins_flag.select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .join(orders_flag.select("customer_id"), "customer_id", "left_semi")
    )


def fraud_suspect_details(
    orders: DataFrame,
    logins: DataFrame,
    as_of: str | dt.date | None = None,
    days: int = 30,
    max_ips: int = 3,
    max_attempts: int = 10,
    max_spent: float = 5000,
    max_orders: int = 5,
) -> DataFrame:
    """Fraud suspects with the login and order figures behind both flags."""
    logins_flag = suspicious_logins(logins, as_of, days, max_ips, max_attempts)
    orders_flag = high_risk_orders(orders, as_of, days, max_spent, max_orders)
    return logins_flag.where(F.col("customer_id").isNotNull()).join(
        orders_flag, "customer_id", "inner"
    ).select("customer_id", "unique_ips", "total_attempts", "order_count", "total_spent")


# Reference SQL (DuckDB); {as_of} is an ISO date.
SUSPICIOUS_LOGINS_SQL = """
SELECT customer_id, COUNT(DISTINCT ip_address) AS unique_ips, COUNT(*) AS total_attempts
FROM loginhistory WHERE login_date >= DATE '{as_of}' - 30
GROUP BY customer_id
HAVING COUNT(DISTINCT ip_address) > 3 OR COUNT(*) > 10
"""

HIGH_RISK_ORDERS_SQL = """
SELECT customer_id, COUNT(order_id) AS order_count, SUM(total_amount) AS total_spent
FROM shop_orders WHERE order_date >= ((DATE '{as_of}' - 30)::TIMESTAMP AT TIME ZONE 'UTC')
GROUP BY customer_id
HAVING SUM(total_amount) > 5000 OR COUNT(order_id) > 5
"""

FRAUD_SUSPECTS_SQL = (
    "SELECT DISTINCT l.customer_id FROM (" + SUSPICIOUS_LOGINS_SQL + ") l JOIN ("
    + HIGH_RISK_ORDERS_SQL + ") o ON l.customer_id = o.customer_id"
)

FRAUD_SUSPECT_DETAILS_SQL = (
    "SELECT l.customer_id, l.unique_ips, l.total_attempts, o.order_count, o.total_spent FROM ("
    + SUSPICIOUS_LOGINS_SQL + ") l JOIN (" + HIGH_RISK_ORDERS_SQL
    + ") o ON l.customer_id = o.customer_id"
)
