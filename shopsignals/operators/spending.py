"""Customer spending and the per-country top-spender ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.dates import as_of_date, at_or_after_day, trailing_start


def customer_spending(
    orders: DataFrame, as_of: str | dt.date | None = None, days: int = 365
) -> DataFrame:
    """Spend, order count and last purchase per customer over a trailing window.

    Rows with ``order_date`` at or after ``as_of - days`` (00:00 UTC) count;
    there is no upper bound, so future-dated orders are included. NULL
    customer ids form one group. ``total_orders`` counts non-NULL order ids,
    repeats and status updates included.

    Aggregation is partial per task before the shuffle, so a hot customer
    (e.g. a guest-checkout account) adds one row per task, not per order.
    """
    day = trailing_start(as_of_date(as_of), days)
    return (
        orders.where(at_or_after_day(orders, "order_date", day))
        .groupBy("customer_id")
        .agg(
            F.sum("total_amount").alias("total_spent"),
            F.count("order_id").alias("total_orders"),
            F.max("order_date").alias("last_purchase_date"),
        )
    )


def _ranked(spending: DataFrame, customers: DataFrame, n: int) -> DataFrame:
    # Competition ranking inside each country; the filter right after the
    # rank lets Spark insert a per-task group limit before the shuffle.
    by_country = Window.partitionBy("country").orderBy(F.col("total_spent").desc_nulls_last())
    return (
        spending.join(customers, "customer_id", "inner")
        .withColumn("spending_rank", F.rank().over(by_country))
        .where(F.col("spending_rank") <= n)
    )


def top_spenders(
    orders: DataFrame,
    customers: DataFrame,
    as_of: str | dt.date | None = None,
    days: int = 365,
    n: int = 10,
) -> DataFrame:
    """Top ``n`` spenders of the trailing window in each country, ties kept.

    Spending is joined to the customer table before ranking, so unknown
    customers take no rank and a customer listed twice appears twice. Equal
    totals share a rank and the next rank skips, so a country can return more
    than ``n`` rows. NULL country is its own group. ``full_name`` is NULL if
    either name part is NULL.
    """
    spending = customer_spending(orders, as_of, days)
    people = customers.select(
        "customer_id",
        "country",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
    )
    return _ranked(spending, people, n).select(
        "country",
        "customer_id",
        "full_name",
        "email",
        "total_spent",
        "total_orders",
        "last_purchase_date",
        "spending_rank",
    )


CUSTOMER_COLUMNS = [
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
    "created_at",
]


def top_spenders_matching(
    orders: DataFrame,
    customers: DataFrame,
    country_like: str = "United %",
    as_of: str | dt.date | None = None,
    days: int = 365,
    n: int = 10,
) -> DataFrame:
    """The per-country ranking for countries matching a SQL LIKE pattern.

    Ranks are computed within a country, so keeping only matching countries
    before the join gives the same ranks while reading fewer customers. The
    result carries every customer column and no ``full_name``.
    """
    spending = customer_spending(orders, as_of, days)
    people = customers.where(F.col("country").like(country_like)).select(
        "customer_id", *CUSTOMER_COLUMNS
    )
    return _ranked(spending, people, n).select(
        "customer_id",
        "total_spent",
        "total_orders",
        "last_purchase_date",
        *CUSTOMER_COLUMNS,
        "spending_rank",
    )


# Reference SQL (DuckDB) for the reports above; {as_of} is an ISO date.
CUSTOMER_SPENDING_SQL = """
SELECT customer_id, SUM(total_amount) AS total_spent, COUNT(order_id) AS total_orders,
       MAX(order_date) AS last_purchase_date
FROM shop_orders
WHERE order_date >= ((DATE '{as_of}' - 365)::TIMESTAMP AT TIME ZONE 'UTC')
GROUP BY customer_id
"""

TOP_SPENDERS_SQL = """
WITH spending AS (""" + CUSTOMER_SPENDING_SQL + """),
ranked AS (
  SELECT c.country, s.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email,
         s.total_spent, s.total_orders, s.last_purchase_date,
         CAST(RANK() OVER (PARTITION BY c.country ORDER BY s.total_spent DESC NULLS LAST) AS INTEGER)
           AS spending_rank
  FROM spending s JOIN customers c ON s.customer_id = c.customer_id
)
SELECT * FROM ranked WHERE spending_rank <= 10
"""

TOP_SPENDERS_MATCHING_SQL = """
WITH spending AS (""" + CUSTOMER_SPENDING_SQL + """),
ranked AS (
  SELECT s.customer_id, s.total_spent, s.total_orders, s.last_purchase_date,
         c.first_name, c.last_name, c.email, c.phone, c.address, c.city, c.state, c.zip_code,
         c.country, c.created_at,
         CAST(RANK() OVER (PARTITION BY c.country ORDER BY s.total_spent DESC NULLS LAST) AS INTEGER)
           AS spending_rank
  FROM spending s JOIN customers c ON s.customer_id = c.customer_id
)
SELECT * FROM ranked WHERE spending_rank <= 10 AND country LIKE 'United %'
"""
