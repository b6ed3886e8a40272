"""Reports that combine churn, fraud, spending and segments per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.churn import CHURN_RISK_SQL, churn_risk
from shopsignals.operators.fraud import FRAUD_SUSPECTS_SQL, fraud_suspects
from shopsignals.operators.sales import CUSTOMER_SEGMENTS_SQL, customer_segments, sales_lines
from shopsignals.operators.spending import CUSTOMER_SPENDING_SQL, customer_spending


def churn_by_segment(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Customers and churn-risk customers per spending segment."""
    segments = customer_segments(sales_lines(orders, order_items, products)).where(
        F.col("customer_id").isNotNull()
    )
    at_risk = churn_risk(orders, as_of).select(F.col("customer_id").alias("_risk_id")).where(
        F.col("_risk_id").isNotNull()
    )
    joined = segments.join(at_risk, segments["customer_id"] == at_risk["_risk_id"], "left")
    return (
        joined.groupBy("customer_segment")
        .agg(F.count("customer_id").alias("customers"), F.count("_risk_id").alias("at_risk"))
        .select(
            "customer_segment",
            "customers",
            "at_risk",
            (F.lit(100.0) * F.col("at_risk") / F.col("customers")).alias("at_risk_pct"),
        )
    )


def customer_profile_report(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    logins: DataFrame,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """One row per known customer: last-year spend, churn risk, fraud
    suspicion and spending segment. Every joined side has one row per id,
    so the left joins never multiply rows."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    spend = customer_spending(orders, as_of, 365).select("customer_id", "total_spent", "total_orders")
    churn = churn_risk(orders, as_of).select("customer_id", F.lit(True).alias("_churn"))
    fraud = fraud_suspects(orders, logins, as_of).select("customer_id", F.lit(True).alias("_fraud"))
    segs = customer_segments(sales_lines(orders, order_items, products)).select(
        "customer_id", "customer_segment"
    )
    return (
        ids.join(spend, "customer_id", "left")
        .join(churn, "customer_id", "left")
        .join(fraud, "customer_id", "left")
        .join(segs, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("total_spent"), F.lit(0.0)).alias("total_spent"),
            F.coalesce(F.col("total_orders"), F.lit(0).cast("long")).alias("total_orders"),
            F.coalesce(F.col("_churn"), F.lit(False)).alias("at_churn_risk"),
            F.coalesce(F.col("_fraud"), F.lit(False)).alias("fraud_suspect"),
            "customer_segment",
        )
    )


# Reference SQL (DuckDB); {as_of} is an ISO date.
CHURN_BY_SEGMENT_SQL = (
    "WITH seg AS (" + CUSTOMER_SEGMENTS_SQL + "), risk AS (SELECT DISTINCT customer_id FROM ("
    + CHURN_RISK_SQL + ") c WHERE customer_id IS NOT NULL) "
    "SELECT s.customer_segment, COUNT(s.customer_id) AS customers, COUNT(r.customer_id) AS at_risk, "
    "CAST(100 AS DOUBLE) * COUNT(r.customer_id) / COUNT(s.customer_id) AS at_risk_pct "
    "FROM seg s LEFT JOIN risk r ON s.customer_id = r.customer_id "
    "WHERE s.customer_id IS NOT NULL GROUP BY s.customer_segment"
)

CUSTOMER_PROFILE_REPORT_SQL = (
    "WITH ids AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL), "
    "sp AS (" + CUSTOMER_SPENDING_SQL + "), ch AS (SELECT * FROM (" + CHURN_RISK_SQL + ") c), "
    "fr AS (" + FRAUD_SUSPECTS_SQL + "), sg AS (" + CUSTOMER_SEGMENTS_SQL + ") "
    "SELECT ids.customer_id, COALESCE(sp.total_spent, 0) AS total_spent, "
    "COALESCE(sp.total_orders, 0) AS total_orders, ch.customer_id IS NOT NULL AS at_churn_risk, "
    "fr.customer_id IS NOT NULL AS fraud_suspect, sg.customer_segment "
    "FROM ids LEFT JOIN sp ON ids.customer_id = sp.customer_id "
    "LEFT JOIN ch ON ids.customer_id = ch.customer_id "
    "LEFT JOIN fr ON ids.customer_id = fr.customer_id "
    "LEFT JOIN sg ON ids.customer_id = sg.customer_id"
)
