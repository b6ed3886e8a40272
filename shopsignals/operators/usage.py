"""Product feature usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.dates import year_month


def feature_usage_monthly(usage: DataFrame) -> DataFrame:
    """Per feature and month of use: usage rows, active customers (distinct
    non-NULL ids), sessions and minutes (NULL minutes skipped)."""
    return usage.groupBy("feature", year_month(usage, "usage_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("minutes").alias("minutes"),
    )


# Reference SQL (DuckDB).
FEATURE_USAGE_MONTHLY_SQL = """
SELECT feature, strftime(usage_date, '%Y-%m') AS year_month, COUNT(*) AS usage_rows,
       COUNT(DISTINCT customer_id) AS active_customers, CAST(SUM(sessions) AS BIGINT) AS sessions,
       SUM(minutes) AS minutes
FROM usage_history GROUP BY 1, 2
"""
