"""Order gaps, purchase cadence and churn risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.dates import as_of_date, utc_day


def order_gaps(orders: DataFrame) -> DataFrame:
    """Each order row with the date of the same customer's previous row.

    Rows are grouped by customer (NULL is one group) and ordered by
    ``order_date`` then ``order_id`` (NULL first).

    A single hot customer must not land in one task, so the ordering is
    split in two levels: rows are ordered within (customer, UTC day) buckets,
    and the first row of each bucket takes the latest time of the customer's
    previous active day, found with a window over the small per-day summary.
    The bucket key is spelled as NULL-safe columns shared by the join and
    the row window, so the order rows are shuffled once: the join's
    partitioning already satisfies the window.
    """
    day = utc_day(orders, "order_date")
    keyed = orders.select("customer_id", "order_id", "order_date", day.alias("_day")).select(
        "*",
        F.coalesce("customer_id", F.lit("0").cast(orders.schema["customer_id"].dataType)).alias("_kc"),
        F.col("customer_id").isNull().alias("_kcn"),
        F.coalesce(F.col("_day"), F.lit(dt.date(1970, 1, 1))).alias("_kd"),
        F.col("_day").isNull().alias("_kdn"),
    )
    bucket = ["_kc", "_kcn", "_kd", "_kdn"]
    previous_day = Window.partitionBy("_kc", "_kcn").orderBy(F.col("_kdn").desc(), F.col("_kd").asc())
    by_day = (
        keyed.groupBy(*bucket)
        .agg(F.max("order_date").alias("_day_last"))
        .withColumn("_prev_day_last", F.lag("_day_last").over(previous_day))
        .drop("_day_last")
    )
    in_day = Window.partitionBy(*bucket).orderBy(
        F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first()
    )
    joined = keyed.join(by_day, bucket, "inner")
    prev = F.when(F.row_number().over(in_day) == 1, F.col("_prev_day_last")).otherwise(
        F.lag("order_date").over(in_day)
    )
    return joined.select("customer_id", "order_id", "order_date", prev.alias("prev_order_date"))


def purchase_cadence(orders: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Order count, last order, days since it and mean gap per customer.

    All history is used. The mean of consecutive gaps telescopes to
    ``(last day - first day) / (rows - 1)``, so one aggregation replaces a
    sort-based window: no per-customer ordering, and a hot customer is
    reduced map-side like any other. NULL for a single row, 0 when every row
    falls on one day.
    """
    day = utc_day(orders, "order_date")
    stats = orders.select("customer_id", "order_id", "order_date", day.alias("_day")).groupBy(
        "customer_id"
    ).agg(
        F.count("order_id").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
        F.max("_day").alias("_last_day"),
        F.min("_day").alias("_first_day"),
        F.count("_day").alias("_dated"),
    )
    return stats.select(
        "customer_id",
        "total_orders",
        "last_order_date",
        F.datediff(F.lit(as_of_date(as_of)), F.col("_last_day")).alias("days_since_last_purchase"),
        F.when(
            F.col("_dated") > 1,
            F.datediff(F.col("_last_day"), F.col("_first_day")).cast("double")
            / (F.col("_dated") - 1).cast("double"),
        ).alias("avg_order_gap"),
    )


def churn_risk(
    orders: DataFrame, as_of: str | dt.date | None = None, multiplier: float = 2
) -> DataFrame:
    """Customers silent for more than ``multiplier`` times their mean gap.

    A single order (NULL gap) is never flagged; orders all on one day (gap 0)
    are flagged from the next day on. Longest silence first; the id as second
    sort key keeps the many customers of one day apart.
    """
    cadence = purchase_cadence(orders, as_of)
    return cadence.where(
        F.col("days_since_last_purchase") > F.lit(multiplier) * F.col("avg_order_gap")
    ).orderBy(F.col("days_since_last_purchase").desc(), "customer_id")


def churn_rule_backtest(
    orders: DataFrame, as_of: str | dt.date | None = None, days: int = 90, multiplier: float = 2
) -> DataFrame:
    """How well :func:`churn_risk` would have told, at each past month end, who orders again within ``days``.

    One row for each month with orders whose ``days`` are over by ``as_of``. The
    orders are read once: they are summed up by customer and month, and a
    customer's state at a month end runs on from one active month to the next.
    """
    day = utc_day(orders, "order_date")
    months = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", day.alias("_day"))
        .where(F.col("_day").isNotNull())
        .groupBy("customer_id", F.trunc("_day", "month").alias("_month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_day").alias("_from"), F.max("_day").alias("_last"))
    )
    order = Window.partitionBy("customer_id").orderBy("_month")
    state = months.select(
        "_month",
        "_last",
        F.sum("_n").over(order).alias("_n"),
        F.min("_from").over(order).alias("_first"),
        F.lead("_from").over(order).alias("_next"),
    )
    closed = F.trunc(F.date_sub(F.lit(as_of_date(as_of)), days - 1), "month")  # the first month that is too young
    until = F.add_months(F.least(F.coalesce(F.trunc("_next", "month"), closed), closed), -1)
    held = state.where(F.col("_month") <= until).withColumn("_at", F.explode(F.sequence("_month", until, F.expr("INTERVAL 1 MONTH"))))
    end = F.last_day("_at")
    gap = F.datediff("_last", "_first").cast("double") / (F.col("_n") - 1).cast("double")
    flagged = (F.col("_n") > 1) & (F.datediff(end, "_last") > F.lit(multiplier) * F.when(F.col("_n") > 1, gap))
    returned = F.coalesce(F.datediff("_next", end) <= days, F.lit(False))
    told = held.select(end.alias("month_end"), F.coalesce(flagged, F.lit(False)).alias("_flagged"), returned.alias("_returned"), (F.col("_at") == F.col("_month")).alias("_own"))
    return (
        told.groupBy("month_end")
        .agg(
            F.count_if("_flagged").alias("flagged"),
            F.count_if(F.col("_flagged") & F.col("_returned")).alias("flagged_returned"),
            F.count_if(~F.col("_flagged")).alias("others"),
            F.count_if(~F.col("_flagged") & F.col("_returned")).alias("others_returned"),
            F.bool_or("_own").alias("_ordered"),
        )
        .where("_ordered")
        .drop("_ordered")
    )


# Reference SQL (DuckDB); {as_of} is an ISO date.
ORDER_GAPS_SQL = """
SELECT customer_id, order_id, order_date,
       LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS FIRST)
         AS prev_order_date
FROM shop_orders
"""

PURCHASE_CADENCE_SQL = """
WITH o AS (
  SELECT customer_id, order_id, order_date, (order_date AT TIME ZONE 'UTC')::DATE AS d FROM shop_orders
), g AS (
  SELECT customer_id,
         date_diff('day', LAG(d) OVER (PARTITION BY customer_id ORDER BY order_date), d) AS gap
  FROM o
), gaps AS (
  SELECT customer_id, AVG(gap) AS avg_order_gap FROM g GROUP BY customer_id
), agg AS (
  SELECT customer_id, COUNT(order_id) AS total_orders, MAX(order_date) AS last_order_date,
         CAST(date_diff('day', MAX(d), DATE '{as_of}') AS INTEGER) AS days_since_last_purchase
  FROM o GROUP BY customer_id
)
SELECT a.customer_id, a.total_orders, a.last_order_date, a.days_since_last_purchase,
       CAST(g.avg_order_gap AS DOUBLE) AS avg_order_gap
FROM agg a JOIN gaps g ON a.customer_id IS NOT DISTINCT FROM g.customer_id
"""

CHURN_RISK_SQL = (
    "SELECT * FROM (" + PURCHASE_CADENCE_SQL + ") c WHERE days_since_last_purchase > 2 * avg_order_gap"
)
