"""Cleaning of raw customers and orders, and accounting of rejected rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.dates import as_of_date, on_or_before_day_start
from shopsignals.functions.text import digits_only, email_pattern, trim_spaces

CLEAN_CUSTOMER_COLUMNS = [
    "customer_id",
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
CLEAN_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]


def valid_customer(strict_email: bool = False):
    """Row predicate of customer cleaning: an id and a plausible raw e-mail."""
    return F.col("customer_id").isNotNull() & F.col("email").rlike(email_pattern(strict_email))


def clean_customers(customers: DataFrame, strict_email: bool = False) -> DataFrame:
    """Drop rows without an id or a plausible e-mail, normalise text, dedupe.

    The e-mail test runs on the raw value. Names and address lose spaces at
    both ends, e-mail is trimmed and lower-cased, the phone keeps its digits
    and the zip code becomes text. Duplicates are removed over all eleven
    cleaned columns, so rows differing only in e-mail case or padding merge.
    The dedupe is a grouped aggregation with map-side combine, so heavily
    replayed rows shrink before the shuffle.
    """
    return (
        customers.where(valid_customer(strict_email))
        .select(
            "customer_id",
            trim_spaces(F.col("first_name")).alias("first_name"),
            trim_spaces(F.col("last_name")).alias("last_name"),
            F.lower(trim_spaces(F.col("email"))).alias("email"),
            digits_only(F.col("phone")).alias("phone"),
            trim_spaces(F.col("address")).alias("address"),
            "city",
            "state",
            F.col("zip_code").cast("string").alias("zip_code"),
            "country",
            "created_at",
        )
        .distinct()
    )


def _order_rules(orders: DataFrame, as_of: dt.date):
    return {
        "null_id": F.col("order_id").isNull() | F.col("customer_id").isNull(),
        "bad_amount": F.col("total_amount").isNull() | (F.col("total_amount") <= 0),
        "future_date": ~F.coalesce(on_or_before_day_start(orders, "order_date", as_of), F.lit(False)),
    }


def clean_orders(
    orders: DataFrame, customers_clean: DataFrame, as_of: str | dt.date | None = None
) -> DataFrame:
    """Keep positive, non-future orders of valid customers; amount as money.

    ``customers_clean`` is the output of :func:`clean_customers` (only its
    ``customer_id`` is used, as a semi join). An order later on the ``as_of``
    day counts as future. The amount is tested on the raw double, then
    rounded half up to decimal(10,2); values too large become NULL. Duplicate
    rows are removed after the cast.
    """
    day = as_of_date(as_of)
    kept = orders.where(
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & (F.col("total_amount") > 0)
        & on_or_before_day_start(orders, "order_date", day)
    )
    ids = customers_clean.select("customer_id")
    return (
        kept.join(ids, "customer_id", "left_semi")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            F.expr("try_cast(total_amount AS DECIMAL(10,2))").alias("total_amount"),
        )
        .distinct()
    )


def rejected_rows(
    customers: DataFrame,
    orders: DataFrame,
    as_of: str | dt.date | None = None,
    strict_email: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Raw rows that cleaning drops, each with the first rule it fails.

    Returns (customer rejects, order rejects), each the raw columns plus
    ``reason``. Rows removed only as repeats are not rejects. The known-customer
    test is a left join against the distinct valid ids, which Spark plans as
    a shuffle join (or a broadcast when the id set is small).
    """
    day = as_of_date(as_of)
    cust_reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_id"))
        .when(~F.coalesce(F.col("email").rlike(email_pattern(strict_email)), F.lit(False)), F.lit("bad_email"))
    )
    cust_rejects = customers.withColumn("reason", cust_reason).where(F.col("reason").isNotNull())

    valid_ids = (
        customers.where(valid_customer(strict_email))
        .select(F.col("customer_id").alias("_known_id"))
        .distinct()
    )
    rules = _order_rules(orders, day)
    flagged = orders.join(valid_ids, orders["customer_id"] == valid_ids["_known_id"], "left")
    order_reason = (
        F.when(rules["null_id"], F.lit("null_id"))
        .when(F.col("_known_id").isNull(), F.lit("unknown_customer"))
        .when(rules["bad_amount"], F.lit("bad_amount"))
        .when(rules["future_date"], F.lit("future_date"))
    )
    order_rejects = (
        flagged.withColumn("reason", order_reason)
        .where(F.col("reason").isNotNull())
        .drop("_known_id")
    )
    return cust_rejects, order_rejects


def cleaning_rejects(
    customers: DataFrame,
    orders: DataFrame,
    as_of: str | dt.date | None = None,
    strict_email: bool = False,
) -> DataFrame:
    """Count rejected raw rows by table and first failing rule."""
    cust, ords = rejected_rows(customers, orders, as_of, strict_email)
    counts = cust.groupBy("reason").count().withColumn("source_table", F.lit("customers")).unionByName(
        ords.groupBy("reason").count().withColumn("source_table", F.lit("shop_orders"))
    )
    return counts.select("source_table", "reason", F.col("count").alias("rejected_rows"))


# Reference SQL (DuckDB); {as_of} is an ISO date.
def _clean_customers_sql(pattern: str) -> str:
    return f"""
SELECT DISTINCT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
       trim(address, ' ') AS address, city, state, CAST(zip_code AS VARCHAR) AS zip_code, country, created_at
FROM customers
WHERE customer_id IS NOT NULL AND regexp_matches(email, '{pattern}')
"""


CLEAN_CUSTOMERS_SQL = _clean_customers_sql("^[^@]+@[^@]+.[^@]+$")
CLEAN_CUSTOMERS_STRICT_SQL = _clean_customers_sql(r"^[^@]+@[^@]+\.[^@]+$")

CLEAN_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, status, TRY_CAST(total_amount AS DECIMAL(10,2)) AS total_amount
FROM shop_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount > 0
  AND order_date <= (DATE '{as_of}'::TIMESTAMP AT TIME ZONE 'UTC')
  AND customer_id IN (SELECT customer_id FROM (""" + CLEAN_CUSTOMERS_SQL + """))
"""

CLEANING_REJECTS_SQL = """
WITH c AS (
  SELECT CASE WHEN customer_id IS NULL THEN 'null_id'
              WHEN email IS NULL OR NOT regexp_matches(email, '^[^@]+@[^@]+.[^@]+$') THEN 'bad_email' END AS reason
  FROM customers
), ids AS (
  SELECT DISTINCT customer_id FROM customers
  WHERE customer_id IS NOT NULL AND regexp_matches(email, '^[^@]+@[^@]+.[^@]+$')
), o AS (
  SELECT CASE WHEN order_id IS NULL OR o.customer_id IS NULL THEN 'null_id'
              WHEN ids.customer_id IS NULL THEN 'unknown_customer'
              WHEN total_amount IS NULL OR total_amount <= 0 THEN 'bad_amount'
              WHEN NOT (order_date <= (DATE '{as_of}'::TIMESTAMP AT TIME ZONE 'UTC')) THEN 'future_date' END AS reason
  FROM shop_orders o LEFT JOIN ids ON o.customer_id = ids.customer_id
)
SELECT 'customers' AS source_table, reason, COUNT(*) AS rejected_rows FROM c WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'shop_orders', reason, COUNT(*) FROM o WHERE reason IS NOT NULL GROUP BY reason
"""
