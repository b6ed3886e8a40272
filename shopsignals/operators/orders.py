"""Order versions: latest version per order, and reproducible samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "ingested_at"]


def latest_orders(feed: DataFrame) -> DataFrame:
    """One row per non-NULL order id: its latest version.

    The latest row has the greatest ``ingested_at``; ties go to the greatest
    status, then the greatest amount (NULL lowest in both). The rule is a
    maximum over a struct, so it is associative and idempotent: merging the
    feed in any batches, or a batch twice, gives the same table, and the
    reduction runs map-side for orders with many versions.
    """
    latest = F.max(
        F.struct(
            F.col("ingested_at").alias("ingested_at"),
            F.col("status").alias("status"),
            F.col("total_amount").alias("total_amount"),
            F.col("customer_id").alias("customer_id"),
            F.col("order_date").alias("order_date"),
        )
    ).alias("_v")
    return (
        feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", *[F.col(f"_v.{c}").alias(c) for c in ORDER_COLUMNS[1:]])
    )


def order_status_history(feed: DataFrame) -> DataFrame:
    """Each status an order has had: ``order_id``, ``status``, ``valid_from`` and ``valid_to`` (NULL: still).

    Rows that arrive at the same time count as one version, the one that
    :func:`latest_orders` keeps. A status that comes back gets a new row.
    """
    version = F.max(F.struct("status", "total_amount", "customer_id", "order_date")).alias("_v")
    versions = feed.where(F.col("order_id").isNotNull()).groupBy("order_id", "ingested_at").agg(version)
    order = Window.partitionBy("order_id").orderBy("ingested_at")
    before = F.lag(F.struct("_v.status")).over(order)
    starts = versions.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.status").eqNullSafe(F.col("_v.status")))
    return starts.select(
        "order_id", F.col("_v.status").alias("status"), F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(order).alias("valid_to")
    )


def sample_orders(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row of a Parquet table kept independently with ``fraction``.

    A row is drawn by its file and its place in it, so the same seed and files
    give the same rows however Spark splits the files into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return orders.where(F.pmod(place, F.lit(1 << 40)) < round(fraction * (1 << 40)))


# Reference SQL (DuckDB).
LATEST_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status, total_amount, ingested_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST,
         status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
         order_date DESC NULLS LAST) AS rn
  FROM shop_orders WHERE order_id IS NOT NULL
) WHERE rn = 1
"""
