"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(sales: DataFrame, block: int = 100) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    ``lift`` is 1 where two products meet as often as independent ones would.
    Every pair is counted, however rare; quantities and repeated lines don't
    matter.

    An order of k products has k² / 2 pairs. Its products are split into blocks
    of ``block``, and each two blocks are paired on their own, so that a very
    large order is spread over many tasks.
    """
    orders = sales.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    products = orders.select("order_id", F.size("products").alias("n"), F.posexplode("products").alias("place", "product"))
    own, last = F.expr(f"place div {block}"), F.expr(f"(n - 1) div {block}")
    left = products.select("order_id", F.col("product").alias("product_a"), own.alias("_a"), F.explode(F.sequence(own, last)).alias("_b"))
    right = products.select("order_id", F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), own)).alias("_a"), own.alias("_b"))
    pairs = (
        left.join(right, ["order_id", "_a", "_b"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )
    sold = products.groupBy("product").agg(F.count(F.lit(1)).alias("_orders"))
    total = sales.agg(F.count_distinct("order_id")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(sold.withColumnsRenamed({"product": f"product_{side}", "_orders": f"orders_{side}"}), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", (F.col("orders_both").cast("double") * total / expected).alias("lift")
    )
