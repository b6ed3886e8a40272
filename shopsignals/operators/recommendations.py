"""Products that a customer may want next, learned from everyone's purchases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.dates import as_of_date, before_day


def _best(products: np.ndarray, factors: np.ndarray, n: int):
    """The ``n`` products with the highest scores among those each customer has not bought."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                scores = np.array(part["taste"].to_pylist(), np.float32) @ factors.T
                for row, bought in enumerate(part["bought"]):
                    scores[row, np.searchsorted(products, bought.values.to_numpy())] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                row, place = np.nonzero(np.take_along_axis(scores, order, 1) > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [part["customer_id"].take(pa.array(row)), pa.array((place + 1).astype(np.int32)), pa.array(products[order[row, place]])],
                    ["customer_id", "rank", "product_id"],
                )

    return run


def product_recommendations(
    history: DataFrame, products: DataFrame, as_of: str | dt.date | None = None, n: int = 10, factors: int = 4
) -> DataFrame:
    """``n`` products for each customer: ``customer_id``, ``rank`` (1 is best) and ``product_id``.

    ``history`` is the combined sales fact. Lines after ``as_of``, without a
    customer or of products that are not in ``products`` don't count. Every
    customer and product gets ``factors`` numbers (alternating least squares
    on who bought what), whose products say how well the two fit.

    What grows with the sales stays distributed. Only the catalogue's factors
    go to every task, 24 bytes a product: 24 MB for a million products.
    """
    lines = history.where(before_day(history, "order_date", as_of_date(as_of) + dt.timedelta(days=1)) & F.col("customer_id").isNotNull())
    known = lines.join(products.select("product_id").distinct(), "product_id", "left_semi")
    # The factorisation takes 31-bit ids. The rare customers who share one share a taste, but not their purchases.
    short = F.pmod(F.xxhash64("customer_id"), F.lit((1 << 31) - 1)).cast("int")
    catalogue = np.array(sorted(r[0] for r in known.select("product_id").distinct().collect()), np.int64)
    if not len(catalogue):
        return known.select("customer_id", F.lit(1).alias("rank"), "product_id").limit(0)
    bought = known.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    number = F.pmod(F.xxhash64("product_id"), F.lit((1 << 31) - 1)).cast("int")
    pairs = bought.select("customer_id", "product_id", short.alias("user"), number.alias("item"), F.log1p("lines").cast("float").alias("weight"))
    als = ALS(rank=factors, maxIter=8, regParam=0.1, alpha=1.0, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="weight", seed=7)
    model = als.fit(pairs)
    items = pairs.select("product_id", "item").distinct().join(model.itemFactors, F.col("item") == F.col("id")).select("product_id", "features")
    learned = {r["product_id"]: r["features"] for r in items.collect()}
    matrix = np.array([learned[p] for p in catalogue.tolist()], np.float32)
    customers = pairs.groupBy("customer_id", "user").agg(F.collect_list("product_id").alias("bought"))  # bounded by the catalogue
    tastes = customers.join(model.userFactors, F.col("user") == F.col("id")).select("customer_id", "bought", F.col("features").alias("taste"))
    return tastes.mapInArrow(_best(catalogue, matrix, n), "customer_id long, rank int, product_id long")
