"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(vertex, component)``: the smallest vertex that each vertex of ``links`` (src, dst) can reach.

    Every vertex points at a smaller one of its component or at itself. In each
    round it takes the smallest that its neighbours point at, and then what
    that one points at, so paths shorten by half or more. Labels only fall, and
    their sum tells when a round has changed nothing.
    """
    both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = staged(both, "component-links")
    labels, before = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("component")).withColumnRenamed("src", "vertex"), None
    while True:
        labels = staged(labels, "component-labels")
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        seen = both.join(labels, both["dst"] == labels["vertex"]).select(F.col("src").alias("vertex"), "component")
        lowest = labels.unionByName(seen).groupBy("vertex").agg(F.min("component").alias("_at"))
        labels = lowest.join(labels.withColumnRenamed("vertex", "_at"), "_at").select("vertex", F.least("_at", "component").alias("component"))
