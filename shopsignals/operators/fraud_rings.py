"""Groups of customers linked by shared login addresses (possible fraud rings)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.dates import as_of_date, at_or_after_day, trailing_start
from shopsignals.plans.settings import shared_root


def shared_ip_links(
    logins: DataFrame,
    as_of: str | dt.date | None = None,
    days: int = 30,
    max_sharing: int = 20,
) -> DataFrame:
    """Undirected links ``(src, dst)`` between customers sharing an address.

    An address used by 2..``max_sharing`` distinct customers links them all;
    busier addresses are shared gateways and ignored. Instead of every pair
    of an address's customers, each customer is linked to the address's
    smallest customer id: the same connected groups from a number of links
    linear in (address, customer) pairs.
    """
    since = trailing_start(as_of_date(as_of), days)
    recent = (
        logins.where(
            at_or_after_day(logins, "login_date", since)
            & F.col("customer_id").isNotNull()
            & F.col("ip_address").isNotNull()
        )
        .select("ip_address", "customer_id")
        .distinct()
    )
    per_ip = recent.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("_users"), F.min("customer_id").alias("_hub")
    )
    shared = per_ip.where((F.col("_users") >= 2) & (F.col("_users") <= max_sharing)).select(
        "ip_address", "_hub"
    )
    return (
        recent.join(shared, "ip_address", "inner")
        .where(F.col("customer_id") != F.col("_hub"))
        .select(F.col("customer_id").alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected edge list with its component's
    smallest vertex id. Returns ``(vertex, component)``.

    Iterates min-label propagation along edges plus pointer jumping
    (``label = label(label)``), which needs a number of rounds logarithmic in
    the component diameter for typical graphs. Each round is a pair of
    joins and a grouped minimum; its result is checkpointed to the shared
    checkpoint folder so lineage stays short and a lost executor only
    recomputes one round. Labels only decrease, so the loop ends.
    """
    shared_root(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    labels = (
        both.groupBy("src")
        .agg(F.min("dst").alias("_m"))
        .select(F.col("src").alias("vertex"), F.least("src", "_m").alias("label"))
        .checkpoint()
    )
    while True:
        pushed = (
            both.join(labels, both["src"] == labels["vertex"])
            .groupBy("dst")
            .agg(F.min("label").alias("_cand"))
        )
        stepped = labels.join(pushed, labels["vertex"] == pushed["dst"], "left").select(
            "vertex", F.least("label", F.coalesce("_cand", "label")).alias("label")
        )
        hop = stepped.select(F.col("vertex").alias("_v2"), F.col("label").alias("_l2"))
        jumped = stepped.join(hop, stepped["label"] == hop["_v2"], "left").select(
            "vertex", F.least("label", F.coalesce("_l2", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "vertex")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("vertex", F.col("label").alias("component"))


def shared_ip_customer_groups(
    logins: DataFrame,
    as_of: str | dt.date | None = None,
    days: int = 30,
    max_sharing: int = 20,
) -> DataFrame:
    """One row per customer in a group of two or more linked customers:
    ``customer_id``, ``group_id`` (smallest id in the group), ``group_size``."""
    shared_root(logins.sparkSession)
    links = shared_ip_links(logins, as_of, days, max_sharing).checkpoint()  # read again in each round
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("vertex").alias("customer_id"),
        F.col("component").alias("group_id"),
        "group_size",
    )


# Reference SQL (DuckDB): the same links and a recursive reachability closure.
SHARED_IP_CUSTOMER_GROUPS_SQL = """
WITH RECURSIVE recent AS (
  SELECT DISTINCT ip_address, customer_id FROM loginhistory
  WHERE login_date >= DATE '{as_of}' - 30 AND customer_id IS NOT NULL AND ip_address IS NOT NULL
), shared AS (
  SELECT ip_address FROM recent GROUP BY ip_address HAVING COUNT(*) BETWEEN 2 AND 20
), members AS (
  SELECT r.ip_address, r.customer_id FROM recent r JOIN shared s USING (ip_address)
), edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
  FROM members a JOIN members b ON a.ip_address = b.ip_address AND a.customer_id <> b.customer_id
), reach(v, lbl) AS (
  SELECT DISTINCT src, src FROM edges
  UNION
  SELECT e.dst, r.lbl FROM reach r JOIN edges e ON r.v = e.src
), comp AS (
  SELECT v, MIN(lbl) AS group_id FROM reach GROUP BY v
)
SELECT v AS customer_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM comp
"""
