"""Mix sources to target weights under one token budget.

Sources hang in a tree (domain, language, source). The budget flows down by
weight. A node can take only what its sources hold, each document at most
``epochs`` times; what it can't take goes to its siblings by their weights, and
only what all of them can't take goes to the parent's siblings.

Each source then gives whole epochs and the first part of one more, in an order
drawn anew for each epoch. That part is described by one cut value per source,
so documents are chosen where they lie and are never sorted or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm.storage import staged

LEVELS = ("domain", "lang", "source")
#: Domains that sources are dealt into, and the target weights; what isn't named weighs 1.
DOMAINS = ("web", "reference", "forum", "archive")
WEIGHTS = {"domain": {"web": 4, "reference": 3, "forum": 2}, "lang": {"en": 6, "de": 2, "fr": 2}, "source": {}}
#: Each epoch's order is cut into this many slices to find where a token count is reached.
_SLICE_BITS = 12


def word_count(text: str = "text") -> Column:
    """Words split at white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_domain(source: str = "source") -> Column:
    """The domain of a source, by the checksum of its name (NULL: the first)."""
    slot = F.coalesce(F.crc32(F.col(source).cast("binary")) % len(DOMAINS), F.lit(0))
    return F.element_at(F.array(*map(F.lit, DOMAINS)), (slot + 1).cast("int"))


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    value = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        value = F.when(F.col(level) == name, float(weight)).otherwise(value)
    return value


def _shared_out(nodes: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by weight, none above its ``room``.

    Nodes are taken by room per weight. Those that fill up at the common rate
    take all their room; the rest share what is left by weight. A node without
    weight gets nothing.
    """
    wanted = F.col("weight") > 0
    nodes = nodes.withColumns({"room": F.when(wanted, F.col("room")).otherwise(0.0), "weight": F.when(wanted, F.col("weight")).otherwise(1.0)})
    order = Window.partitionBy(*(parent or [F.lit(0)])).orderBy(F.col("room") / F.col("weight"), F.col(level).asc_nulls_first())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_of_it = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nodes = nodes.withColumn(
        "_rate", (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ).withColumn("_full", F.col("room") <= F.col("_rate") * F.col("weight"))
    rate = F.first(F.when(~F.col("_full"), F.col("_rate")), ignorenulls=True).over(all_of_it)
    filled = F.max(F.when(~F.col("_full"), 1).otherwise(0)).over(before)  # behind the first that isn't full, none is
    nodes = nodes.withColumn("_common", rate).withColumn("_open", (F.coalesce(filled, F.lit(0)) == 1) | ~F.col("_full"))
    share = F.when(F.col("_open"), F.least("room", F.col("_common") * F.col("weight"))).otherwise(F.col("room"))
    return nodes.withColumn("budget", share).drop("_rate", "_full", "_common", "_open")


def budget_sources(
    sources: DataFrame, budget: float, epochs: int, weights: dict[str, dict[str, float]], levels: tuple[str, ...] = LEVELS
) -> DataFrame:
    """Tokens that each source gives: ``sources`` (levels, ``tokens``) with ``budget``."""
    frame = sources.withColumn("room", F.col("tokens") * float(epochs)).withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        path = list(levels[: depth + 1])
        nodes = frame.groupBy(*path).agg(F.sum("room").alias("room"), F.first("budget").alias("budget"))
        nodes = _shared_out(nodes.withColumn("weight", _weight(level, weights)), path[:-1], level)
        same = [F.col(f"frame.{c}").eqNullSafe(F.col(f"nodes.{c}")) for c in path]
        condition = same[0]
        for more in same[1:]:
            condition = condition & more
        frame = frame.alias("frame").join(nodes.alias("nodes"), condition).select(
            *(F.col(f"frame.{c}") for c in (*levels, "tokens", "room")), F.col("nodes.budget")
        )
    return frame.drop("room")


def _order_key(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("_id"))


def mix_sources(
    documents: DataFrame,
    share: float = 0.8,
    epochs: int = 2,
    seed: int = 5,
    weights: dict[str, dict[str, float]] | None = None,
) -> DataFrame:
    """The document rows of the mix, with ``epoch`` (from 0) as last column.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``. ``share`` is the
    budget as a part of all tokens (words); a document comes once for each
    epoch that holds it, at most ``epochs`` times. Each source ends with the
    document that reaches its budget.

    NULL languages and sources are nodes of their own. Texts without words
    cost nothing and come with their place in the order. Repeated rows are
    taken together. An empty table gives an empty mix. A column named
    ``epoch`` is replaced.
    """
    own = [c for c in documents.columns if c.lower() != "epoch"]
    named = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"),
        source_domain().alias("domain"),
        "lang",
        "source",
        F.xxhash64("doc_id", "text").alias("_id"),
        word_count().alias("tokens"),
    )
    slim = staged(named.select(*LEVELS, "_id", "tokens"), "mix-tokens")
    sources = slim.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budgets = budget_sources(sources, share * total, epochs, WEIGHTS if weights is None else weights)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    budgets = budgets.withColumn("whole", whole).withColumn("part", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
    budgets = staged(budgets.withColumn("leaf", F.xxhash64(*LEVELS, *(F.col(c).isNull() for c in LEVELS))), "mix-budgets")

    # Where the part of one more epoch ends: first the slice, then the document.
    leaf = F.xxhash64(*LEVELS, *(F.col(c).isNull() for c in LEVELS)).alias("leaf")
    keyed = (
        slim.select(leaf, "_id", "tokens")
        .join(budgets.where("part >= 1").select("leaf", "whole", "part"), "leaf")
        .select("leaf", "part", "tokens", _order_key(seed, F.col("whole")).alias("key"))
        .withColumn("slice", F.shiftright("key", 64 - _SLICE_BITS))
    )
    running = lambda by, order: F.sum("tokens").over(
        Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    slices = keyed.groupBy("leaf", "slice", "part").agg(F.sum("tokens").alias("tokens"))
    last = (
        slices.withColumn("upto", running("leaf", "slice"))
        .where((F.col("upto") >= F.col("part")) & (F.col("upto") - F.col("tokens") < F.col("part")))
        .select("leaf", "slice", (F.col("part") - F.col("upto") + F.col("tokens")).alias("rest"))
    )
    cuts = (
        keyed.join(last, ["leaf", "slice"])
        .groupBy("leaf", "rest", "key")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("upto", running("leaf", "key"))
        .where(F.col("upto") >= F.col("rest"))
        .groupBy("leaf")
        .agg(F.min("key").alias("cut"))
    )
    chosen = staged(budgets.join(cuts, "leaf", "left").select("leaf", "whole", "cut"), "mix-cuts")
    more = F.when(_order_key(seed, F.col("whole")) <= F.col("cut"), 1).otherwise(0)
    times = F.col("whole") + F.coalesce(more, F.lit(0))
    return (
        named.select("row", "_id", leaf)
        .join(chosen, "leaf")
        .select("row", F.explode(F.sequence(F.lit(1), times)).alias("epoch"), times.alias("times"))
        .where("times > 0")
        .select("row.*", (F.col("epoch") - 1).alias("epoch"))
    )


def source_mix(documents: DataFrame) -> DataFrame:
    """What the mix takes: ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``epoch`` of each chosen row."""
    return mix_sources(documents).select("doc_id", "lang", "source", word_count().alias("n_tokens"), "epoch")
