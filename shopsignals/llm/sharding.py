"""Deal the rows of a table into shards as one uniform shuffle.

Every row keeps its input block (the task that read it). How many rows of each
block go to each shard is drawn first, as a matrix of hypergeometric counts:
the counts that a uniform permutation of the whole table would give, with shard
sizes at most one row apart. Rows are then permuted within their block and cut
by those counts, exchanged, and permuted again within the shard.

Only block sizes and the matrix (one row for each input task) pass through the
driver. Rows are never gathered: positions come from counts of small slices.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm.storage import staged

#: Rows that are sorted together to number a shard's rows.
SLICE_ROWS = 5_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items drawn without replacement are good ones.

    Inverts the distribution within 12 standard deviations of its mode, so
    populations of any size are fine.
    """
    total = good + bad
    if not total or not good or not draws:
        return 0
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = 10 + int(12 * (draws * (good / total) * (bad / total)) ** 0.5)
    x = np.arange(max(0, draws - bad, mode - reach), min(draws, good, mode + reach) + 1, dtype=np.float64)
    steps = (good - x[:-1]) * (draws - x[:-1]) / ((x[:-1] + 1) * (bad - draws + x[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(np.log(steps))])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(x[np.searchsorted(chances, rng.random() * chances[-1])])


def draw_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows of each block that go to each shard; shard totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(block_rows)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for rows in block_rows:
        counts, left, others = [], rows, sum(room)
        for k in range(shards):
            others -= room[k]
            counts.append(hypergeometric(rng, room[k], others, left))
            left -= counts[-1]
            room[k] -= counts[-1]
        matrix.append(counts)
    return matrix


def shard_rows(frame: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Every row of ``frame`` with the integer columns ``shard`` and ``slot``.

    Shard sizes differ by one row at most; slots count from 0 without gaps
    within a shard and are in random order. Values play no part, so NULLs,
    repeated rows and very long texts are dealt like any other row; an empty
    table stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark, own = frame.sparkSession, [c for c in frame.columns if c.lower() not in ("shard", "slot")]
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    order = F.shiftleft(F.floor(F.rand(seed) * (1 << 30)).cast("long"), 33) + place  # unique within a block
    rows = staged(
        frame.select(
            F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"),
            F.spark_partition_id().alias("block"),
            order.alias("order"),
            F.rand(seed + 1).alias("again"),
        ),
        "shard-rows",
    )
    sizes = sorted((r[0], r[1]) for r in rows.groupBy("block").count().collect())
    matrix = draw_matrix([n for _, n in sizes], shards, seed)
    ends = [{"block": block, "ends": np.cumsum(counts).tolist()} for (block, _), counts in zip(sizes, matrix, strict=True)]
    ends = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<block:int,ends:array<long>>>")))

    # The order value at which each shard's share of a block ends (-1: it has none so far).
    rank = F.row_number().over(Window.partitionBy("block").orderBy("order")).cast("long")
    reached = (
        rows.select("block", "order")
        .withColumn("rank", rank)
        .join(ends, "block")
        .where(F.array_contains("ends", F.col("rank")))
        .groupBy("block", "ends")
        .agg(F.map_from_entries(F.collect_list(F.struct("rank", "order"))).alias("at"))  # a shard each at most
        .select("block", F.transform("ends", lambda e: F.coalesce(F.col("at")[e], F.lit(-1))).alias("cuts"))
    )
    slices = max(1, sum(n for _, n in sizes) // (shards * SLICE_ROWS))
    dealt = rows.join(staged(reached, "shard-cuts"), "block").select(
        "row",
        "again",
        F.size(F.filter("cuts", lambda cut: cut < F.col("order"))).alias("shard"),
        F.floor(F.col("again") * slices).cast("int").alias("slice"),
    )
    counts = dealt.groupBy("shard", "slice").count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("again"))
    return (
        dealt.withColumn("within", within)
        .join(staged(offsets, "shard-offsets"), ["shard", "slice"])
        .select("row.*", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"))
    )


def document_shards(documents: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Where each document goes, with its size in bytes (plus one) and CRC-32.

    Needs ``doc_id`` and ``text``; a NULL text has no bytes. Equal numbers of
    rows are the aim (``law`` is ``rows``), so shards are drawn anew when their
    number changes and ``grown_shard`` is NULL.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    slim = documents.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return shard_rows(slim, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
