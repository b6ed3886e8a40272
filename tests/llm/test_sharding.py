"""Shard sizes, gapless slots, lossless dealing and the law of the count matrix."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np

from shopsignals.llm.sharding import document_shards, draw_matrix, hypergeometric, shard_rows

SCHEMA = "doc_id long, text string, block string, shard string"


def test_matrix_keeps_block_and_shard_sizes():
    blocks = [0, 1, 7, 1000, 12, 0, 333_333]
    matrix = np.array(draw_matrix(blocks, 8, 3))
    assert (matrix >= 0).all() and matrix.sum(axis=1).tolist() == blocks
    assert matrix.sum(axis=0).max() - matrix.sum(axis=0).min() <= 1


def test_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    drawn = np.array([hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(drawn.mean() - 6) < 0.05 and abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.12
    assert hypergeometric(rng, 5, 0, 3) == 3 and hypergeometric(rng, 0, 5, 3) == 0 and hypergeometric(rng, 5, 5, 10) == 5
    assert abs(hypergeometric(rng, 4 * 10**12, 4 * 10**12, 10**9) - 5 * 10**8) < 10**6


def test_every_row_is_dealt_once(spark):
    rows = [(k if k % 50 else None, None if k % 7 == 0 else "é" * (k % 90), "x", "y") for k in range(6_003)]
    rows += [(1, "same", None, None)] * 2_000 + [(2, "long " * 100_000, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = document_shards(frame).collect()
    data = lambda t: (t or "").encode()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (d, len(data(t)) + 1, zlib.crc32(data(t))) for d, t, *_ in rows
    )
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))


def test_rows_keep_their_columns_and_mix(spark):
    frame = spark.range(0, 4_000, 1, 4).selectExpr("id", "id AS block", "id AS slice")
    found = shard_rows(frame, 4).collect()
    assert all(r.id == r.block == r.slice for r in found)
    order = [r.id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(order, range(4_000))[0, 1]) < 0.1 and Counter(order) == Counter(range(4_000))


def test_few_and_no_rows(spark):
    assert document_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    assert sorted(r.slot for r in document_shards(spark.createDataFrame([(1, "a", "", "")] * 3, SCHEMA)).collect()) == [0, 0, 0]
