"""Removed bytes against a search for every string."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shopsignals.llm import substrings
from shopsignals.llm.substrings import COVER, PERIOD, repeated_substrings, sampled_positions

SCHEMA = "doc_id long, text string, block string, node int"


def expected(rows, length):
    first = {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            key = data[k : k + length]
            first[key] = min(first.get(key, doc), doc)
    result = []
    for doc, text, *_ in rows:
        data = (text or "").encode()
        lost = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < doc:
                lost[k : k + length] = True
        kept = bytes(b for b, gone in zip(data, lost, strict=False) if not gone)
        spans = int(lost[0]) + int((lost[1:] & ~lost[:-1]).sum())
        result.append((doc, len(data), int(lost.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result)


def test_cover_meets_every_shift():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    offsets = np.array([0, 0, 100, 129, 160])
    found = {(r, p) for r, a, b in ((1, 0, 100), (2, 100, 129), (3, 129, 160)) for p in range(a, b) if (p - a) % PERIOD in COVER and p + 30 <= b}
    assert sorted(sampled_positions(offsets, 30)) == sorted(p for _, p in found)


@pytest.mark.parametrize(("block", "names"), [(1 << 23, 1 << 20), (3_000, 200)])
def test_equals_search_for_every_string(spark, monkeypatch, block, names):
    monkeypatch.setattr(substrings, "BLOCK_TEXT", block)
    monkeypatch.setattr(substrings, "SORTED_NAMES", names)
    pick = random.Random(6)
    fresh = lambda n: "".join(pick.choice("abcdeé \n") for _ in range(n))
    passages = [fresh(n) for n in (20, 49, 50, 51, 60, 90, 400)]
    rows = []
    for k in range(150):
        text = "".join(fresh(pick.randrange(60)) + pick.choice(passages)[pick.randrange(3) :] for _ in range(pick.randrange(4)))
        rows.append((k * 3 % 151, text, "x", 1))
    rows += [(200, rows[3][1], None, None), (201, None, None, None), (202, "", None, None), (203, "ab" * 3_000, None, None), (204, "ba" * 200, None, None)]
    rows += [(203, "ab" * 3_000, None, None)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, repeated_substrings(frame).collect())) == expected(rows, 50)


def test_blocks_get_a_bit_for_each_name(spark, monkeypatch, stored):
    monkeypatch.setattr(substrings, "BLOCK_TEXT", 3_000)
    pick, tables = random.Random(4), stored(substrings)
    text = "".join(pick.choice("abcdefgh") for _ in range(3_000))
    rows = [(k, text + str(k), "x", 1) for k in range(4)]
    assert sorted(map(tuple, repeated_substrings(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows, 50)
    sent = tables["substring-suffixes"].selectExpr("sum(octet_length(names))").first()[0]
    assert 0 < sent <= 4 * 3_000 / 8


def test_rows_without_ids_and_empty_tables(spark):
    text = "x".join(str(k) for k in range(60))
    found = repeated_substrings(spark.createDataFrame([(None, text, "", 1), (4, text, "", 1), (None, None, "", 1)], SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("4", 0), ("None", 0), ("None", len(text))]
    assert repeated_substrings(spark.createDataFrame([], SCHEMA)).count() == 0
