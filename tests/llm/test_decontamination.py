"""Benchmark passages found by winnowing against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shopsignals.llm import decontamination
from shopsignals.llm.decontamination import benchmark_overlap, drop_contaminated, find_benchmark_passages
from shopsignals.llm.storage import staged

DOCUMENTS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, doc_id string"


def words_of(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(documents, items, span=10):
    windows = {}
    for item_id, text, _ in items:
        words = words_of(text)
        size = min(span, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item_id)
    rows = []
    for doc_id, text, _ in documents:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= ids
        ids = sorted(str(x) for x in found if x is not None)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        rows.append((doc_id, len(words), len(hit), len(ids), digest, bool(hit)))
    return sorted(rows, key=repr)


def result(frame):
    return sorted((tuple(r)[:6] for r in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    vocabulary = ["ab", "cd", "Éa", "x1", "zz", "q", "mn", "ß"]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    items = [(k, text(pick.choice([1, 3, 4, 6, 9, 10, 11, 25])) if k > 3 else text(30), None) for k in range(24)]
    items += [(100, None, "x"), (101, "", "x"), (102, "... !", "x"), (4, items[4][1], "x"), (103, items[0][1], "x"), (None, items[1][1], "x")]
    documents = []
    for k in range(120):
        parts = [text(pick.choice([0, 5, 40]))]
        if k % 3 == 0:
            words = words_of(pick.choice(items[:24])[1])
            start = pick.randrange(len(words))
            parts += [", ".join(words[start : start + pick.choice([9, 10, 14, 40])]).upper(), text(7)]
        documents.append((k, "\n".join(parts), "clash"))
    documents += [(None, documents[0][1], None), (0, documents[0][1], None), (500, None, None), (501, "", None)]
    documents += [(502, ("word " * 30000) + items[0][1] + " tail" * 5, None)]
    return documents, items


def test_equals_word_by_word_search(spark, rows):
    documents, items = rows
    found = benchmark_overlap(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS))
    assert result(found) == expected(documents, items)


def test_texts_are_not_shuffled(spark, rows, monkeypatch):
    monkeypatch.setattr(decontamination, "staged", lambda frame, purpose: plans.append(frame._jdf.queryExecution().toString()) or write(frame, purpose))
    write, plans = staged, []
    documents, items = rows
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        benchmark_overlap(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    physical = [plan.split("== Physical Plan ==")[1] for plan in plans]
    assert not [plan for plan in physical if "Exchange" in plan and "md5(" in plan]


def test_stage_drops_only_contaminated_rows_and_keeps_columns(spark, rows):
    documents, items = rows
    frame = spark.createDataFrame(documents, DOCUMENTS)
    kept = drop_contaminated(frame, spark.createDataFrame(items[:4], ITEMS))
    clean = [d for d, e in zip(documents, [expected([d], items[:4])[0] for d in documents], strict=True) if not e[5]]
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(clean, key=repr)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert find_benchmark_passages(documents, items).count() == 0
    one = spark.createDataFrame([(1, "a b c", None)], DOCUMENTS)
    assert result(benchmark_overlap(one, items)) == expected([(1, "a b c", None)], [])


def test_stage_keeps_documents_with_a_short_item(spark):
    frame = spark.createDataFrame([(1, "Yes. We said yes in New York", None)], DOCUMENTS)
    items = spark.createDataFrame([("a", "yes"), ("b", "New York")], "item_id string, text string")
    assert drop_contaminated(frame, items).count() == 1
