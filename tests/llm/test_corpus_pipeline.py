"""The whole pipeline on made-up documents: what goes at which stage, and that clean texts stay."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, label string, shard string"


def stored(spark, folder, documents, items):
    frame = spark.createDataFrame([(k, text, lang, source, len(text or ""), "kept as it is", "old") for k, text, lang, source in documents], DOCUMENTS)
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_what_it_should(spark, tmp_path):
    pick = random.Random(3)
    words = lambda n: [f"word{pick.randrange(10**5)}" for _ in range(n)]
    prose = lambda n, common="the and of to": " ".join(w for word in words(n) for w in (word, *pick.choices(common.split(), k=pick.randrange(2))))
    clean = [(k, prose(80), "en", pick.choice("abc")) for k in range(40)]
    clean += [(50, prose(80).upper(), "en", "a"), (51, prose(80, "λόγος νερό"), "el", "b"), (52, prose(20_000), None, None), (53, prose(80) + " yes", "en", "c")]
    passage = " ".join(words(15))
    junk = [(60, "too short", "en", "a"), (61, None, "en", "a"), (62, "", None, "a"), (63, "again and " * 90, "en", "b"), (64, "# $ % & " + "| < > * " * 30, "en", "c")]
    copies = [(70, clean[1][1], "en", "c"), (71, clean[2][1] + " edited", "en", "a"), (72, clean[1][1], None, None)]
    leaked = [(80, f"{prose(60)} {passage.upper()} {prose(60)}", "en", "a")]
    folder = stored(spark, tmp_path, clean + junk + copies + leaked, [(1, passage), (2, "yes"), (3, None), (4, "")])

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    ids = lambda *groups: sorted(row[0] for group in groups for row in group)
    assert kept == [ids(clean, copies, leaked), ids(clean, leaked), ids(clean)]

    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert set(result.columns) == {"doc_id", "text", "lang", "source", "n_chars", "label", "shard", "slot"}
    texts = {k: text for k, text, _, _ in clean}
    assert rows and all(r.text == texts[r.doc_id] and r.label == "kept as it is" for r in rows)
    assert max(Counter(r.doc_id for r in rows).values()) <= 2
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.get(k, 0) for k in range(8)) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(shard, k) for shard, n in sizes.items() for k in range(n)}


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [], [(1, "an item")])).count() == 0
