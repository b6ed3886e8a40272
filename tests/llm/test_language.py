"""Held-out accuracy and the cases without a language."""

from __future__ import annotations

import random

import pytest

from shopsignals.llm.language import document_languages, held_out, identify_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {
    "en": "the and ing ton wh er ly of th ou ea sh".split(),
    "de": "sch ung der ein ich keit ä ß ver zu tz heit".split(),
    "ру": "при ста ого ени как что не раз во ло".split(),
}


def made_up_text(pick, lang, words):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.choice([1, 2, 3]))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    return [(k, made_up_text(pick, lang := pick.choice(list(SYLLABLES)), 30), lang, None) for k in range(1_500)]


def test_held_out_accuracy(spark, rows):
    frame = spark.createDataFrame([(d, t, lang if d % 11 else None, s) for d, t, lang, s in rows], SCHEMA)
    truth = {d: lang for d, _, lang, _ in rows}
    found = document_languages(frame).collect()
    out = [r for r in found if r.held_out]
    assert len(found) == len(rows) and 200 < len(out) < 400
    assert sum(r.lang_pred == truth[r.doc_id] for r in out) >= 0.98 * len(out)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, rows):
    texts = [None, "", "123 !?\n", "🙂 ∑", "THE", "the", "the " * 200_000]
    frame = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)] + [(None, "schung", None, None)], SCHEMA)
    learned = learn_languages(spark.createDataFrame(rows, SCHEMA))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(frame, learned).collect()}
    assert [found[k] for k in range(4)] == [("und", 0.0)] * 4
    assert found[4] == found[5] and found[6][0] == "en" and found[None][0] == "de"
    assert {r.lang_pred for r in document_languages(frame).collect()} == {"und"}
    assert document_languages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_in_five_is_held_out(spark):
    share = spark.range(10_000).withColumnRenamed("id", "doc_id").where(held_out()).count() / 10_000
    assert 0.18 < share < 0.22
